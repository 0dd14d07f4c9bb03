"""Run riskweave streaming jobs and queries."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Any

import pandas as pd
from pyspark.sql import SparkSession

from riskweave.catalog import queries, streaming_jobs
from riskweave.operators.lanes import Lanes
from riskweave.session import build_session
from riskweave.sources.inputs import (
    CHANGES,
    RISK_EVENTS,
    Topics,
    read_commits,
    read_snapshot,
)
from riskweave.storage.sinks import ConsoleSink, KafkaSink, Sink

# The console sink collects each batch on the driver, so limit the batch size by default.
_CONSOLE_RECORDS_PER_BATCH = 10_000
_CONSOLE_FILES_PER_BATCH = 1


class UsageError(ValueError):
    """Raised when the arguments are invalid for the selected job or query."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _print_catalog()
        return
    if options.command == "describe":
        _print_description(options.name)
        return
    logging.basicConfig()
    logging.getLogger("riskweave").setLevel(logging.INFO)
    spark = spark or build_session(
        f"riskweave {options.name}", log_level=options.log_level
    )
    try:
        options.action(spark, options)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--log-level", default="WARN", help="of Spark's own log")
    _add_key_value_option(
        common, "--set", "a parameter, such as threshold=12 or lookback=36h"
    )

    parser = argparse.ArgumentParser(prog="riskweave", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe all jobs and queries")
    describe = commands.add_parser(
        "describe", help="explain a job or query and its parameters"
    )
    describe.add_argument("name", choices=streaming_jobs() | queries(), metavar="NAME")

    query = commands.add_parser(
        "query", parents=[common], help="run a query over tables"
    )
    query.set_defaults(action=_run_query)
    query.add_argument("name", choices=queries(), metavar="QUERY")
    query.add_argument("--data", required=True, help="the folder of input tables")
    query.add_argument(
        "--output", help="a new folder for the result; else a few rows are shown"
    )

    stream = commands.add_parser("stream", parents=[common], help="run a streaming job")
    stream.set_defaults(action=_run_stream)
    stream.add_argument("name", choices=streaming_jobs(), metavar="JOB")
    stream.add_argument(
        "--folder", required=True, help="for the job's progress and tables"
    )
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="read the topics from these Kafka brokers")
    source.add_argument("--data", help="read the topics from this folder of tables")
    source.add_argument("--archive", help="read the topics from the archiver's output")
    stream.add_argument("--changes-topic", default=CHANGES)
    stream.add_argument("--risk-topic", default=RISK_EVENTS)
    stream.add_argument(
        "--tolerate-loss",
        action=argparse.BooleanOptionalAction,
        help="go on past lost records; by default only for folders",
    )
    stream.add_argument(
        "--batch-size", type=int, help="in records for brokers, else in files"
    )
    _add_key_value_option(
        stream, "--kafka", "a Kafka client setting, such as security.protocol=SSL"
    )
    sink = stream.add_mutually_exclusive_group()
    sink.add_argument(
        "--console", action="store_true", help="print rows instead of storing them"
    )
    sink.add_argument(
        "--output-topic", help="publish to this topic on the same brokers"
    )
    trigger = stream.add_mutually_exclusive_group()
    trigger.add_argument(
        "--until-done", action="store_true", help="stop when the backlog is done"
    )
    trigger.add_argument(
        "--interval", help='the time between batches, such as "30 seconds"'
    )
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _print_catalog() -> None:
    for title, members in (
        ("Streaming jobs", streaming_jobs()),
        ("Queries", queries()),
    ):
        print(f"{title}:")
        for name, member in sorted(members.items()):
            print(f"  {name}: {inspect.getdoc(member).splitlines()[0]}")


def _print_description(name: str) -> None:
    for command, members in (("stream", streaming_jobs()), ("query", queries())):
        if name in members:
            print(f"riskweave {command} {name}\n\n{inspect.getdoc(members[name])}\n")
            for parameter in _configurable_parameters(
                members[name], besides=_DEDICATED_FLAG_PARAMS[command]
            ):
                is_required = parameter.default is parameter.empty
                note = "required" if is_required else f"default: {parameter.default}"
                print(f"  --set {parameter.name}=...  ({note})")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = queries()[options.name]
    result = _call_with_parsed_args(
        query, {"spark": spark, "data_dir": options.data}, options.set
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {
        "spark": spark,
        "topics": _build_topics(options),
        "folder": options.folder,
    }
    if sink := _build_sink(options):
        job_kwargs["sink"] = sink
    job = _call_with_parsed_args(
        streaming_jobs()[options.name], job_kwargs, options.set
    )
    job.run(options.until_done, options.interval)


def _build_topics(options: argparse.Namespace) -> Topics:
    topic_names = (options.changes_topic, options.risk_topic)
    if options.brokers:
        return Topics.on_brokers(
            options.brokers,
            *topic_names,
            tolerate_loss=bool(options.tolerate_loss),
            records_per_batch=_batch_size(options, _CONSOLE_RECORDS_PER_BATCH),
            client_options=_kafka_options(options),
        )
    topics_factory = Topics.in_folder if options.data else Topics.in_archive
    return topics_factory(
        options.data or options.archive,
        *topic_names,
        tolerate_loss=options.tolerate_loss is not False,
        files_per_batch=_batch_size(options, _CONSOLE_FILES_PER_BATCH),
    )


def _batch_size(options: argparse.Namespace, console_default: int) -> int | None:
    return options.batch_size or (console_default if options.console else None)


def _build_sink(options: argparse.Namespace) -> Sink | None:
    if options.output_topic and not options.brokers:
        raise UsageError("--output-topic needs --brokers")
    if options.output_topic:
        return KafkaSink(options.brokers, options.output_topic, _kafka_options(options))
    return ConsoleSink() if options.console else None


def _kafka_options(options: argparse.Namespace) -> dict[str, str]:
    return {f"kafka.{name}": value for name, value in options.kafka}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_TYPE_PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
    datetime: _instant,
    timedelta: lambda text: pd.Timedelta(text).to_pytimedelta(),
    Lanes: Lanes.from_json,
}
# For these parameters, the CLI value is the data directory to read the table from.
_TABLE_READERS = {"snapshot": read_snapshot, "commits": read_commits}
_DEDICATED_FLAG_PARAMS = {"stream": "folder", "query": "data_dir"}


def _parameters(target: Callable) -> Mapping[str, inspect.Parameter]:
    return inspect.signature(target).parameters


def _declared_type(parameter: inspect.Parameter) -> type:
    """Return a parameter's annotated type, unwrapping `T | None` to `T`."""
    return (typing.get_args(parameter.annotation) or [parameter.annotation])[0]


def _configurable_parameters(target: Callable, besides: str) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in _parameters(target).items()
        if name != besides
        and (name in _TABLE_READERS or _declared_type(parameter) in _TYPE_PARSERS)
    ]


def _call_with_parsed_args(
    target: Callable, base_kwargs: dict[str, Any], raw_args: Sequence[tuple[str, str]]
) -> Any:
    """Call `target` with `base_kwargs` plus `raw_args` parsed to their annotated types."""
    kwargs = dict(base_kwargs)
    for name, text in raw_args:
        try:
            param_type = _declared_type(_parameters(target)[name])
            if name in _TABLE_READERS:
                kwargs[name] = _TABLE_READERS[name](base_kwargs["spark"], text)
            else:
                kwargs[name] = _TYPE_PARSERS[param_type](text)
        except (KeyError, ValueError) as error:
            raise UsageError(f"cannot set {name} to {text!r}") from error
    try:
        inspect.signature(target).bind(**kwargs)
    except TypeError as error:
        raise UsageError(f"{target.__name__}: {error}") from error
    return target(**kwargs)
