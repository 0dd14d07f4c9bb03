"""Discovery of the library's streaming jobs and queries, keyed by CLI name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame

from riskweave import plans, streaming


def streaming_jobs() -> dict[str, type]:
    """Return runnable job classes by snake_case name, e.g. `score_jump_job` for `ScoreJumps`."""
    return {
        re.sub(r"\B(?=[A-Z])", "_", name).lower(): member
        for name, member in _public_members()
        if inspect.isclass(member)
        and hasattr(member, "run")
        and not inspect.isabstract(member)
    }


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all functions that compute a DataFrame from a data directory, keyed by name."""
    return {name: member for name, member in _public_members() if _is_query(member)}


def queries_without_required_args() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries whose only required arguments are `spark` and `data_dir`."""
    return {
        name: query
        for name, query in queries().items()
        if len(_required_parameters(query)) == 2
    }


def _is_query(member: Any) -> bool:
    return (
        inspect.isfunction(member)
        and _required_parameters(member)[:2] == ["spark", "data_dir"]
        and inspect.signature(member).return_annotation is DataFrame
    )


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _public_members() -> Iterator[tuple[str, Any]]:
    for package in (streaming, plans):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if (
                    not name.startswith("_")
                    and getattr(member, "__module__", None) == module.name
                ):
                    yield name, member
