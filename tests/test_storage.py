"""Tests for tables, scratch storage, and the batch jobs that maintain tables."""

import json
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskweave.plans.core.backfill import PairTable, backfill_one_day
from riskweave.plans.customers.latest import customer_latest_profiles
from riskweave.plans.customers.snapshot import snapshot_to_change_records
from riskweave.plans.scores.history import RiskHistory, build_risk_history
from riskweave.session import default_settings
from riskweave.sources.inputs import Topics, read_risk_events
from riskweave.storage.scratch import materialize, get_checkpoint_dir
from riskweave.storage.tables import (
    LOOKUP_KEYS,
    AppendTable,
    MergedTable,
    VersionedTable,
)
from tests.compare import to_sorted_rows
from tests.made_up import START, Tables, at, profile, record, records, risk

AMOUNT_SCHEMA = "key string, amount long"


def add_amounts(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def list_file_names(directory):
    return {path.name for path in directory.iterdir()}


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), AMOUNT_SCHEMA)
    assert to_sorted_rows(table.read()) == []
    for batch_id in (0, 0, 1):
        table.append(spark.createDataFrame([("a", batch_id)], AMOUNT_SCHEMA), batch_id)
    assert to_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), AMOUNT_SCHEMA)
    df = spark.createDataFrame([("a", 1)], AMOUNT_SCHEMA)
    table.replace(df)
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            df.withColumn("amount", F.raise_error("made to fail").cast("long"))
        )
    assert to_sorted_rows(table.read()) == [("a", 1)]

    table.replace(df.withColumn("amount", F.col("amount") + 1))
    assert to_sorted_rows(table.read()) == [("a", 2)]


def test_merged_table_compacts_and_deletes_only_its_own_files(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 5)], AMOUNT_SCHEMA).coalesce(
        1
    )
    MergedTable(spark, str(tmp_path), AMOUNT_SCHEMA, add_amounts, "key").upsert(df, 0)
    table = MergedTable(
        spark, str(tmp_path), AMOUNT_SCHEMA, add_amounts, "key", fan_in=3
    )
    for batch_id in (*range(1, 10), 9, 1):
        table.upsert(df, batch_id)

    assert to_sorted_rows(table.read()) == [("a", 20), ("b", 50)]
    reopened = MergedTable(spark, str(tmp_path), AMOUNT_SCHEMA, add_amounts, "key")
    assert to_sorted_rows(reopened.read(before=9, keys=df.filter("key = 'a'"))) == [
        ("a", 18)
    ]
    for num_keys in (LOOKUP_KEYS, LOOKUP_KEYS + 1):
        keys_df = spark.range(num_keys).selectExpr("if(id = 0, 'b', string(id)) AS key")
        assert to_sorted_rows(reopened.read(keys=keys_df)) == [("b", 50)]
    expected_parts = "0_0 2_1 5_1 6_0 7_0 8_0 8_1 8_2 9_0".split()
    assert (
        sorted(name[len("batch_") :][:3] for name in list_file_names(tmp_path))
        == expected_parts
    )


def test_append_table_compacts_parts_from_alternating_writers(spark, tmp_path):
    writers = [AppendTable(spark, str(tmp_path), "id long", fan_in=2) for _ in range(2)]
    for batch_id in range(9):
        table = writers[batch_id // 3 % 2]
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert to_sorted_rows(table.read()) == [(i,) for i in range(batch_id + 1)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert to_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_preserve_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_latest_profiles_replaces_lookup_table(spark, tmp_path):
    for offset, birth_day in enumerate(["1950", "1960"]):
        data_dir = Tables([record(offset, profile("a", birth_day))]).write(tmp_path)
        lookup_df = customer_latest_profiles(spark, data_dir, str(tmp_path / "lookup"))
    assert to_sorted_rows(lookup_df.select("birthYear", "writes")) == [("1960", 2)]


def test_backfill_overwrites_only_target_day_partition(spark, tmp_path):
    def build_scores(first_offset):
        timestamps = (at(days=1, microseconds=-1), at(days=1))
        return [
            record(first_offset + n, risk("a"), record_ts)
            for n, record_ts in enumerate(timestamps)
        ]

    data_dir = Tables(records(profile("a")), build_scores(0)).write(tmp_path)
    table = PairTable(spark, Topics.in_folder(data_dir), str(tmp_path / "pairs"))
    table.rebuild()
    first_day_files = list_file_names(tmp_path / "pairs" / "record_day=2024-03-07")
    Tables(risk_events=build_scores(2)).write(tmp_path)

    assert backfill_one_day(spark, data_dir, table.path, date(2024, 3, 8)).count() == 2
    daily_counts_df = table.read().groupBy("record_day").count()
    assert to_sorted_rows(daily_counts_df) == [
        (date(2024, 3, 7), 1),
        (date(2024, 3, 8), 2),
    ]
    assert (
        list_file_names(tmp_path / "pairs" / "record_day=2024-03-07") == first_day_files
    )


def test_history_merge_prefers_topic_then_later_files_and_is_idempotent(
    spark, tmp_path
):
    def build_line(email, score, risk_date="2024-03-07T00:00:00Z"):
        return f'{{"customer":"{email}","score":{score},"riskDate":"{risk_date}"}}'

    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    (archive_dir / "1.jsonl").write_text(
        "\n".join([build_line("a", 9), build_line("b", 9), f"[{build_line('c', 9)}]"])
    )
    same_instant_line = build_line("a", 3, "2024-03-07T01:00:00+01:00")
    (archive_dir / "2.jsonl").write_text(
        "\r\n".join([build_line("a", 2), same_instant_line, build_line("d", '"NaN"')])
    )
    data_dir = Tables(
        risk_events=records(risk("b", 5), risk("b", 4), risk("e", 1))
    ).write(tmp_path)
    expected = [
        ("a", START, 3.0, "archive"),
        ("b", START, 4.0, "topic"),
        ("e", START, 1.0, "topic"),
    ]

    history_dir = str(tmp_path / "history")
    assert (
        to_sorted_rows(
            build_risk_history(spark, data_dir, str(archive_dir), history_dir)
        )
        == expected
    )
    RiskHistory(spark, history_dir).merge_topic(read_risk_events(spark, data_dir))
    assert to_sorted_rows(RiskHistory(spark, history_dir).read()) == expected


def test_history_retains_expired_source_records_without_rewriting_partitions(
    spark, tmp_path
):
    def rebuild_history(name, scores):
        data_dir = Tables(risk_events=scores).write(tmp_path / name)
        return build_risk_history(
            spark, data_dir, str(archive_dir), str(tmp_path / "history")
        )

    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    (archive_dir / "1.jsonl").write_text(json.dumps(risk("a", 9)))
    initial_files = set(rebuild_history("first", records(risk("a", 1))).inputFiles())
    updated_df = rebuild_history(
        "later", [record(5, risk("b", 2, at(days=1)), at(days=1))]
    )

    assert to_sorted_rows(updated_df) == [
        ("a", START, 1.0, "topic"),
        ("b", at(days=1), 2.0, "topic"),
    ]
    assert (
        initial_files
        < set(updated_df.inputFiles())
        == set(rebuild_history("later", []).inputFiles())
    )


def test_second_export_appends_only_new_entries(spark, tmp_path):
    for entry_no in (1, 2):
        data_dir = Tables(customer_snapshot=[(entry_no, "N", "a", "1", "1950")]).write(
            tmp_path
        )
        exported_df = snapshot_to_change_records(
            spark, data_dir, str(tmp_path / "exported")
        )
    assert to_sorted_rows(exported_df.select("entry_no")) == [(1,), (2,)]
