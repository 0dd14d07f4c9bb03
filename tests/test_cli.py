"""Tests for the command-line interface."""

import pytest

from riskweave.cli import main
from riskweave.sources.inputs import Topics
from riskweave.streaming.customers.current_table import (
    CustomerTableJob,
    stream_customer_upsert,
)
from riskweave.streaming.scores.sessions import Sessions
from tests.compare import assert_matches_sql_definition, to_sorted_rows, select


def test_list_shows_jobs_and_queries_and_omits_base_classes(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert "  publisher: Publishes each pair" in listing
    assert "  reader_lag: Each reader's position" in listing
    assert "_job:" not in listing


def test_describe_lists_configurable_parameters(capsys):
    main(["describe", "resumed_scores"])
    description = capsys.readouterr().out
    assert "--set commits=...  (required)" in description
    assert "--set reader=...  (default: enricher)" in description
    assert "--set folder" not in description and "--set spark" not in description


def test_query_accepts_parameters_and_writes_output(spark, odd_dir, tmp_path):
    arguments = (
        f"query top_risk_per_birth_year --data {odd_dir} --output {tmp_path}/top"
    )
    main([*arguments.split(), "--set", "places=2"], spark)
    ranks_df = spark.read.parquet(f"{tmp_path}/top").select("place").distinct()
    assert to_sorted_rows(ranks_df) == [(1,), (2,)]


def test_job_accepts_duration_parameter(spark, odd_dir, tmp_path):
    arguments = f"stream sessions --data {odd_dir} --folder {tmp_path} --until-done --set gap=36h"
    main(arguments.split(), spark)

    sessions_df = Sessions(spark, Topics.in_folder(odd_dir), str(tmp_path)).result()
    expected_starts = select(
        "SELECT customer, risk_ts FROM readings QUALIFY coalesce(risk_ts - INTERVAL 36 HOURS"
        " > lag(risk_ts) OVER (PARTITION BY customer ORDER BY risk_ts), true)",
        odd_dir,
    )
    assert to_sorted_rows(sessions_df.select("customer", "first_ts")) == expected_starts


def test_job_accepts_table_parameter(spark, odd_dir, tmp_path):
    arguments = (
        f"stream customer_table --data {odd_dir} --folder {tmp_path} --until-done"
    )
    main([*arguments.split(), "--set", f"snapshot={odd_dir}"], spark)

    customers_df = CustomerTableJob(
        spark, Topics.in_folder(odd_dir), str(tmp_path)
    ).result()
    assert_matches_sql_definition(customers_df, stream_customer_upsert, odd_dir)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("score_jumps --set threshold=high", "cannot set threshold to 'high'"),
        ("score_jumps --set gap=1h", "cannot set gap"),
        ("score_jumps --console", "unexpected keyword argument 'sink'"),
        ("risk_sql", "'statement'"),
        ("publisher --output-topic pairs", "needs --brokers"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, odd_dir, tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main(
            [
                "stream",
                *arguments.split(),
                "--data",
                odd_dir,
                "--folder",
                str(tmp_path),
            ],
            spark,
        )
    assert complaint in capsys.readouterr().err
