"""Streaming SQL jobs that query the views defined in `riskweave.operators.views`."""

from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.views import create_change_views, create_risk_view
from riskweave.streaming.job import SinkJob
from riskweave.streaming.joining import SaltedJoinJob

ENVELOPE_FIELDS_SQL = """
    SELECT partition_id, record_offset, key, exitType, existType, ch, incr,
           array_size(zSetEntries) AS entry_count,
           get(zSetEntries, 0).element AS encodedCustomer,
           get(zSetEntries, 0).score AS entry_score
    FROM change_envelopes
"""

CUSTOMER_FIELDS_SQL = """
    SELECT partition_id, record_offset, customer, customerName, email, phone, birthDay
    FROM customer_records
"""

RISK_FIELDS_SQL = """
    SELECT partition_id, record_offset, customer, score, riskDate, risk_ts
    FROM customer_risk
"""

AGE_AT_SCORE_SQL = r"""
    WITH profiles AS (
        SELECT email, customerName, birthDay, explode(lanes) AS lane,
               if(birthDay RLIKE r'\A(?!0000)\d{4}-\d\d-\d\d\z', try_cast(birthDay AS DATE), NULL)
                   AS born
        FROM customer_records
        WHERE birthDay IS NOT NULL
    ),
    readings AS (
        SELECT customer, score, risk_ts, explode(lanes) AS lane,
               date_from_unix_date(int(floor(unix_seconds(risk_ts) / 86400))) AS taken
        FROM customer_risk
        WHERE abs(score) < float('Infinity') AND risk_ts IS NOT NULL
    )
    SELECT email, customerName, birthDay, score, risk_ts,
           CASE WHEN born <= taken THEN year(taken) - year(born)
               - int(100 * month(taken) + day(taken) < 100 * month(born) + day(born)) END AS age
    FROM profiles JOIN readings ON email = customer AND profiles.lane = readings.lane
"""


@dataclass
class ChangeSql(SinkJob):
    """Runs `statement` on `change_envelopes` and `customer_records` and appends the results."""

    _: KW_ONLY
    statement: str

    def rows(self) -> DataFrame:
        create_change_views(self.topics.changes.stream(self.spark))
        return self.spark.sql(self.statement)


@dataclass
class RiskSqlJob(SinkJob):
    """Runs `statement` on the `customer_risk` view and appends the results."""

    _: KW_ONLY
    statement: str

    def rows(self) -> DataFrame:
        create_risk_view(self.topics.risk.stream(self.spark))
        return self.spark.sql(self.statement)


@dataclass
class JoinSqlJob(SaltedJoinJob):
    """Runs `statement` on the views of both topics and appends the results.

    The views are `change_envelopes`, `customer_records` and `customer_risk`. To salt hot keys when
    joining the last two on email, explode their `lanes` columns and add the salt to the join key.
    """

    _: KW_ONLY
    statement: str

    def rows(self) -> DataFrame:
        create_change_views(self.topics.changes.stream(self.spark), self.saved_lanes())
        create_risk_view(self.topics.risk.stream(self.spark), self.saved_lanes())
        return self.spark.sql(self.statement)


def change_envelopes_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each envelope's fields and first entry using streaming SQL."""
    return ChangeSql.on_tables(
        spark, data_dir, statement=ENVELOPE_FIELDS_SQL
    ).catch_up()


def customer_records_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the decoded first payload of each change event using streaming SQL."""
    return ChangeSql.on_tables(
        spark, data_dir, statement=CUSTOMER_FIELDS_SQL
    ).catch_up()


def customer_risk_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each risk event, with its raw date and parsed timestamp, using streaming SQL."""
    return RiskSqlJob.on_tables(spark, data_dir, statement=RISK_FIELDS_SQL).catch_up()


def stream_sql_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers and readings in streaming SQL to get the customer's age at each reading."""
    return JoinSqlJob.on_tables(spark, data_dir, statement=AGE_AT_SCORE_SQL).catch_up()
