"""Reconcile the output topic against the records expected from the two input topics.

Published records have no unique key, and duplicates can be legitimate. Records are therefore
compared by content (email, birth year, customer and score) using null-safe equality.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.documents import expand_struct_once, parse_json_object
from riskweave.functions.text import utf8_text
from riskweave.operators.changes import profiles
from riskweave.operators.lookups import with_shuffle_hint
from riskweave.operators.pairs import PAIR_COLUMNS
from riskweave.operators.risk import scores_with_customer
from riskweave.schemas import TEXT, struct_of
from riskweave.sources.inputs import Topics

_PAIR_TEXT_SCHEMA = struct_of(**dict.fromkeys(PAIR_COLUMNS, TEXT))
# Matches a JSON number (which other producers quote), NaN, Infinity or -Infinity.
_SCORE_PATTERN = r"\A(?:-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|NaN|-?Infinity)\z"


def with_content(published: DataFrame, value_col: str = "record_value") -> DataFrame:
    """Parse `value_col` into columns and drop records missing an email, birth year or customer."""
    decoded = published.withColumn("value_text", utf8_text(F.col(value_col)))
    parsed = decoded.select(
        "*", expand_struct_once(parse_json_object("value_text", _PAIR_TEXT_SCHEMA))
    )
    score = F.col("score")
    return parsed.dropna(subset=["email", "birthYear", "customer"]).withColumn(
        "score", F.when(score.rlike(_SCORE_PATTERN), score.try_cast("float"))
    )


def reconcile_deliveries(
    spark: SparkSession, topics: Topics, published: DataFrame
) -> DataFrame:
    """Return the `expected` and `published` record counts for each distinct payload."""
    versions = profiles(topics.changes.history(spark)).groupBy("email", "birthYear")
    scores = scores_with_customer(topics.risk.history(spark)).groupBy(
        "customer", "score"
    )
    # Multiply the group counts to avoid materialising duplicate pairs in the join.
    expected = (
        versions.agg(F.count("*").alias("versions"))
        .join(with_shuffle_hint(scores.count()), F.expr("email = customer"))
        .select(
            *PAIR_COLUMNS,
            F.expr("versions * count AS expected"),
            F.lit(0).alias("published")
        )
    )
    actual = published.select(*PAIR_COLUMNS, F.lit(0), F.lit(1))
    return (
        expected.union(actual).groupBy(*PAIR_COLUMNS).agg(*delivery_count_aggregates())
    )


def delivery_count_aggregates() -> list[Column]:
    """Return aggregate expressions that sum the `expected` and `published` counts."""
    return [F.sum(name).alias(name) for name in ("expected", "published")]
