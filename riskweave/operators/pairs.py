"""Join profiles to risk scores on email and serialize the resulting pairs for publishing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.documents import expand_struct_once, parse_json_object
from riskweave.functions.scores import needs_exponent, format_scientific
from riskweave.operators.lookups import broadcast_if_small
from riskweave.schemas import PAIR_SCHEMA
from riskweave.storage.scratch import materialize

PAIR_COLUMNS = tuple(PAIR_SCHEMA.names)

# Limits for the time-bounded join: how long before or after a score its profile may be sent,
# and how late out-of-order records may arrive.
LOOKBACK = timedelta(days=7)
LOOKAHEAD = timedelta(hours=1)
WATERMARK_DELAY = timedelta(days=3)


def pairs(profiles: DataFrame, scores: DataFrame) -> DataFrame:
    """Join profiles to scores on exact email match, without deduplicating versions or resends.

    The result has `PAIR_COLUMNS`, `profile_ts` and the score's `record_ts`. Pass the profiles
    through `prepare_profiles_for_join` first to handle skewed keys in batch jobs.
    """
    profiles = profiles.withColumnRenamed("record_ts", "profile_ts")
    joined = profiles.join(scores, F.expr("email = customer"))
    return joined.select(*PAIR_COLUMNS, "profile_ts", "record_ts")


def salted_join_condition() -> Column:
    """Return the join condition equivalent to `pairs` for streams salted with `Lanes`."""
    return F.expr("email = customer AND profile_lane = lane")


def prepare_profiles_for_join(profiles: DataFrame) -> DataFrame:
    """Materialize batch profiles for `pairs`; broadcast them if small, else let AQE handle skew."""
    return broadcast_if_small(
        materialize(profiles.select("email", "birthYear", "record_ts"))
    )


def published_records(joined: DataFrame) -> DataFrame:
    """Serialize pairs for the graph application, with the customer as `key` and JSON as `value`."""
    score = F.col("score")
    payload = F.to_json(F.struct(*PAIR_COLUMNS), {"ignoreNullFields": "true"})
    # Java versions before 19 format very large and very small floats with redundant digits.
    reformatted = F.regexp_replace(
        payload, F.lit(r"[^:]+(?=\}\z)"), format_scientific(score)
    )
    return joined.select(
        F.col("customer").alias("key"),
        F.when(needs_exponent(score), reformatted).otherwise(payload).alias("value"),
    )


def parse_published(records: DataFrame) -> DataFrame:
    """Deserialize published records into pairs, as a downstream consumer would."""
    return records.select(
        "*", expand_struct_once(parse_json_object("value", PAIR_SCHEMA))
    ).drop("key", "value")


def count_join_sides(profiles: DataFrame, scores: DataFrame) -> DataFrame:
    """Count `profiles` and `risk_records` for each `email` on either side of the join."""
    combined = profiles.select("email", F.lit(True).alias("is_profile")).unionByName(
        scores.select(
            F.col("customer").alias("email"), F.lit(False).alias("is_profile")
        )
    )
    return combined.groupBy("email").agg(
        F.count_if("is_profile").alias("profiles"),
        F.count_if(~F.col("is_profile")).alias("risk_records"),
    )
