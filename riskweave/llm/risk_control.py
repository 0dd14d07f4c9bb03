"""Calibrate score cutoffs with a provable bound on each stratum's false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). For each stratum and cutoff, an exact
binomial test on labelled rows checks the null hypothesis that too many good rows are rejected. The
significance level is split across strata (Bonferroni correction). Within a stratum, fixed-sequence
testing from the most lenient cutoff needs no further correction. The guarantee holds for all
certified cutoffs simultaneously, so the same labels can be used to select the best one.
"""

from dataclasses import dataclass
from math import log, log1p

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.corpus import stored
from riskweave.operators.lookups import with_shuffle_hint


@dataclass(frozen=True)
class RiskGuarantee:
    """With probability `confidence`, no stratum's false rejection rate exceeds `false_rejections`.

    Candidate cutoffs are the multiples of `step` up to `steps * step`.
    """

    false_rejections: float = 0.05
    confidence: float = 0.95
    step: float = 1 / 16
    steps: int = 256


def certified_cutoffs(
    holdout: DataFrame, guarantee: RiskGuarantee = RiskGuarantee()
) -> DataFrame:
    """Select the score cutoff above which rows can be rejected in each stratum.

    `holdout` must contain independent rows of `stratum`, `score` and `good`. Returns each stratum's
    `cutoff`, its good row count (`n_good`), how many of those may be rejected (`allowed`), and the
    `good_rejected` and `bad_rejected` counts. The certified cutoff with the fewest
    misclassifications is selected, with ties going to the most lenient. Strata with too few good
    rows to certify any cutoff are omitted.
    """
    level = F.least(F.ceil(F.col("score") / guarantee.step), F.lit(guarantee.steps + 1))
    histogram = stored(
        holdout.groupBy("stratum", F.greatest(level, F.lit(0)).alias("level")).agg(
            F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
        )
    )
    strata = histogram.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    alpha = (1 - guarantee.confidence) / max(strata.count(), 1)
    max_failures = allowed_failures(F.col("n_good"), guarantee.false_rejections, alpha)
    levels = F.explode(F.sequence(F.lit(0), F.lit(guarantee.steps + 1)))
    grid = stored(strata.withColumn("allowed", max_failures)).withColumn(
        "level", levels
    )

    stratum_window = Window.partitionBy("stratum").orderBy(F.desc("level"))
    above_cutoff_window = stratum_window.rowsBetween(Window.unboundedPreceding, -1)
    candidates = grid.join(
        with_shuffle_hint(histogram), ["stratum", "level"], "left"
    ).select(
        "stratum",
        (F.col("level") * guarantee.step).alias("cutoff"),
        "n_good",
        "allowed",
        F.sum(F.zeroifnull("good")).over(above_cutoff_window).alias("good_rejected"),
        F.sum(F.zeroifnull("bad")).over(above_cutoff_window).alias("bad_rejected"),
    )
    # Rejections grow monotonically, so this filter is the same as stopping at the first failed test.
    certified = candidates.filter("good_rejected <= allowed")
    net_errors = F.col("good_rejected") - F.col("bad_rejected")
    rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy(net_errors, F.desc("cutoff"))
    )
    return certified.withColumn("merit", rank).filter("merit = 1").drop("merit")


def allowed_failures(n_trials: Column, rate: float, alpha: float) -> Column:
    """Return the maximum failure count that still certifies a failure rate below `rate`, or -1.

    This is the largest k with P(Binomial(n_trials, rate) <= k) <= alpha, meaning the
    Clopper-Pearson upper bound is at most `rate`. Terms are computed in log space because the
    first ones would underflow a double.
    """

    def add_term(acc: Column, n_failures: Column) -> Column:
        tail = acc["tail"] + F.exp(acc["log_term"])
        log_ratio = (
            F.log((n_trials - n_failures) / (n_failures + 1)) + log(rate) - log1p(-rate)
        )
        return F.struct(
            (acc["log_term"] + log_ratio).alias("log_term"),
            tail.alias("tail"),
            F.when(tail <= alpha, n_failures)
            .otherwise(acc["allowed"])
            .alias("allowed"),
        )

    initial = F.struct(
        (n_trials * log1p(-rate)).alias("log_term"),
        F.lit(0.0).alias("tail"),
        F.lit(-1).cast("long").alias("allowed"),
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(n_trials * rate)), initial, add_term
    )["allowed"]
