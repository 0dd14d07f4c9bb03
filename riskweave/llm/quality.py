"""Heuristic quality filters with cutoffs calibrated on labelled documents.

Each rule divides one low-quality signal by its conventional threshold, and a document's severity
is the maximum of these ratios. The rules are fixed in advance, so all labelled documents serve as
a holdout set. They determine how the thresholds are scaled in each stratum; see `risk_control`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.arrays import bind
from riskweave.llm.corpus import coerce_id, stored, coerce_text
from riskweave.llm.risk_control import RiskGuarantee, certified_cutoffs
from riskweave.operators.lookups import (
    broadcast_if_small,
    with_shuffle_hint,
    prepare_for_skew_join,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]+"


class QualityRule(NamedTuple):
    """A conventional `limit` on the ratio `part / whole` of two `text_counts` fields."""

    name: str
    part: str
    whole: str
    limit: float


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", 0.2),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.25),
    QualityRule("long_words", "word_chars", "n_words", 10.0),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", 0.3),
)


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = QUALITY_RULES,
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Return text statistics and a filter decision for every row.

    Texts with fewer than 50 words, or with over half their words in repeated trigrams, are marked
    `base_failed`, as are null and empty texts. The rest are `kept` unless their `severity` exceeds
    their stratum's `cutoff`; the guarantee applies only to these rows. `worst_rule` is the rule
    with the highest severity. A stratum with too few labels has a null cutoff and is not filtered
    further. Null is treated as its own stratum.

    `labels` has columns `doc_id` and `quality` (1 means good). Null labels and labels with null
    ids are ignored, duplicate texts count once, and a text with conflicting labels counts as good.
    """
    text_stats = documents.select(
        coerce_id(),
        F.struct(F.col(stratum_col).cast("string")).alias("stratum"),
        F.xxhash64(coerce_text()).alias("text_hash"),
        F.inline(F.array(text_counts(coerce_text()))),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    worst = F.array_max(F.array(*map(_severity, rules)))
    scored = stored(
        text_stats.withColumns(
            {
                "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
                "severity": worst["severity"],
                "worst_rule": worst["rule"],
            }
        )
    )
    cutoffs = certified_cutoffs(
        _holdout(scored.filter("NOT base_failed"), labels), guarantee
    )
    cutoffs = broadcast_if_small(stored(cutoffs.select("stratum", "cutoff")))
    passes_filters = F.expr(
        "NOT base_failed AND (cutoff IS NULL OR severity <= cutoff)"
    )
    evaluated = scored.join(cutoffs, "stratum", "left").withColumn(
        "kept", passes_filters
    )
    return evaluated.drop("stratum", "text_hash")


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the rules, splitting words on ASCII whitespace.

    Blank lines are ignored. `n_dup_lines` counts lines that duplicate an earlier line, and
    `n_repeat_words` counts words in a trigram that occurs more than once.
    """

    def compute_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]

        def build_counts_struct(characters: Column) -> Column:
            def count_matching_chars(pattern: str) -> Column:
                return F.length(characters) - F.length(
                    F.regexp_replace(characters, pattern, "")
                )

            counts = {
                "n_words": F.size(words),
                "word_chars": F.length(characters),
                "n_symbols": count_matching_chars(_SYMBOLS),
                "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
                "n_repeat_words": bind(words, _count_repeated_trigram_words),
                "n_lines": F.size(lines),
                "n_capitals": count_matching_chars(r"\p{Lu}+"),
                "n_non_letters": count_matching_chars(r"[^\p{L}\p{M}]+"),
            }
            return F.struct(
                *(count.cast("long").alias(name) for name, count in counts.items())
            )

        return bind(F.concat_ws("", words), build_counts_struct)

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD)
    ).alias("lines")
    return bind(F.struct(all_words, non_blank_lines), compute_counts)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words in repeated trigrams, sorting the trigrams so duplicates are adjacent."""

    def make_trigram(start: Column) -> Column:
        phrase = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            return trigram["phrase"].isin(
                F.get(trigrams, index - 1)["phrase"],
                F.get(trigrams, index + 1)["phrase"],
            )

        repeated = F.filter(trigrams, is_repeated)
        positions = F.transform(
            repeated, lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    all_trigrams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), make_trigram)
    return F.when(
        F.size(words) > 3, bind(F.sort_array(all_trigrams), count_covered_words)
    ).otherwise(0)


def _severity(rule: QualityRule) -> Column:
    severity = F.zeroifnull(F.try_divide(rule.part, rule.whole)) / rule.limit
    return F.struct(severity.alias("severity"), F.lit(rule.name).alias("rule"))


def _holdout(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `stratum`, `score` and `good` for each distinct labelled text in each stratum."""
    doc_labels = labels.select(
        coerce_id(), (F.col("quality").cast("int") == 1).alias("good")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("good").alias("good"))
    labelled = scored.join(
        with_shuffle_hint(prepare_for_skew_join(doc_labels, "doc_id")), "doc_id"
    )
    return labelled.groupBy("stratum", "text_hash").agg(
        F.max("severity").alias("score"), F.max("good").alias("good")
    )
