import random
import re
from collections import Counter
from itertools import accumulate
from math import comb

from pyspark.sql import functions as F

from riskweave.llm.corpus import read_table
from riskweave.llm.quality import evaluate_quality
from riskweave.llm.queries import quality_verdicts
from riskweave.llm.risk_control import (
    RiskGuarantee,
    allowed_failures,
    certified_cutoffs,
)
from tests.compare import evaluate
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, random_text, table

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def reference_counts(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_sample_counts_match_reference(spark, sample_dir, sample_documents):
    expected = (reference_counts(*row) for row in sample_documents)
    assert to_multiset(
        quality_verdicts(spark, sample_dir), *COUNT_COLUMNS
    ) == to_multiset(expected)


def test_edge_case_rows_without_usable_labels_fail_only_base_rules(spark):
    half_repeated = f"{random_text(1, 13)} {random_text(2, 26)} {random_text(1, 13)}"
    texts = ["a a a", "a a a a", "x\n\n \n \nx\nx \nx"]
    texts += [
        random_text(1, 49),
        random_text(1, 50),
        half_repeated,
        f"{half_repeated} #",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 10)]
    docs_df = table(spark, [(*row, None) for row in rows], DOCUMENTS)
    result_df = evaluate_quality(
        docs_df, table(spark, [(5, None), (None, 1), (6, 0), (6, 1)], LABELS)
    )
    assert to_multiset(result_df, *COUNT_COLUMNS) == to_multiset(
        reference_counts(*row) for row in rows
    )
    assert result_df.filter("kept = base_failed OR cutoff IS NOT NULL").isEmpty()
    assert evaluate_quality(
        table(spark, [], DOCUMENTS), table(spark, [], LABELS)
    ).isEmpty()


def test_allowed_failures_match_exact_binomial_test(spark):
    def reference_allowed_failures(trials):
        terms = (comb(trials, k) * 19 ** (trials - k) for k in range(trials // 20 + 1))
        outcomes = 20**trials
        return sum(100 * tail <= outcomes for tail in accumulate(terms)) - 1

    trials = [0, 1, 89, 90, 500, 20_000]
    actual = evaluate(spark, lambda n: allowed_failures(n, 0.05, 0.01), trials, "long")
    assert actual == list(map(reference_allowed_failures, trials)) and actual[2:4] == [
        -1,
        0,
    ]


def test_risk_guarantee_holds_simultaneously_across_strata(spark):
    """Good documents have uniform scores, so each cutoff's true false rejection rate is known.

    The bad documents make lower cutoffs preferable.
    """
    rng = random.Random(5)
    rows = [(n % 100, rng.random(), True) for n in range(40_000)]
    rows += [(n % 100, rng.uniform(0.7, 1), False) for n in range(30_000)]
    rows += [(-1, 0.1, True)] * 50 + [(-1, 0.9, False)] * 50
    holdout_df = spark.createDataFrame(rows, "stratum int, score double, good boolean")
    guarantee = RiskGuarantee(false_rejections=0.1, step=1 / 200, steps=200)
    cutoffs = dict(
        certified_cutoffs(holdout_df, guarantee).select("stratum", "cutoff").collect()
    )
    assert cutoffs.keys() == set(range(100))
    assert min(cutoffs.values()) >= 0.9

    tails = accumulate(comb(400, k) * 0.1**k * 0.9 ** (400 - k) for k in range(40))
    max_failures = sum(tail <= 0.05 / 101 for tail in tails) - 1
    for stratum, cutoff in cutoffs.items():
        good_rows, bad_rows = (
            rows[stratum:40_000:100],
            rows[40_000 + stratum : 70_000 : 100],
        )
        rejected = {
            level: [
                sum(row[1] > level / 200 for row in group)
                for group in (good_rows, bad_rows)
            ]
            for level in range(201)
        }
        candidates = [
            (n_bad - n_good, level)
            for level, (n_good, n_bad) in rejected.items()
            if n_good <= max_failures
        ]
        assert round(200 * cutoff) == max(candidates)[1]


def test_cutoffs_are_calibrated_per_stratum(spark):
    """Uppercase text indicates low quality in one language but is normal in another."""
    rows = [(n, random_text(n, 60), "low") for n in range(200)]
    rows += [
        (n, random_text(n, 60).upper(), "low" if n < 230 else None)
        for n in range(200, 430)
    ]
    labels = [(n, int(n not in range(200, 230))) for n in range(0, 430, 2)]
    result_df = evaluate_quality(
        table(spark, rows, DOCUMENTS), table(spark, labels, LABELS)
    )
    rejected = to_multiset(result_df.filter("NOT kept"), "doc_id", "worst_rule")
    assert rejected == to_multiset((n, "capitals") for n in range(200, 230))


def test_cutoffs_generalise_to_unseen_documents(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_unseen = F.col("doc_id") % 3 == 0
    result_df = evaluate_quality(
        docs_df.withColumn("all", F.lit("all")), labels_df.filter(~is_unseen), "all"
    )
    eval_df = result_df.join(labels_df, "doc_id").filter(
        is_unseen & ~F.col("base_failed")
    )
    confusion_matrix = to_multiset(eval_df, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
