import re
from itertools import combinations

import numpy as np
import pytest

from riskweave.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from riskweave.llm.queries import near_duplicate_groups
from riskweave.llm.sketches import SimilarityConfig, fast_sketch
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, edited, random_text, table


def brute_force(documents, width):
    def build_shingles(text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(words) - width + 1, 1))
        return {tuple(words[start : start + width]) for start in starts} - {()}

    shingle_sets = [build_shingles(text) for _, text in documents]
    labels = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        is_candidate = labels[i] != labels[j] and 0 < 4 * len(a) <= 5 * len(
            b
        ) <= 7 * len(a)
        if is_candidate and 9 * len(a & b) >= 4 * (len(a) + len(b)):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(documents, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, row_label in zip(documents, labels)
            if row_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), doc_id == min(
            member_ids, default=None
        )


def test_sample_groups_match_brute_force(spark, sample_dir, sample_documents):
    assert to_multiset(near_duplicate_groups(spark, sample_dir)) == to_multiset(
        brute_force(sample_documents, 2)
    )


def test_preserves_connectivity_in_skewed_buckets(spark):
    """A narrow LSH band puts most texts in one bucket whose pivot is similar to only a few of them."""
    template = random_text(1, 200)
    texts = [edited(template, seed, 14) for seed in range(60)]
    texts += [edited(text, -seed, 7 + seed % 8) for seed, text in enumerate(texts, 100)]
    for seed in range(30):
        texts.append(edited(texts[-1], 1000 + seed, 10))
    documents = list(enumerate(texts))
    config = SimilarityConfig(shingle_words=2, bands=12, band_rows=1)
    expected = to_multiset(brute_force(documents, 2))
    grouped_df = group_near_duplicates(table(spark, documents), config, tile_nodes=16)
    assert to_multiset(grouped_df) == expected
    assert 50 < sum(is_canonical for *_, is_canonical in expected) < 100


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = ["a b c d e", "A\tb\nc  d e f", "k l m n", "k l m n o"]
    texts += ["É", "é", "p\u00a0q", "p q", "P Q"]
    grouped_df = group_near_duplicates(
        table(spark, enumerate(texts)), SimilarityConfig(shingle_words=2)
    )
    assert [row.component_id for row in grouped_df.orderBy("doc_id").collect()] == [
        *(0, 0, 2, 3, 4, 5, 6, 7, 7)
    ]


def test_handles_edge_case_rows(spark):
    documents = table(spark, EDGE_CASE_ROWS)
    assert to_multiset(group_near_duplicates(documents)) == to_multiset(
        brute_force(EDGE_CASE_ROWS, 5)
    )
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(
        set(EDGE_CASE_ROWS) - {(None, random_text(1, 60))}
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(table(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketch_match_rate_estimates_jaccard_similarity(size):
    """The estimate also holds for sets with far fewer elements than the sketch has coordinates."""
    rng, match_rates = np.random.default_rng(size), []
    for _ in range(100):
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        full_sketch = fast_sketch(hashes, 288)
        subset_sketch = fast_sketch(hashes[size // 5 :], 288)
        match_rates.append(np.mean(full_sketch == subset_sketch))
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.01)
    assert np.std(match_rates) < 1.2 * (0.8 * 0.2 / 288) ** 0.5


def test_sketch_fills_all_coordinates_and_union_is_elementwise_min():
    left = np.array([7], np.uint64)
    right = np.arange(100, dtype=np.uint64) * 1000
    assert len(set(fast_sketch(left, 64))) == 64
    elementwise_min = np.minimum(fast_sketch(left, 64), fast_sketch(right, 64))
    assert (fast_sketch(np.append(left, right), 64) == elementwise_min).all()
