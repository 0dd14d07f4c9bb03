import random
from functools import cache
from itertools import combinations, product

import pytest

from riskweave.llm.batches import hash_items
from riskweave.llm.line_dedup import (
    EditThreshold,
    deduplicate_lines,
    drop_repeated_lines,
)
from riskweave.llm.neighbourhoods import (
    deletion_variants,
    segment_keys,
    within_edit_distance,
)
from riskweave.llm.queries import deduplicated_lines
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, random_text, table


@cache
def distance(one: tuple, other: tuple) -> int:
    if not one or not other:
        return len(one) + len(other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


def brute_force(documents, is_near_duplicate, min_words):
    seen, long_lines = set(), []
    for doc_id, text in sorted(documents):
        retained_lines = []
        for line in text.split("\n"):
            words = tuple(line.encode().split())
            is_long = len(words) >= min_words
            if not (
                words in seen
                or is_long
                and any(is_near_duplicate(words, prev) for prev in long_lines)
            ):
                retained_lines.append(line)
            long_lines += [words] * (is_long and words not in seen)
            seen |= {words} - {()}
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


@pytest.mark.parametrize("edits", [1, 2])
def test_sequences_share_deletion_variant_iff_within_edit_distance(edits):
    sequences = [
        words for size in range(3, 7) for words in product([b"a", b"b"], repeat=size)
    ]
    variants = {
        words: {
            key for keys in deletion_variants(hash_items(words), edits) for key in keys
        }
        for words in sequences
    }
    for left, right in combinations(sequences, 2):
        is_match = distance(left, right) <= edits
        assert (
            bool(variants[left] & variants[right])
            == is_match
            == within_edit_distance(left, right, edits)
        )
        assert not is_match or set(segment_keys(left, edits)) & set(
            segment_keys(right, edits)
        )


@pytest.mark.parametrize("bound", [EditThreshold(1, 4), EditThreshold(2, 6)])
def test_dedup_of_dense_near_duplicates_matches_brute_force(spark, bound):
    rng = random.Random(1)

    def generate_line():
        return rng.choice([" ", "\t "]).join(rng.choices("abcd", k=rng.randint(0, 9)))

    documents = [
        (n, "\n".join(generate_line() for _ in range(5)))
        for n in rng.sample(range(999), 50)
    ]
    expected = brute_force(
        documents, lambda a, b: distance(a, b) <= bound.edits, bound.min_words
    )
    assert to_multiset(
        deduplicate_lines(table(spark, documents), bound)
    ) == to_multiset(expected)


def test_sample_dedup_matches_brute_force(spark, sample_dir, sample_documents):
    def is_near_duplicate(one, other):
        return (one[1] == other[1] or one[-2] == other[-2]) and within_edit_distance(
            one, other, 1
        )

    expected = brute_force(sample_documents, is_near_duplicate, min_words=8)
    assert to_multiset(deduplicated_lines(spark, sample_dir)) == to_multiset(expected)


def test_keeps_only_first_occurrence_of_template_line(spark):
    template = "posted by user{0} in the general section today\nbody{0}"
    documents = [(n, template.format(n)) for n in range(3000)]
    expected = [(*documents[0], 0), *((n, f"body{n}", 1) for n in range(1, 3000))]
    assert to_multiset(
        deduplicate_lines(table(spark, reversed(documents)))
    ) == to_multiset(expected)


def test_handles_edge_case_rows(spark):
    duplicate_row = (None, random_text(1, 60))
    unchanged_rows = [
        (row[0], row[1] or "", 0) for row in EDGE_CASE_ROWS if row != duplicate_row
    ]
    expected = [*unchanged_rows, (None, "", 1)]
    assert to_multiset(deduplicate_lines(table(spark, EDGE_CASE_ROWS))) == to_multiset(
        expected
    )
    assert deduplicate_lines(table(spark, [])).isEmpty()


def test_filter_updates_lengths_and_drops_emptied_documents(spark):
    rows = [(1, "a\nb", 3), (2, "b\n\na", 4), (3, "a\né", None), (4, None, None)]
    documents = table(spark, rows, "doc_id int, text string, n_chars int")
    deduped_df = drop_repeated_lines(documents)
    assert deduped_df.dtypes == documents.dtypes
    assert to_multiset(deduped_df, "doc_id", "text", "n_chars") == to_multiset(
        [rows[0], (3, "é", 1), rows[3]]
    )
