import random
import zlib
from collections import defaultdict
from math import ceil

import numpy as np
import pytest

from riskweave.llm.bins import best_fit_decreasing, bin_count_lower_bound
from riskweave.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from riskweave.llm.queries import packed_sequences
from riskweave.llm.tokens import Encoder, tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, table
from tests.llm.test_tokens import BYTES, packed, reference_token_ids


def reference_pieces(documents):
    for (doc_id, _), ids in zip(
        documents, reference_token_ids(BYTES, [text for _, text in documents], 2)
    ):
        boundaries = [0, *range(len(ids), 0, -1024)[::-1]]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece, start, end - start, packed(ids[start:end])


def count_sequences(rows, capacity=1024):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def optimal_sequence_count(sizes, capacity, residuals=()):
    if not sizes:
        return len(residuals)
    size, *rest = sizes
    candidates = {tuple(sorted((*residuals, capacity - size)))} | {
        tuple(sorted((*residuals[:i], residual - size, *residuals[i + 1 :])))
        for i, residual in enumerate(residuals)
        if residual >= size
    }
    return min(
        optimal_sequence_count(rest, capacity, candidate) for candidate in candidates
    )


def test_optimal_bin_count_is_between_lower_bound_and_best_fit():
    rng, tighter_bound_count = random.Random(2), 0
    for _ in range(400):
        capacity = rng.randint(1, 30)
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 8))]
        bound = bin_count_lower_bound(np.array(sizes), capacity)
        bin_ids, _ = best_fit_decreasing(np.array(sizes), capacity)
        assert (
            ceil(sum(sizes) / capacity)
            <= bound
            <= optimal_sequence_count(sizes, capacity)
            <= len(set(bin_ids))
        )
        tighter_bound_count += bound > ceil(sum(sizes) / capacity)
    assert tighter_bound_count > 40
    assert bin_count_lower_bound(np.full(100, 34), 100) == 50


def test_best_fit_assigns_item_to_fullest_bin_that_fits():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 4, 7, 5]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([3, 3, 2, 3], [9, 5, 0, 0])


def test_sample_pieces_match_reference_and_pack_efficiently(
    spark, sample_dir, sample_documents
):
    rows = packed_sequences(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(sample_documents)
    ]
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert count_sequences(rows) < 1.005 * sum(row.length for row in rows) / 1024


def test_exchanges_between_partitions_with_gaps_reduce_sequence_count(spark):
    rng = random.Random(4)
    pieces_df = table(
        spark, [(n, rng.randint(15, 55)) for n in range(3000)], "n int, length int"
    )
    before, after = (
        pack_pieces(pieces_df, 100, 40, exchanges).collect() for exchanges in (0, 4)
    )
    assert sorted(row.n for row in after) == list(range(3000))
    assert any(row.gap for row in before) and not all(row.gap for row in before)
    assert count_sequences(after, 100) < count_sequences(before, 100)


def test_edge_case_rows_are_assembled_at_assigned_offsets(spark):
    encoder = Encoder(spark, tokenizer_file(BYTES), 2)
    packed_df = pack_pieces(split_into_pieces(table(spark, EDGE_CASE_ROWS), encoder))
    rows = packed_df.collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        reference_pieces(EDGE_CASE_ROWS)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(rows)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )
    assert pack_pieces(split_into_pieces(table(spark, []), encoder)).isEmpty()


def test_accepts_null_and_zero_lengths_and_rejects_oversized_pieces(spark):
    pieces_df = table(
        spark, [(None, "x"), (0, "x"), (4, "x"), (6, "x")], "length int, offset string"
    )
    assert count_sequences(pack_pieces(pieces_df, 10).collect(), 10) == 1
    with pytest.raises(ValueError, match="1 pieces have a length outside 0 to 5"):
        pack_pieces(pieces_df, 5)
