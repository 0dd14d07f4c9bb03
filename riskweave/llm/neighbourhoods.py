"""Hashed blocking keys for matching sequences within a small edit distance."""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

from riskweave.llm.batches import rehash

_DELETION_MARKER = np.zeros(1, np.uint64)


def deletion_variants(
    word_hashes: np.ndarray, max_edits: int, start: int = 0
) -> Iterator[np.ndarray]:
    """Yield the keys of a sequence's variants with up to `max_edits` words deleted.

    As in Bocek et al., "Fast Similarity Search in Large Dictionaries" (2007), a variant records
    its deletion positions. It has a marker for each deleted word, and for each position where a
    neighbour may have an extra word. Two sequences therefore share a variant if and only if they
    are within `max_edits`, so all sequences sharing one are neighbours. There are about
    (2n) ** max_edits variants.
    """
    if max_edits > 1:
        for pos in range(start, len(word_hashes) + 1):
            for suffix_start in {pos, min(pos + 1, len(word_hashes))}:
                variant = np.concatenate(
                    [word_hashes[:pos], _DELETION_MARKER, word_hashes[suffix_start:]]
                )
                yield from deletion_variants(variant, max_edits - 1, pos + 1)
        return
    # A key is the sum of (word, position) hashes, so all keys can be computed in one pass.
    positions = np.arange(len(word_hashes) + 1)
    base_hashes = rehash(word_hashes, positions[:-1])
    marker_hashes = rehash(_DELETION_MARKER, positions)
    shift_deltas = np.append(
        rehash(word_hashes, positions[1:]) - base_hashes, _DELETION_MARKER
    )
    deletion_deltas = marker_hashes[:-1] - base_hashes
    insertion_deltas = marker_hashes + np.cumsum(shift_deltas[::-1])[::-1]
    yield np.concatenate(
        [deletion_deltas[start:], insertion_deltas[start:]]
    ) + base_hashes.sum()


def segment_keys(words: Sequence[bytes], max_edits: int) -> list[int]:
    """Return a small set of keys such that any sequence within `max_edits` shares at least one.

    If the shorter sequence is split into `max_edits + 1` segments, at least one is unedited and
    appears in the other at nearly the same position (Li et al., "Pass-Join", 2011).
    """
    keys = set()
    for length_diff in range(max_edits + 1):
        shorter_length = len(words) - length_diff
        for segment in range(max_edits + 1):
            start, end = (
                shorter_length * boundary // (max_edits + 1)
                for boundary in (segment, segment + 1)
            )
            n_remaining = max_edits - segment
            min_shift = max(-segment, length_diff - n_remaining)
            max_shift = min(segment, length_diff + n_remaining)
            for shift in range(min_shift, max_shift + 1):
                text = b" ".join(words[start + shift : end + shift])
                keys.add(
                    xxh3_64_intdigest(text, shorter_length * (max_edits + 1) + segment)
                    >> 1
                )
    return list(keys)


def within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`."""
    mismatches = (
        pos
        for pos, left_item, right_item in zip(count(), left, right)
        if left_item != right_item
    )
    if (pos := next(mismatches, None)) is None:
        return abs(len(left) - len(right)) <= max_edits
    return max_edits > 0 and any(
        within_edit_distance(
            left[pos + left_skip :], right[pos + right_skip :], max_edits - 1
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )
