"""Shingling and fast similarity sketches for near-duplicate detection.

Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). As with MinHash, two
sketches match in a coordinate with probability equal to the sets' Jaccard similarity, and the match
rate obeys Chernoff bounds. However, t coordinates cost O(n + t log t) rather than O(n t).
"""

from dataclasses import dataclass
from math import log

import numpy as np

from riskweave.llm.batches import rehash

_VALUE_BITS = 48
_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`shingle_words`) and Jaccard threshold (`percent`) for near duplicates.

    Two texts are a candidate pair if their sketches match in any of `bands` LSH bands of
    `band_rows` coordinates. The defaults miss about one in two million pairs at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_rows: int = 6

    def shingles(self, text: bytes) -> set[bytes]:
        """Return ASCII-lowercased word shingles. Text with too few words gives a single shingle."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def is_enough(self, overlap, left_size, right_size):
        """Check the Jaccard threshold from overlap and set sizes (scalars, arrays or columns)."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def are_similar(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        return self.is_enough(len(left & right), len(left), len(right))

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Sketch a set of hashes and return one LSH bucket key per band."""
        sketch_size = self.bands * self.band_rows
        coordinate_hashes = rehash(
            fast_sketch(hashes, sketch_size), np.arange(sketch_size)
        )
        return (
            coordinate_hashes.reshape(self.bands, self.band_rows)
            .sum(axis=1)
            .view(np.int64)
        )


def fast_sketch(hashes: np.ndarray, sketch_size: int) -> np.ndarray:
    """Compute the similarity sketch of a non-empty set of hashes.

    Each round assigns every element a bin and a value greater than any from earlier rounds. Each
    bin keeps its minimum, so the sketch is final once no bin is empty. The first `sketch_size`
    rounds choose bins by hash. The next `sketch_size` rounds each assign all elements to one bin,
    which guarantees that every bin is filled.
    """
    sketch = np.full(sketch_size, _EMPTY)
    rounds_per_batch = int(sketch_size * (log(sketch_size) + 1) / len(hashes)) + 1
    for start in range(0, 2 * sketch_size, rounds_per_batch):
        stop = min(start + rounds_per_batch, 2 * sketch_size)
        rounds = np.arange(start, stop, dtype=np.uint64)[:, None]
        round_hashes = rehash(hashes, rounds)
        bins = np.where(rounds < sketch_size, round_hashes, rounds) % sketch_size
        values = rounds << _VALUE_BITS | round_hashes >> (64 - _VALUE_BITS)
        np.minimum.at(sketch, bins.ravel().view(np.int64), values.ravel())
        if sketch.max() < _EMPTY:
            break
    return sketch
