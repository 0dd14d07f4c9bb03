"""Arrow batch and hashing helpers for Python code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2**20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about 1 MiB of text in `column`.

    This limits memory use, as Python objects are many times larger than their source text.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        _, starts, lengths = np.unique(
            np.cumsum(sizes + 1) // SLICE_BYTES, return_index=True, return_counts=True
        )
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert strings to UTF-8 bytes, on which `lower` and `split` are ASCII-only."""
    return texts.cast(pa.large_binary()).to_pylist()


def hash_items(items: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each item that is stable across processes."""
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64)


def rehash(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Derive an independent hash for each input hash and seed using the SplitMix64 finalizer."""
    mixed = hashes + seeds.astype(np.uint64) * 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)
