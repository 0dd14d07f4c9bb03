"""Find token n-grams shared across pages using a suffix array."""

from collections.abc import Sequence

import numpy as np

from riskweave.llm.batches import rehash


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix offsets sorted by their first `depth` tokens, and the corresponding ranks.

    Suffixes with equal prefixes share a rank and stay in text order. Uses prefix doubling
    (Manber and Myers, 1993).
    """
    keys, prefix_length = tokens, 1
    while True:
        ranks = np.unique(keys, return_inverse=True)[1] + 1
        if prefix_length >= depth:
            order = np.argsort(ranks, kind="stable")
            return order, ranks[order]
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (len(tokens) + 1)
        keys[:-step] += ranks[step:]
        prefix_length += step


def shared_runs(
    pages: Sequence[np.ndarray], length: int, min_pages: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `run_keys` and page counts of n-grams found on at least `min_pages` pages.

    Each n-gram has `length` tokens. A longer repeated substring is reported as all of its n-grams.
    """
    if not pages:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    tokens = np.concatenate(pages)
    sizes = [len(page) for page in pages]
    page_indices = np.repeat(np.arange(len(pages)), sizes)
    order, ranks = suffix_array(tokens, length)
    within_page = order + length <= np.cumsum(sizes)[page_indices[order]]
    order = order[within_page]
    ranks = ranks[within_page]

    is_new_run = np.diff(ranks, prepend=0) != 0
    is_new_page = is_new_run | (np.diff(page_indices[order], prepend=-1) != 0)
    n_pages = np.bincount(np.cumsum(is_new_run)[is_new_page] - 1)
    starts = order[is_new_run][n_pages >= min_pages]
    return run_keys(tokens, starts, length), n_pages[n_pages >= min_pages]


def run_keys(tokens: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of `length` tokens at each start offset."""
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        keys = rehash(tokens[starts + offset], keys)
    return keys.view(np.int64)
