"""A DataFrame-backed blocked Bloom filter, built and probed with column expressions.

Each value maps to one cache-line-sized block (Putze et al., "Cache-, Hash- and Space-Efficient
Bloom Filters", 2007) and sets one bit in each of its eight words, so a probe is a single lookup.
"""

import operator
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.corpus import stored

_WORD_INDEXES = range(8)
_BLOCK_BYTES = 64


class BlockedBloomFilter:
    """Bloom filter over the values of a single-column DataFrame.

    Its size is capped at `max_bytes` so it can always be broadcast. Exceeding its capacity raises
    the false positive rate but never causes false negatives.
    """

    def __init__(
        self, values: DataFrame, bits_per_value: int = 16, max_bytes: int = 64 * 2**20
    ):
        target_blocks = ceil(values.count() * bits_per_value / (8 * _BLOCK_BYTES))
        self._blocks = max(min(target_blocks, max_bytes // _BLOCK_BYTES), 1)
        hashed = F.col("hashed")
        words = F.array(*(F.bit_or(_bit_mask(hashed, i)) for i in _WORD_INDEXES))
        by_block = values.select(F.xxhash64("*").alias("hashed")).groupBy(
            self._block(hashed)
        )
        self._table = stored(by_block.agg(words).toDF("block", "words"))

    def probe(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add a boolean `output_col` that is false only if `input_col` is not in the filter."""
        hashed, words = F.col("hashed"), F.col("words")
        is_set = (words[i].bitwiseAND(_bit_mask(hashed, i)) != 0 for i in _WORD_INDEXES)
        return (
            df.select(F.struct("*").alias("row"), F.xxhash64(input_col).alias("hashed"))
            .join(
                F.broadcast(self._table), self._block(hashed) == F.col("block"), "left"
            )
            .select(
                "row.*",
                reduce(operator.and_, is_set, words.isNotNull()).alias(output_col),
            )
        )

    def _block(self, hashed: Column) -> Column:
        return F.pmod(hashed, self._blocks)


def _bit_mask(hashed: Column, word_index: int) -> Column:
    bit_index = F.pmod(F.hash(hashed, F.lit(word_index)), 64)
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
