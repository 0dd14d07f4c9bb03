"""A blocked Bloom filter stored as a table, so it does not have to fit in one machine's memory.

All bits for a key fall in one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007), so building the filter takes one aggregation by word and probing it takes one join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.storage.scratch import materialize

BLOOM_FILTER_SCHEMA = "word long, bits long, words long"

# Allocating 16 bits per key and setting 6 gives a false positive rate of about 1 in 250.
KEYS_PER_WORD = 4
BITS_SET_PER_KEY = 6
# Cap the prefilter at 16 MB of bits. Beyond that capacity, its false positive rate increases.
MAX_SCREEN_WORDS = 2**21


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on `key`, one row per non-zero word; `words` is the total word count."""
    hashes = df.select(F.xxhash64(key).alias("hash")).distinct()
    num_words = hashes.agg(F.ceil(F.count("*") / KEYS_PER_WORD)).scalar()
    return (
        hashes.withColumn("words", num_words)
        .groupBy(F.pmod("hash", "words").alias("word"))
        .agg(
            F.bit_or(_bit_mask(F.col("hash"))).alias("bits"),
            F.max("words").alias("words"),
        )
    )


def with_membership(
    df: DataFrame, key: str, bloom_filter: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column `name` that flags keys in the filter, with rare false positives."""
    key_hash = F.xxhash64(key)
    indexed = df.withColumn(
        "word", F.pmod(key_hash, bloom_filter.select("words").limit(1).scalar())
    )
    missing_bits = _bit_mask(key_hash).bitwiseAND(F.bitwise_not(F.zeroifnull("bits")))
    joined = indexed.join(bloom_filter.select("word", "bits"), "word", "left")
    return joined.select(*df.columns, (missing_bits == 0).alias(name))


class BloomPrefilter:
    """A size-capped Bloom filter on a materialized DataFrame's keys, probed without a shuffle.

    Use it before an exact join on those keys to filter out most unmatched rows.
    """

    def __init__(self, df: DataFrame, key: str):
        self._length = min(df.count() // KEYS_PER_WORD + 1, MAX_SCREEN_WORDS)
        key_hash = F.xxhash64(key)
        by_word = df.groupBy(F.pmod(key_hash, self._length).alias("_word"))
        self._words = F.broadcast(
            materialize(by_word.agg(F.bit_or(_bit_mask(key_hash)).alias("_bits")))
        )

    def marked(self, df: DataFrame, key: Column, name: str = "passes") -> DataFrame:
        """Add a boolean column `name`: true if the key may be in the filter, false for null keys."""
        key_hash = F.col("_hash")
        missing_bits = _bit_mask(key_hash).bitwiseAND(
            F.bitwise_not(F.zeroifnull("_bits"))
        )
        return (
            df.withColumn("_key", key)
            .withColumn("_hash", F.when(F.isnotnull("_key"), F.xxhash64("_key")))
            .join(self._words, F.pmod(key_hash, self._length) == F.col("_word"), "left")
            .select(*df.columns, (missing_bits == 0).alias(name))
        )


def _bit_mask(key_hash: Column) -> Column:
    """Build a key's bit mask within its word, using 6-bit chunks of a second hash as positions."""
    positions = (
        F.shiftright(F.xxhash64(key_hash), 6 * i).bitwiseAND(63)
        for i in range(BITS_SET_PER_KEY)
    )
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
