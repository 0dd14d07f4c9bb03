"""Benchmark contamination detection using a size-partitioned MinHash containment search.

Containment is the fraction of an item's distinct word shingles that appear in a document. Jaccard
similarity is unsuitable because a short item is a tiny fraction of a long document. Following Zhu
et al., "LSH Ensemble" (2016), the sets are partitioned by size, and each partition's sketch length
is derived from the containment threshold and the partition's upper size bound:

1. An item's sketch holds its smallest shingle hashes, a few more than the number allowed to be
   missing for the largest item in its partition. A document that contains the item must match at
   least those few, so there are no false negatives.
2. A document's sketch holds its shingle hashes up to the maximum sketch hash of any partition
   whose items it is long enough to contain, so the sketch grows with the document.
3. Candidate pairs with enough matching hashes are verified against the actual shingles.

Items shorter than one shingle are partitioned by word count, and documents are shingled at every
width present in the benchmark.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.arrays import bind
from riskweave.llm.corpus import (
    document_key,
    coerce_id,
    keyed_rows,
    keyed_texts,
    stored,
    coerce_text,
)
from riskweave.operators.lookups import broadcast_if_small, with_shuffle_hint

_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ContainmentRule:
    """Match rule: a document needs at least `percent`% of an item's `shingle_words`-word shingles.

    `agreements` is the minimum number of min-hashes a candidate must share with a sufficiently
    long item. Higher values mean longer sketches and fewer false positive candidates.
    """

    shingle_words: int = 5
    percent: int = 80
    agreements: int = 3

    def may_lack(self, shingle_count: Column) -> Column:
        """Return how many of `shingle_count` shingles may be missing from a matching document."""
        return F.floor(shingle_count.cast("long") * (100 - self.percent) / 100)


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) that it contains.

    The columns are `doc_id`, `item_id`, `shared_shingles`, `item_shingles` and `containment`. Words
    are case-insensitive runs of letters and digits. An item shorter than the shingle width forms a
    single shingle and matches any document that has its words consecutively. Text without words
    never matches. Duplicate rows in either table count once, and null IDs are preserved.
    """
    return _find_matches(documents, benchmark, rule).select(
        "key.doc_id",
        "item_id",
        "shared_shingles",
        "item_shingles",
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Drop documents matched by `find_benchmark_items`, leaving the other rows unchanged."""
    contaminated = stored(
        _find_matches(documents, benchmark, rule).select("key").distinct()
    )
    return (
        keyed_rows(documents)
        .join(broadcast_if_small(contaminated), "key", "anti")
        .select("row.*")
    )


def with_passages(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Return `item_id` and `text` for each item and its passages, to match text with lines removed.

    A passage is a line plus as many following lines as needed to reach `min_words` words.
    Shorter text, such as a heading or a boilerplate question, also occurs in unrelated documents.
    """

    def extend_passage(acc: Column, line: Column) -> Column:
        return F.when(F.size(acc) < min_words, F.concat(acc, line)).otherwise(acc)

    def build_passages(lines: Column) -> Column:
        passages = F.transform(
            lines,
            lambda line, i: F.aggregate(
                F.slice(lines, i + 2, min_words), line, extend_passage
            ),
        )
        valid_passages = F.filter(passages, lambda words: F.size(words) >= min_words)
        return F.transform(valid_passages, lambda words: F.array_join(words, " "))

    lines = F.filter(
        F.transform(F.split("text", "\n"), _words), lambda words: F.size(words) > 0
    )
    texts = F.array_prepend(bind(lines, build_passages), F.col("text"))
    return benchmark.select("item_id", coerce_text()).select(
        "item_id", F.explode(texts).alias("text")
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    items = _sketch_items(benchmark, rule)
    widths = sorted(row.width for row in items.select("width").distinct().collect())
    widths = widths or [rule.shingle_words]
    candidates = _find_candidate_pairs(documents, items, widths, rule)
    shingles_by_item = items.select("item", "item_id", "item_shingles", "shingles")
    candidate_shingles = stored(
        candidates.join(broadcast_if_small(shingles_by_item), "item").select(
            "key",
            "item",
            "item_id",
            "item_shingles",
            F.explode("shingles").alias("shingle"),
        )
    )
    # Group by document so each is shingled once, regardless of its number of candidate items.
    by_document = stored(
        candidate_shingles.groupBy("key").agg(F.collect_set("shingle").alias("sought"))
    )
    doc_shingles = F.concat(
        *(_shingles(_words(F.col("text")), width) for width in widths)
    )
    intersection = F.array_intersect("sought", doc_shingles)
    matches = keyed_texts(documents).join(broadcast_if_small(by_document), "key")
    matches = matches.select("key", F.explode(intersection).alias("shingle"))
    missing_count = F.col("item_shingles") - F.col("shared_shingles")
    return (
        candidate_shingles.join(
            with_shuffle_hint(matches.distinct()), ["key", "shingle"], "semi"
        )
        .groupBy("key", "item", "item_id", "item_shingles")
        .agg(F.count("*").alias("shared_shingles"))
        .filter(missing_count <= rule.may_lack(F.col("item_shingles")))
    )


def _sketch_items(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Compute `shingles`, `sketch` and partition (`width`, `size_bound`) per distinct `item`."""
    tokenized = benchmark.select(
        coerce_id("item_id"), _words(coerce_text()).alias("words")
    ).distinct()
    hashes = F.sort_array(F.transform("shingles", lambda shingle: F.xxhash64(shingle)))
    sketch_length = (rule.may_lack(F.col("size_bound")) + rule.agreements).cast("int")
    return stored(
        tokenized.filter(F.size("words") > 0)
        .withColumn("width", F.least(F.size("words"), F.lit(rule.shingle_words)))
        .select(
            "item_id",
            "width",
            _shingles(F.col("words"), rule.shingle_words).alias("shingles"),
        )
        .withColumn("item", F.monotonically_increasing_id())
        .withColumn("item_shingles", F.size("shingles").cast("long"))
        .withColumn(
            "size_bound", F.pow(2, F.ceil(F.log2("item_shingles"))).cast("long")
        )
        .withColumn("sketch", F.slice(F.array_distinct(hashes), 1, sketch_length))
    )


def _find_candidate_pairs(
    documents: DataFrame, items: DataFrame, widths: list[int], rule: ContainmentRule
) -> DataFrame:
    """Return the (`key`, `item`) pairs whose sketches share enough hashes to allow containment."""
    max_missing = rule.may_lack(F.col("item_shingles"))
    inverted_index = items.select(
        "item",
        (F.size("sketch") - max_missing).alias("needed"),
        F.explode("sketch").alias("hash"),
    )
    sketches = (_sketch_documents(documents, items, width, rule) for width in widths)
    return (
        reduce(DataFrame.union, sketches)
        .join(broadcast_if_small(inverted_index), "hash")
        .groupBy("key", "item", "needed")
        .agg(F.count_distinct("hash").alias("agreements"))
        .filter("agreements >= needed")
        .select("key", "item")
    )


def _sketch_documents(
    documents: DataFrame, items: DataFrame, width: int, rule: ContainmentRule
) -> DataFrame:
    """Return document sketches as (`key`, `hash`) rows, for items with `width`-word shingles."""
    size = F.col("item_shingles")
    partitions = (
        items.filter(F.col("width") == width)
        .groupBy("size_bound")
        .agg(F.min(size - rule.may_lack(size)), F.max(F.array_max("sketch")))
    )
    words, start = F.col("words"), F.col("start")
    # Safe to collect: there is only one size partition per power of two.
    hash_thresholds = [
        F.when(_last_shingle_start(words, width) + 1 >= min_shingles, max_hash)
        for _, min_shingles, max_hash in partitions.collect()
    ]
    return (
        documents.select(document_key(), _words(coerce_text()).alias("words"))
        .withColumn(
            "ceiling", F.array_max(F.array(*hash_thresholds).cast("array<long>"))
        )
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), _last_shingle_start(words, width)))
        )
        .withColumn("hash", F.xxhash64(_shingle_at(words, start, width)))
        .filter("hash <= ceiling")
        .select("key", "hash")
    )


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _WORD_SEPARATOR), lambda word: word != "")


def _last_shingle_start(words: Column, width: int) -> Column:
    return F.greatest(F.size(words) - width, F.lit(0))


def _shingle_at(words: Column, start: Column, width: int) -> Column:
    return F.concat_ws(" ", *(F.get(words, start + offset) for offset in range(width)))


def _shingles(words: Column, width: int) -> Column:
    def build_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), _last_shingle_start(words, width))
        return F.transform(starts, lambda start: _shingle_at(words, start, width))

    return F.array_distinct(bind(words, build_shingles))
