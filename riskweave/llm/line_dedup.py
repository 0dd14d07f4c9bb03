"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Exact duplicates are grouped first by a 128-bit fingerprint. A distinct line that shares no segment
with another cannot be a near duplicate. Each remaining candidate emits its deletion variants within
the edit threshold as hashed join keys, is joined to the earliest line with the same variant, and is
removed if the word-level edit distance confirms the match. Lines that share a variant are all near
duplicates of each other, so no all-pairs comparison is needed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from riskweave.llm.arrays import bind
from riskweave.llm.batches import to_utf8_bytes, slice_batches, hash_items, rehash
from riskweave.llm.corpus import KEY_TYPE, keyed_rows, keyed_texts, stored, coerce_text
from riskweave.llm.neighbourhoods import (
    deletion_variants,
    segment_keys,
    within_edit_distance,
)
from riskweave.operators.lookups import (
    broadcast_if_small,
    with_shuffle_hint,
    prepare_for_skew_join,
)
from riskweave.session import get_shuffle_partitions

_LINE_INDEX_SCHEMA = (
    f"key {KEY_TYPE}, line_no int, fingerprint binary, segments array<long>"
)


@dataclass(frozen=True)
class EditThreshold:
    """Lines match if they differ by at most `edits` word insertions, deletions or substitutions.

    Lines shorter than `min_words` words must match exactly, since one word can change their meaning.
    """

    edits: int = 1
    min_words: int = 8

    def __post_init__(self):
        if not 0 < self.edits < self.min_words:
            raise ValueError("The edits must be at least one, and fewer than min_words")


def deduplicate_lines(
    documents: DataFrame, bound: EditThreshold = EditThreshold()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and the `n_removed` line count for every row.

    Lines are split on line feeds, and words on ASCII whitespace. A line is removed if it matches any
    earlier line (by document id, then line number), even one that is itself removed. Blank lines are
    kept, and null text is treated as empty. Duplicate rows count as one document but are all returned.
    """
    deduplicated = _remove_duplicate_lines(documents.select("doc_id", "text"), bound)
    return deduplicated.select("key.doc_id", "text", "n_removed")


def drop_repeated_lines(
    documents: DataFrame, bound: EditThreshold = EditThreshold()
) -> DataFrame:
    """Deduplicate each row's text as in `deduplicate_lines`, dropping rows that become blank.

    Rows with no removed lines are unchanged. For the others, `n_chars` is recomputed if present.
    """
    row, text = F.col("row"), F.col("text")
    updated_row = row.withField("text", text)
    if "n_chars" in documents.columns:
        n_chars = F.length(text).cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    is_unchanged = F.col("n_removed") == 0
    return (
        _remove_duplicate_lines(documents, bound)
        .filter(is_unchanged | text.rlike(r"[^\x20\x09-\x0D]"))
        .select(F.inline(F.array(F.when(is_unchanged, row).otherwise(updated_row))))
    )


def _remove_duplicate_lines(documents: DataFrame, bound: EditThreshold) -> DataFrame:
    texts = keyed_texts(documents)
    occurrences = stored(
        texts.mapInArrow(partial(_index_lines, bound), _LINE_INDEX_SCHEMA)
    )
    position = F.struct("key", "line_no")
    distinct_lines = stored(
        occurrences.groupBy("fingerprint").agg(
            F.min(position).alias("first"),
            F.count("*").alias("occurrences"),
            F.any_value("segments").alias("segments"),
        )
    )
    repeated = distinct_lines.filter("occurrences > 1").select("fingerprint", "first")
    duplicates = occurrences.join(with_shuffle_hint(repeated), "fingerprint").filter(
        position != F.col("first")
    )
    near_duplicates = _find_near_duplicate_lines(
        _find_candidate_lines(texts, distinct_lines), bound
    )
    lines_to_drop = (
        duplicates.select("key", "line_no").union(near_duplicates).groupBy("key")
    )
    lines_to_drop = stored(lines_to_drop.agg(F.collect_set("line_no").alias("doomed")))

    def concat_remaining_lines(all_lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("doomed")
        )
        return F.concat_ws(
            "\n", F.transform(line_numbers, lambda line_no: all_lines[line_no])
        )

    text = coerce_text("row.text")
    result = F.struct(
        F.when(F.isnull("doomed"), text).otherwise(
            bind(F.split(text, "\n"), concat_remaining_lines)
        ),
        F.zeroifnull(F.array_size("doomed")).cast("long"),
    )
    return (
        keyed_rows(documents)
        .join(broadcast_if_small(lines_to_drop), "key", "left")
        .select("key", "row", F.inline(F.array(result)).alias("text", "n_removed"))
    )


def _index_lines(
    bound: EditThreshold, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        row_indexes = []
        line_numbers = []
        fingerprints = []
        segments = []
        for row_idx, text in enumerate(to_utf8_bytes(batch["text"])):
            for line_no, line in enumerate(text.split(b"\n")):
                if words := line.split():
                    row_indexes.append(row_idx)
                    line_numbers.append(line_no)
                    fingerprints.append(xxh3_128_digest(b" ".join(words)))
                    has_min_words = len(words) >= bound.min_words
                    segments.append(
                        segment_keys(words, bound.edits) if has_min_words else []
                    )
        yield pa.record_batch(
            {
                "key": batch["key"].take(pa.array(row_indexes, pa.int64())),
                "line_no": pa.array(line_numbers, pa.int32()),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "segments": pa.array(segments, pa.list_(pa.int64())),
            }
        )


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return `key`, `line_no` and `text` for distinct lines that share a segment with another.

    The added `line` column is an id that increases in (`key`, `line_no`) order.
    """
    segments = distinct_lines.select("first", F.explode("segments").alias("segment"))
    shared = segments.groupBy("segment").count().filter("count > 1").select("segment")
    candidates = segments.join(
        with_shuffle_hint(prepare_for_skew_join(shared, "segment")), "segment", "semi"
    )
    line_numbers = F.collect_set("first.line_no").alias("wanted")
    candidates_by_doc = stored(candidates.groupBy("first.key").agg(line_numbers))

    def select_lines(all_lines: Column) -> Column:
        return F.transform(
            "wanted", lambda line_no: F.struct(line_no, all_lines[line_no])
        )

    return stored(
        texts.join(broadcast_if_small(candidates_by_doc), "key")
        .select(
            "key",
            F.inline(bind(F.split("text", "\n"), select_lines)).alias(
                "line_no", "text"
            ),
        )
        .distinct()
        .repartitionByRange(
            get_shuffle_partitions(texts.sparkSession), "key", "line_no"
        )
        .sortWithinPartitions("key", "line_no")
        .withColumn("line", F.monotonically_increasing_id())
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, bound: EditThreshold
) -> DataFrame:
    """Return `key` and `line_no` for candidates within the edit threshold of an earlier one."""

    @F.arrow_udf("boolean")
    def is_near_duplicate(texts: pa.Array, earlier_texts: pa.Array) -> pa.Array:
        pairs = zip(to_utf8_bytes(texts), to_utf8_bytes(earlier_texts))
        matches = (
            within_edit_distance(left.split(), right.split(), bound.edits)
            for left, right in pairs
        )
        return pa.array(matches, pa.bool_())

    line_texts = candidates.select("line", "text")
    variants = line_texts.mapInArrow(
        partial(_emit_variants, bound), "variant long, line long"
    )
    earliest_id = F.min("line").over(Window.partitionBy("variant"))
    return (
        variants.select("line", earliest_id.alias("earlier"))
        .filter("earlier < line")
        .distinct()
        .join(with_shuffle_hint(candidates), "line")
        .join(with_shuffle_hint(line_texts.toDF("earlier", "earlier_text")), "earlier")
        .filter(is_near_duplicate("text", "earlier_text"))
        .select("key", "line_no")
    )


def _emit_variants(
    bound: EditThreshold, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines' deletion variants, emitting each only once per batch slice to limit skew.

    Other lines in the slice with that variant are matched to the earliest via a key salted with its id.
    """
    for batch in slice_batches(batches, "text"):
        batch = batch.sort_by("line")
        variants_per_line = [
            np.concatenate(
                list(deletion_variants(hash_items(text.split()), bound.edits))
            )
            for text in to_utf8_bytes(batch["text"])
        ]
        line_ids = np.repeat(
            batch["line"].to_numpy(), [len(keys) for keys in variants_per_line]
        )
        variants, first_indexes, inverse, counts = np.unique(
            np.concatenate(variants_per_line),
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        earliest_ids = line_ids[first_indexes]
        is_shared = counts[inverse] > 1
        salted_keys = rehash(variants, earliest_ids)[inverse[is_shared]]
        yield pa.record_batch(
            {
                "variant": np.concatenate([variants, salted_keys]).view(np.int64),
                "line": np.concatenate([earliest_ids, line_ids[is_shared]]),
            }
        )
