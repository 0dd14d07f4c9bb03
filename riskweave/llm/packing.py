"""Pack documents into training sequences without splitting those that fit in one sequence.

Pieces are distributed across bounded-size partitions, each packed with best-fit decreasing. A
partition that reaches its lower bound is provably optimal and is not repacked. The others shuffle
and repack the pieces of their unfilled sequences for as long as that reduces the sequence count.
Packing uses only lengths; token ids are joined to their placements once, at the end.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.batches import slice_batches
from riskweave.llm.bins import best_fit_decreasing, bin_count_lower_bound
from riskweave.llm.corpus import coerce_id, stored, coerce_text
from riskweave.llm.tokens import ID_BYTES, Encoder
from riskweave.operators.lookups import with_shuffle_hint

SEQUENCE_TOKENS = 1024

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "item long, length long, part long, sequence_id long, offset long, filled long, gap long"


def split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document and split it into the fewest pieces of at most `capacity` tokens.

    Only the first piece can be shorter than `capacity`. Returns `doc_id`, `piece`, `start`,
    `length` and `ids` in the encoder's binary format. Every row is processed, including duplicates
    and null ids; a null or empty text yields one piece containing only the end token id.
    """
    texts = documents.select(coerce_id(), coerce_text())
    return texts.mapInArrow(
        partial(_encode_and_split, encoder, capacity), _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_partition: int = 20_000,
    max_repack_rounds: int = 4,
) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` within it.

    `gap` is the optimality gap of the row's partition: an upper bound on the number of sequences
    that could be saved, so 0 proves it optimal. Existing columns with these three names are
    overwritten; all others are preserved. A null length is treated as 0, and a length outside 0 to
    `capacity` raises ValueError.
    """
    length = F.zeroifnull(F.col("length").cast("long")).alias("length")
    rows = pieces.select(F.struct("*").alias("row"), length)
    items = stored(rows.withColumn("item", F.monotonically_increasing_id()))
    is_short = F.col("length") < capacity
    is_valid_length = F.col("length").between(0, capacity)
    n_short, n_invalid = items.agg(
        F.count_if(is_short), F.count_if(~is_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have a length outside 0 to {capacity}")

    short_items = items.where(is_short)
    placements = _pack_partitions(
        _round_robin_by_length(
            short_items, ceil(max(n_short, 1) / pieces_per_partition)
        ),
        capacity,
    )
    placements = _repack_unfilled_sequences(
        placements, capacity, pieces_per_partition, max_repack_rounds
    )
    packed_items = short_items.join(with_shuffle_hint(placements), "item").select(
        "row", "sequence_id", "offset", "gap"
    )
    full_length_items = items.where(~is_short).select("row", "item", F.lit(0), F.lit(0))
    row = F.col("row")
    for name in ("sequence_id", "offset", "gap"):
        row = row.withField(name, F.col(name))
    return (
        packed_items.union(full_length_items).select(row.alias("row")).select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's `ids`, with its pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _encode_and_split(
    encoder: Encoder, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        pieces = []
        for row_index, ids in enumerate(encoder.encode(batch["text"].to_pylist())):
            n_tokens = len(ids) // ID_BYTES
            for piece_index, end in enumerate(
                range(n_tokens % capacity or capacity, n_tokens + 1, capacity)
            ):
                start = max(end - capacity, 0)
                token_ids = ids[start * ID_BYTES : end * ID_BYTES]
                pieces.append((row_index, piece_index, start, end - start, token_ids))
        row_indices, piece_indices, starts, lengths, encoded_pieces = zip(*pieces)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(pa.array(row_indices)),
                "piece": pa.array(piece_indices, pa.int32()),
                "start": pa.array(starts),
                "length": pa.array(lengths),
                "ids": pa.array(encoded_pieces),
            }
        )


def _round_robin_by_length(items: DataFrame, n_partitions: int) -> DataFrame:
    """Assign items round-robin by length so each partition has the corpus's length distribution."""
    sorted_items = items.select("item", "length").orderBy("length", "item")
    return sorted_items.withColumn(
        "part", F.monotonically_increasing_id() % n_partitions
    )


def _repack_unfilled_sequences(
    placements: DataFrame,
    capacity: int,
    pieces_per_partition: int,
    max_repack_rounds: int,
) -> DataFrame:
    """Shuffle and repack the unfilled sequences of partitions with a nonzero optimality gap."""
    final_placements = []
    needs_repack = (F.col("gap") > 0) & (F.col("filled") < capacity)
    is_first_item = F.col("item") == F.col("sequence_id")
    for round_index in range(max_repack_rounds):
        candidates = placements.where(needs_repack)
        n_candidates, n_sequences, has_multiple_partitions = candidates.agg(
            F.count("*"), F.count_if(is_first_item), F.min("part") < F.max("part")
        ).first()
        if not has_multiple_partitions:
            break
        final_placements.append(
            placements.where(~needs_repack).withColumn("gap", F.lit(0))
        )
        partition_id = F.pmod(
            F.xxhash64("sequence_id", F.lit(round_index)),
            ceil(n_candidates / pieces_per_partition),
        )
        placements = _pack_partitions(
            candidates.withColumn("part", partition_id), capacity
        )
        if placements.where(is_first_item).count() == n_sequences:
            break
    return reduce(DataFrame.unionByName, final_placements, placements)


def _pack_partitions(partitioned_items: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack each partition, keeping existing placements unless repacking saves sequences."""

    def pack_partition(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("item")
        sizes = items["length"].to_numpy()
        first_indices, offsets = best_fit_decreasing(sizes, capacity)
        if (
            "sequence_id" not in items
            or len(np.unique(first_indices)) < items["sequence_id"].nunique()
        ):
            items = items.assign(
                sequence_id=items["item"].to_numpy()[first_indices], offset=offsets
            )
        return items.assign(
            filled=items.groupby("sequence_id")["length"].transform("sum"),
            gap=items["sequence_id"].nunique() - bin_count_lower_bound(sizes, capacity),
        )

    return stored(
        partitioned_items.groupBy("part").applyInPandas(
            pack_partition, _PLACEMENT_SCHEMA
        )
    )
