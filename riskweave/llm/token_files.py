"""Store a tokenized corpus as ORC files for sequential reads or random access during training.

`documents/` holds one file per id range, with one row per document. ORC stores the token ids as
run-length encoded integers in stripes that tasks read in parallel. Row indexes and Bloom filters
on `doc_id` let a lookup skip all other files, stripes and row groups. `shards/` records the global
token offset of each file. It is written last, so it also serves as the completion marker.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.batches import slice_batches
from riskweave.llm.corpus import coerce_id, coerce_text
from riskweave.llm.tokens import ID_BYTES, ID_TYPE, Encoder
from riskweave.operators.lookups import broadcast_if_small
from riskweave.session import get_shuffle_partitions

_ENCODED_SCHEMA = "doc_id long, start_in_shard long, n_tokens long, ids array<int>"
_DOCUMENT_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"
_SHARD_SCHEMA = "shard int, shard_start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout settings. Stripes are the unit of parallel reads, row groups of lookups."""

    stripe_bytes: int = 32 * 2**20
    row_group_rows: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, str]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            # Format version 0.12 enables integer run-length encoding v2 (RLEv2).
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.row_group_rows),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.row_group_rows),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_token_files(
    documents: DataFrame,
    encoder: Encoder,
    folder: str,
    n_shards: int | None = None,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize documents and write them to a new folder as `n_shards` files in ascending id order.

    Duplicates are kept, and null or empty text is encoded as just the end id. Null ids sort last,
    and ties are ordered deterministically. An existing corpus is never overwritten.
    """
    spark = documents.sparkSession
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    sorted_docs = (
        documents.select(
            coerce_id(), coerce_text(), F.xxhash64(coerce_text()).alias("text_hash")
        )
        .repartitionByRange(n_shards or get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded = sorted_docs.mapInArrow(partial(_encode_shard, encoder), _ENCODED_SCHEMA)
    writer = encoded.withColumn("shard", F.spark_partition_id()).write
    writer.options(**layout.options()).orc(f"{folder}/documents")

    shard_sizes = (
        _written(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.select("shard", start.alias("shard_start")).write.orc(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC indexes and Bloom filters.
    """
    shards = broadcast_if_small(
        spark.read.schema(_SHARD_SCHEMA).orc(f"{folder}/shards")
    )
    start = F.col("shard_start") + F.col("start_in_shard")
    with_offsets = _written(spark, folder).join(shards, "shard")
    return with_offsets.select("doc_id", start.alias("start"), "n_tokens", "ids")


def ids_checksum(ids: Column) -> Column:
    """Compute the CRC-32 of an array of token ids encoded as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(arrays: pa.Array) -> pa.Array:
        values = arrays.values.to_numpy()
        offsets = arrays.offsets.to_pylist()
        id_arrays = (
            values[start:end].astype(ID_TYPE)
            for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(map(zlib.crc32, id_arrays), pa.int64())

    return checksum(ids)


def _written(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_SCHEMA).orc(f"{folder}/documents")


def _encode_shard(
    encoder: Encoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in slice_batches(batches, "text"):
        encoded = encoder.encode(batch["text"].to_pylist())
        bounds = np.cumsum([0, *map(len, encoded)]) // ID_BYTES
        ids = np.frombuffer(b"".join(encoded), ID_TYPE).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start_in_shard": token_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids),
            }
        )
        token_offset += len(ids)
