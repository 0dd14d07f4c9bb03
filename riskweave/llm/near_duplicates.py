"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

A duplicate group may cover a third of the corpus, so buckets are never expanded into all pairs:

1. Documents with identical shingle sets are collapsed into a single node.
2. Each node is verified against the pivot (minimum node) of each of its buckets. This resolves
   most buckets, because all their nodes end up in the same connected component.
3. In the remaining buckets, nodes with too little overlap with other components are pruned. The
   rest are compared across components in bounded-size tiles that emit only edges merging them.

As a result, any two similar documents that share a bucket end up in the same group.
"""

from collections.abc import Iterable, Iterator
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from riskweave.llm.batches import to_utf8_bytes, slice_batches, hash_items
from riskweave.llm.corpus import KEY_TYPE, keyed_rows, keyed_texts, stored
from riskweave.llm.sketches import SimilarityConfig
from riskweave.operators.components import connected_components
from riskweave.operators.lookups import (
    broadcast_if_small,
    with_shuffle_hint,
    prepare_for_skew_join,
)

TILE_NODES = 200

# When sizing tiles, a long document counts as one node per this many shingles.
_NODE_SHINGLES = 1000
_SKETCH_SCHEMA = (
    f"key {KEY_TYPE}, n_shingles long, fingerprint binary, buckets array<long>"
)


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    `component_id` is the minimum id in the row's connected component of near duplicates, and
    `kept` is true if it equals the row's own id. Null or blank texts have no shingles and match
    nothing. `component_id` is null only if the group has no non-null id.
    """
    grouped = _with_group_representative(documents, similarity, tile_nodes)
    return grouped.select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep a single, unmodified copy of the row with the minimum id in each group."""
    grouped = _with_group_representative(documents, similarity, TILE_NODES)
    representatives = stored(
        grouped.filter("key = first").groupBy("key").agg(F.count("*").alias("repeats"))
    )
    rows = keyed_rows(documents)

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return rows.join(broadcast_if_small(keys), "key", "semi")

    deduplicated = filter_by_keys(representatives.filter("repeats > 1")).dropDuplicates(
        ["key"]
    )
    return (
        filter_by_keys(representatives.filter("repeats = 1"))
        .union(deduplicated)
        .select("row.*")
    )


def _with_group_representative(
    documents: DataFrame, similarity: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    """Return each row's `key` and `n_shingles`, with its group's minimum key as `first`."""
    texts = keyed_texts(documents)
    sketches = stored(
        texts.mapInArrow(partial(_sketch_batches, similarity), _SKETCH_SCHEMA)
    )
    nodes = stored(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("key").alias("key"), F.any_value("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = stored(_shared_bucket_members(nodes))
    candidates = stored(
        nodes.select("key", "node").join(members.select("node").distinct(), "node")
    )
    node_texts = texts.join(broadcast_if_small(candidates), "key").select(
        "node", "text"
    )
    node_texts = stored(node_texts.dropDuplicates(["node"]))

    pivot_components = connected_components(
        stored(_pivot_edges(members, node_texts, similarity))
    )
    unresolved = _unresolved_nodes(
        _relabel(members, "node", pivot_components), node_texts, similarity
    )
    merged_components = connected_components(
        _tile_edges(unresolved, node_texts, similarity, tile_nodes)
    )

    nodes = _relabel(
        _relabel(nodes, "node", pivot_components), "component", merged_components
    )
    nodes = stored(nodes.select("fingerprint", "key", "component"))
    min_keys = nodes.groupBy("component").agg(F.min("key").alias("first"))
    min_keys = nodes.join(
        with_shuffle_hint(prepare_for_skew_join(min_keys, "component")), "component"
    ).drop("key")
    return sketches.join(with_shuffle_hint(min_keys), "fingerprint", "left").select(
        "key", "n_shingles", F.coalesce("first", "key").alias("first")
    )


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingle_hashes = [
            np.sort(hash_items(similarity.shingles(text)))
            for text in to_utf8_bytes(batch["text"])
        ]
        buckets = [
            similarity.buckets(hashes) if len(hashes) else None
            for hashes in shingle_hashes
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": pa.array(map(len, shingle_hashes)),
                "fingerprint": pa.array(map(xxh3_128_digest, shingle_hashes)),
                "buckets": pa.array(buckets, pa.list_(pa.int64())),
            }
        )


def _shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each `node` of each multi-node `bucket`, with the bucket's minimum as `pivot`."""
    entries = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    return entries.join(
        with_shuffle_hint(
            prepare_for_skew_join(buckets.filter("n > 1").drop("n"), "bucket")
        ),
        "bucket",
    )


def _pivot_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_pivot_shingles = lru_cache(1)(similarity.shingles)
        for batch in slice_batches(batches, "text"):
            pairs = zip(
                to_utf8_bytes(batch["text"]), to_utf8_bytes(batch["pivot_text"])
            )
            is_similar = [
                similarity.are_similar(
                    similarity.shingles(text), get_pivot_shingles(pivot_text)
                )
                for text, pivot_text in pairs
            ]
            yield batch.select(["node", "pivot"]).filter(is_similar)

    return (
        members.filter("node != pivot")
        .select("node", "pivot")
        .distinct()
        .join(with_shuffle_hint(texts), "node")
        .join(with_shuffle_hint(texts.toDF("pivot", "pivot_text")), "pivot")
        .mapInArrow(verify_pairs, "node long, pivot long")
    )


def _relabel(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Set `component` to the connected component of the node in `node_col`."""
    joined = df.join(
        with_shuffle_hint(components.toDF(node_col, "least")), node_col, "left"
    )
    return joined.withColumn("component", F.coalesce("least", node_col)).drop("least")


def _unresolved_nodes(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that could still connect two components, keyed by their buckets' `hub`.

    A bucket's hub is its largest component. Buckets with the same hub overlap heavily, so they are
    searched together. `at_most` is an upper bound on the number of shingles a node shares with any
    node in another component.
    """
    members = stored(members.filter("node != pivot"))
    component_sizes = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n")
    )
    largest = F.max(F.struct("n", "component"))["component"].alias("hub")
    mixed_buckets = (
        component_sizes.groupBy("bucket")
        .agg(largest, F.count("*").alias("parts"))
        .filter("parts > 1")
    )
    hub_nodes = members.join(
        with_shuffle_hint(prepare_for_skew_join(mixed_buckets, "bucket")), "bucket"
    )
    hub_nodes = stored(
        hub_nodes.select("hub", "node", "component", "n_shingles").distinct()
    )

    @F.arrow_udf("array<long>")
    def hash_shingles(column: pa.Array) -> pa.Array:
        hashes = (
            hash_items(similarity.shingles(text)).view(np.int64)
            for text in to_utf8_bytes(column)
        )
        return pa.array(hashes, pa.list_(pa.int64()))

    node_texts = (
        hub_nodes.select("node", "component")
        .distinct()
        .join(with_shuffle_hint(texts), "node")
    )
    shingles = stored(
        node_texts.select("node", "component", hash_shingles("text").alias("hashes"))
    )
    shingles = shingles.select(
        "node", "component", F.explode("hashes").alias("shingle")
    )
    is_shared = (F.min("component") < F.max("component")).alias("crosses")
    shared_shingles = prepare_for_skew_join(
        shingles.groupBy("shingle").agg(is_shared).filter("crosses"), "shingle"
    )
    shared_by_node = shingles.join(
        with_shuffle_hint(shared_shingles), "shingle"
    ).groupBy("node")
    min_sizes = hub_nodes.groupBy("hub").agg(F.min("n_shingles").alias("smallest"))
    candidate_size = F.greatest("smallest", "at_most")
    return stored(
        hub_nodes.join(
            with_shuffle_hint(shared_by_node.agg(F.count("*").alias("at_most"))), "node"
        )
        .join(with_shuffle_hint(prepare_for_skew_join(min_sizes, "hub")), "hub")
        .filter(
            similarity.is_enough(F.col("at_most"), F.col("n_shingles"), candidate_size)
        )
    )


def _tile_edges(
    unresolved: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_nodes: int,
) -> DataFrame:
    """Find edges between components using tiled pairwise comparison.

    Each tile compares a block of nodes outside the hub component against a block of all the nodes
    keyed by that hub.
    """
    weight = F.ceil(F.col("n_shingles") / _NODE_SHINGLES)
    is_outside_hub = F.col("component") != F.col("hub")
    grid_shapes = unresolved.groupBy("hub").agg(
        F.ceil(F.sum(F.when(is_outside_hub, weight)) / tile_nodes).alias("rows"),
        F.ceil(F.sum(weight) / tile_nodes).alias("columns"),
    )
    nodes = unresolved.join(
        with_shuffle_hint(prepare_for_skew_join(grid_shapes.dropna(), "hub")), "hub"
    )

    def block_index(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col))

    def all_block_indices(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    def make_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_probe).alias("probes")
        )

    probe_tiles = F.transform(
        all_block_indices("columns"),
        lambda column: make_tile(block_index("rows"), column, True),
    )
    target_tiles = F.transform(
        all_block_indices("rows"),
        lambda row: make_tile(row, block_index("columns"), False),
    )
    tiles = F.inline(
        F.when(is_outside_hub, F.concat(probe_tiles, target_tiles)).otherwise(
            target_tiles
        )
    )
    return (
        nodes.join(with_shuffle_hint(texts), "node")
        .select("hub", "component", "n_shingles", "at_most", "text", tiles)
        .groupBy("hub", "row", "column")
        .applyInArrow(
            lambda tile: _spanning_edges(similarity, tile), "one long, other long"
        )
    )


def _spanning_edges(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the components connected by the tile's similar pairs."""
    sizes, max_overlap, is_probe, components = (
        tile[name].to_numpy().copy()
        for name in ("n_shingles", "at_most", "probes", "component")
    )
    texts = to_utf8_bytes(tile["text"])
    get_shingles = cache(lambda node: similarity.shingles(texts[node]))
    edges = []
    for node in np.flatnonzero(is_probe):
        can_match = similarity.is_enough(
            np.minimum(max_overlap, max_overlap[node]), sizes, sizes[node]
        )
        for candidate in np.flatnonzero(
            can_match & ~is_probe & (components != components[node])
        ):
            src, dst = components[node], components[candidate]
            if src != dst and similarity.are_similar(
                get_shingles(node), get_shingles(candidate)
            ):
                edges.append({"one": src, "other": dst})
                components[components == src] = dst
    return pa.Table.from_pylist(
        edges, pa.schema({"one": pa.int64(), "other": pa.int64()})
    )
