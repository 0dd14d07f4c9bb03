"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and path lengths halve with each iteration. Every step is a per-node minimum and a join, so
high-degree nodes are partially aggregated before the shuffle and split by the skew join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.lookups import prepare_for_skew_join
from riskweave.storage.scratch import scratch_folder
from riskweave.storage.tables import VersionedTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the minimum node (`least`) of its component.

    The minimum nodes themselves are omitted. Only edges from the last two iterations stay on disk.
    """
    spark, (src, dst) = edges.sparkSession, edges.columns
    oriented = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edge_table = VersionedTable(
        spark, scratch_folder(spark, "edges"), oriented.schema.toDDL()
    )
    edge_table.replace(oriented.filter("high != low").distinct())
    while not _is_star_forest(edges := edge_table.read()):
        edge_table.replace(_small_star(_large_star(edges)))
    return edges.toDF("node", "least")


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add `least`, the minimum smaller neighbour of the `low` or `high` endpoint, if it has any."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint)).agg(
        F.min("low").alias("least")
    )
    return edges.join(prepare_for_skew_join(min_neighbours, endpoint), endpoint, "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(edges, "low")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(edges, "high")
    new_high = F.when(F.expr("low = least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return nodes.filter("is_high = 1 AND degree > 1").isEmpty()
