"""Window functions for heavily skewed partition keys.

A standard window sorts all rows for a key in one task. Here, a hot key's rows are range-partitioned
into slices by the window's sort order. Slices are sorted independently, and only one or two rows
per slice are shuffled to the key's own task. The choice of slice boundaries never affects results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskweave.functions.ordering import RECORD_ORDER
from riskweave.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from riskweave.operators.shares import repartition_by_row_count, get_task_count

# Size each slice at a fraction of an average task, so several slices in one task do not cause skew.
SLICES_PER_TASK = 8
_SAMPLED_PER_SLICE = 8


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by `keys`, sorted by `order` and evaluated in slices.

    `slice_of` must be non-decreasing in that order. If only some keys have multiple slices,
    `is_cut` identifies them. If the row count `size` is known, the task count scales with it.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_of: Column
    is_cut: Column | None = None
    size: int = 0

    @classmethod
    def measured(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = RECORD_ORDER
    ) -> Self:
        """Build a timeline that splits only the hot keys of `df` into evenly sized slices.

        Boundaries come from a sample of a few dozen rows per task, so bursts and rows with the
        same timestamp are split too. `df` should be materialized, because this method scans it
        eagerly.
        """
        key_hash = F.xxhash64(*keys)
        position = F.struct(F.xxhash64(*keys).alias("_key"), *order)
        row_count = df.count()
        sample_size = (
            get_task_count(df.sparkSession, row_count)
            * SLICES_PER_TASK
            * _SAMPLED_PER_SLICE
        )
        sample = df.sample(sample_size / max(row_count, sample_size), seed=0)
        bounds = sample.agg(
            F.sort_array(F.collect_list(position)).alias("sampled")
        ).select(F.filter("sampled", _is_slice_boundary).alias("cuts"))
        bounds_json, num_bounds, hot_keys = bounds.select(
            F.to_json("cuts", MICROSECOND_TIMESTAMP_OPTIONS),
            F.size("cuts"),
            F.array_distinct("cuts._key"),
        ).first()
        bounds_array = F.from_json(
            F.lit(bounds_json),
            bounds.schema["cuts"].dataType,
            MICROSECOND_TIMESTAMP_OPTIONS,
        )
        is_hot_key = key_hash.isin(hot_keys)
        slice_id = F.when(
            is_hot_key, _rank(position, bounds_array, num_bounds)
        ).otherwise(0)
        return cls(keys, order, slice_id, is_hot_key, row_count)

    def steps(self, df: DataFrame, value_col: str, keep: Column) -> DataFrame:
        """Add `previous`, the lag of `value_col` per key, and filter by the `keep` predicate.

        `value_col` must not contain nulls; `previous` is null for the first row of each key.
        """
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        is_boundary_row = (
            F.col("previous").isNull() | F.lead(F.lit(True)).over(slice_window).isNull()
        )
        lagged = (
            repartition_by_row_count(
                df.withColumn("_slice", self.slice_of), self.size, *self.keys, "_slice"
            )
            .withColumn("previous", F.lag(value_col).over(slice_window))
            .withColumn("_inner_slice", F.when(~is_boundary_row, F.col("_slice")))
            .filter(F.col("_inner_slice").isNull() | keep)
        )
        # All boundary rows of a key share a window partition. Interior rows already have their lag.
        cross_slice_window = Window.partitionBy(*self.keys, "_inner_slice").orderBy(
            *self.order
        )
        return (
            lagged.withColumn(
                "previous",
                F.coalesce("previous", F.lag(value_col).over(cross_slice_window)),
            )
            .filter(keep)
            .drop("_slice", "_inner_slice")
        )

    def running(
        self, df: DataFrame, agg_func: Callable[[str], Column], **outputs: str
    ) -> DataFrame:
        """Add running sum, maximum or minimum columns per key, excluding the current row.

        `running(df, F.sum, prior_total="amount")` adds `prior_total`, which is null if no preceding
        row has an amount. `df` is scanned twice, so it should be materialized.
        """
        sliced = df.withColumn("_slice", self.slice_of)
        input_cols = sorted(set(outputs.values()))
        cross_slice_window = _preceding_rows(
            Window.partitionBy(*self.keys).orderBy("_slice")
        )
        # Seed each slice with an extra row holding the aggregate of all preceding slices.
        seed_rows = (
            (sliced if self.is_cut is None else sliced.filter(self.is_cut))
            .groupBy(*self.keys, "_slice")
            .agg(*(agg_func(col).alias(col) for col in input_cols))
            .withColumns(
                {col: agg_func(col).over(cross_slice_window) for col in input_cols}
            )
        )
        seeded = sliced.withColumn("_given", F.lit(True)).unionByName(
            seed_rows.withColumn("_given", F.lit(False)), allowMissingColumns=True
        )
        seeded = repartition_by_row_count(seeded, self.size, *self.keys, "_slice")
        slice_window = _preceding_rows(
            Window.partitionBy(*self.keys, "_slice").orderBy("_given", *self.order)
        )
        return (
            seeded.withColumns(
                {
                    name: agg_func(col).over(slice_window)
                    for name, col in outputs.items()
                }
            )
            .filter("_given")
            .drop("_slice", "_given")
        )


def _is_slice_boundary(position: Column, index: Column) -> Column:
    """Check whether a position in the sorted sample ends a full slice of rows with the same key."""
    slice_start = F.get("sampled", index - _SAMPLED_PER_SLICE)
    return (index % _SAMPLED_PER_SLICE == 0) & (slice_start["_key"] == position["_key"])


def _rank(position: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the sorted slice boundaries at or before `position`, using binary search."""
    strides = [2**bit for bit in reversed(range(max(num_bounds, 1).bit_length()))]

    def binary_search(target: Column) -> Column:
        def advance(rank: Column, stride: Column) -> Column:
            candidate = rank + stride
            return F.when(F.get(bounds, candidate - 1) <= target, candidate).otherwise(
                rank
            )

        return F.aggregate(F.lit(strides), F.lit(0), advance)

    # Wrap the position in an array so it is evaluated once rather than at every search step.
    return F.transform(F.array(position), binary_search)[0]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
