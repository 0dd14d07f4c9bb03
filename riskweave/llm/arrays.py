"""Higher-order function helpers for expressions over a document's word array."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    An expression referenced inside a lambda is otherwise re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array, such as a running sum.

    The stride doubles on each pass, so the scan takes O(n log n) steps, whereas appending to an
    array would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def run_scan(initial: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(initial), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_exponent), initial, scan_step)

    return bind(values, run_scan)
