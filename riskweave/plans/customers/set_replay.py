"""Rebuild the final members and scores of every sorted set from the change log.

Instead of replaying the log sequentially, each command on a member is modeled as an operation:

    removes   whether the member is absent afterwards; if false, the fields below apply
    create    the score to insert for an absent member (null: it stays absent)
    reset     the score that overwrites an existing member's score (null: no overwrite)
    add       the increment applied to an existing member's score after any reset

Consecutive operations compose into one of the same form. They are combined per slice of a member's
commands and then per member, so no single task processes all commands for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.documents import evaluate_once
from riskweave.functions.ordering import RECORD_ORDER
from riskweave.functions.text import base64_text
from riskweave.operators.sorted_sets import entry_score, parse_set_commands
from riskweave.operators.timelines import Timeline
from riskweave.sources.inputs import read_changes
from riskweave.storage.scratch import materialize

_MEMBER_KEY = ["set_name", "member"]


def replay_set_changes(changes: DataFrame) -> DataFrame:
    """Replay changes on empty sets and return the final `set_name`, `member` and `score` rows."""
    operations = materialize(_extract_operations(changes))
    timeline = Timeline.measured(operations, _MEMBER_KEY, [*RECORD_ORDER, "item"])
    sliced = operations.withColumn("slice", timeline.slice_of)
    per_slice = _combine_operations(sliced, [*_MEMBER_KEY, "slice"], timeline.order)
    per_member = _combine_operations(per_slice, _MEMBER_KEY, ["slice"])
    return per_member.filter("create IS NOT NULL").select(
        *_MEMBER_KEY, F.col("create").alias("score")
    )


def _extract_operations(changes: DataFrame) -> DataFrame:
    """Return one operation per entry and removed member, with removals last within each record."""
    writes = F.transform(
        "entries",
        lambda entry: _build_operation(
            entry["element"], entry_score(entry), removes=False
        ),
    )
    removals = F.transform(
        "members", lambda element: _build_operation(element, F.lit(None), removes=True)
    )
    operations = F.flatten(F.array_compact(F.array(writes, removals)))
    score = F.col("number")
    is_increment = F.col("increments")
    can_insert = ~F.col("existType").eqNullSafe("XX")
    can_update = ~F.col("existType").eqNullSafe("NX")
    return (
        parse_set_commands(changes)
        .select("*", F.posexplode(operations).alias("item", "command"))
        .select("*", "command.*")
        .filter("set_name IS NOT NULL AND (removes OR number IS NOT NULL)")
        .select(
            *RECORD_ORDER,
            "item",
            "set_name",
            evaluate_once(base64_text(F.col("element"))).alias("member"),
            "removes",
            F.when(can_insert, score).alias("create"),
            F.when(can_update & ~is_increment, score).alias("reset"),
            F.when(can_update & is_increment, score).alias("add"),
        )
        .filter("member IS NOT NULL")
    )


def _build_operation(element: Column, score: Column, removes: bool) -> Column:
    return F.struct(
        element.alias("element"),
        score.cast("double").alias("number"),
        F.lit(removes).alias("removes"),
    )


def _combine_operations(
    operations: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Reduce each group's ordered operations to a single equivalent operation."""
    window = Window.partitionBy(*group_cols)
    step = F.col("step")

    def step_after_removal(column: str) -> Column:
        return F.when(F.col(column).isNotNull() & (step > F.col("removed_at")), step)

    def value_at(column: str, step_col: str) -> Column:
        return F.max(F.when(step == F.col(step_col), F.col(column)))

    def sum_increments_from(first_step: Column) -> Column:
        return F.coalesce(F.sum(F.when(step >= first_step, F.col("add"))), F.lit(0.0))

    annotated = (
        operations.withColumn("step", F.row_number().over(window.orderBy(*order_cols)))
        .withColumn(
            "removed_at",
            F.max(F.when(F.col("removes"), step).otherwise(0)).over(window),
        )
        .withColumns(
            {
                "created_at": F.min(step_after_removal("create")).over(window),
                "reset_at": F.zeroifnull(
                    F.max(step_after_removal("reset")).over(window)
                ),
            }
        )
    )
    reset = value_at("reset", "reset_at")
    add = sum_increments_from(F.col("reset_at"))
    create = F.when(F.max("reset_at") > F.max("created_at"), reset + add).otherwise(
        value_at("create", "created_at") + sum_increments_from(F.col("created_at") + 1)
    )
    # After a removal, the result no longer depends on whether the member existed initially.
    was_removed = F.bool_or("removes")
    return annotated.groupBy(*group_cols).agg(
        (was_removed & create.isNull()).alias("removes"),
        create.alias("create"),
        F.when(was_removed, create).otherwise(reset).alias("reset"),
        F.when(~was_removed, add).alias("add"),
    )


def sorted_set_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sorted set's members and scores after all writes, increments and removals."""
    return replay_set_changes(read_changes(spark, data_dir))
