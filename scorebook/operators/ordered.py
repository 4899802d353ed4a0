"""Running totals and gaps-and-islands aggregation over ordered groups of any size.

A plain window processes each group in a single task. These operators split a group into ordered blocks.
Windows run within each block, and only one or two summary rows per block are combined in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lit, struct, when

from scorebook.operators.groups import aggregate

# Delivery IDs are unique, so a block of consecutive deliveries holds at most 2^20 rows.
PLAY_BLOCK_BITS = 20


@dataclass(frozen=True)
class Ordering:
    """Group keys and a strict sort order. `block` is a SQL expression that is non-decreasing in that order.

    Neither the keys nor the block may be null.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    block: str


def delivery_ordering(*keys: str) -> Ordering:
    """Return an ordering that sorts each group's deliveries in the order they were bowled."""
    return Ordering(keys, ("innings_id",), f"shiftright(innings_id, {PLAY_BLOCK_BITS})")


def with_running_totals(
    df: DataFrame,
    ordering: Ordering,
    lookup_df: DataFrame | None = None,
    **amounts: Column,
) -> DataFrame:
    """Add a per-group running total of each integer amount, including the current row. Booleans count as 0 or 1.

    `lookup_df`, with one row per key, is inner-joined without an additional shuffle of `df`.
    `df` is read twice, so checkpoint it first if it is expensive to compute.
    """
    block_keys = [*ordering.keys, "_block"]
    blocked_df = df.withColumn("_block", expr(ordering.block))
    sums = {name: F.sum(amount.cast("bigint")) for name, amount in amounts.items()}

    preceding_blocks = (
        Window.partitionBy(*ordering.keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = aggregate(blocked_df, block_keys, **sums).select(
        *block_keys,
        struct(
            *(F.sum(name).over(preceding_blocks).alias(name) for name in sums)
        ).alias("_carried"),
    )
    if lookup_df is None:
        # A group's first block has no offset. Most groups have only one block, so this side of the join stays small.
        has_offset = " OR ".join(f"_carried.{name} <> 0" for name in sums)
        blocked_df = blocked_df.join(
            block_offsets.where(has_offset), block_keys, "left"
        )
    else:
        # Spark overestimates join sizes and might broadcast `df` without the hint. `df` needs this shuffle anyway.
        blocked_df = blocked_df.join(
            block_offsets.join(lookup_df, list(ordering.keys)).hint("shuffle_hash"),
            block_keys,
        )

    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*ordering.order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: total.over(running_window) + expr(f"coalesce(_carried.{name}, 0)")
        for name, total in sums.items()
    }
    return blocked_df.withColumns(totals).drop("_block", "_carried")


def collapse_consecutive_rows(
    df: DataFrame,
    ordering: Ordering,
    compare_cols: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return one row per island: a maximal sequence of consecutive rows with equal `compare_cols`.

    `aggregations` maps each other column to keep to its aggregate function. The function is reapplied
    to partial results, so it must be composable, like sum, min or max. The ordering must use a single
    sort column, and each island keeps that column's first value.
    """
    (order_col,) = ordering.order
    block_keys = [*ordering.keys, "_block"]
    block_window = Window.partitionBy(*block_keys)
    value = struct(*compare_cols)

    def collapse(segments: DataFrame, can_extend: Column) -> DataFrame:
        extends_previous = can_extend & value.eqNullSafe(
            lag(value).over(block_window.orderBy(order_col))
        )
        return (
            segments.withColumn("_starts", ~extends_previous)
            .withColumn(
                "_stretch", count_if("_starts").over(block_window.orderBy(order_col))
            )
            .groupBy(*block_keys, "_stretch", *compare_cols)
            .agg(
                F.min(order_col).alias(order_col),
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in aggregations.items()
                ),
            )
        )

    block_islands = collapse(df.withColumn("_block", expr(ordering.block)), lit(True))
    is_first_in_block = col("_stretch") == 1
    is_last_in_block = col("_stretch") == F.max("_stretch").over(block_window)
    # Only islands at a block boundary can merge further, so move them into their group's null block.
    regrouped_islands = block_islands.withColumn(
        "_block", when(~(is_first_in_block | is_last_in_block), col("_block"))
    )
    return collapse(regrouped_islands, is_first_in_block).drop("_block", "_stretch")
