"""Per-group operations: aggregation, top-N selection and joining group totals back to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, rank, row_number

# This many ball-by-ball rows take at most a few hundred megabytes in a task's sort or hash table.
ROWS_PER_TASK = 400_000
# Broadcast up to this many keys to avoid shuffling the large side of a join.
MAX_BROADCAST_KEYS = 2_000_000


def estimate_task_count(df: DataFrame) -> int:
    """Return the task count needed for at most `ROWS_PER_TASK` rows each, with at least one task per core.

    Spark sizes tasks by compressed bytes, which is a poor estimate of memory use for highly compressed data.
    """
    return max(
        -(-df.count() // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized key table if it has at most `MAX_BROADCAST_KEYS` rows."""
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Return the duplicate values of a nearly unique key, with their `row_count`.

    Repartitions first, since map-side aggregation would save nothing and hold all of a split's keys in memory.
    """
    repartitioned = df.select(*keys).repartition(tasks, *keys)
    return aggregate(repartitioned, keys, row_count=count("*")).where("row_count > 1")


def aggregate(
    df: DataFrame, keys: Sequence[Column | str], **aggregations: Column
) -> DataFrame:
    """Group by `keys` and alias each aggregation with its keyword name."""
    return df.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )


def sums(*columns: str) -> dict[str, Column]:
    """Map each column name to its sum, for use as keyword arguments to `aggregate`."""
    return {column: F.sum(column) for column in columns}


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in the `place` column.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most
    `n` rows (plus ties) even for a very large group.
    """
    rank_expr = rank() if keep_ties else row_number()
    ranked = df.withColumn(
        "place", rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row of each group according to `order_by`."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Add group aggregates to each row. Uses a join because a window would put a whole group in one task."""
    return skew_aware_join(df, aggregate(df, keys, **aggregations), keys)


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, in a way that lets Spark split skewed partitions.

    Adaptive query execution does not split a join that shares its partitioning with the preceding or
    following operator. A null-safe join never shares it, and also preserves null keys.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
