"""Split tables into valid rows that satisfy all declared constraints and quarantined rows that violate one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, when

from scorebook.operators.groups import (
    broadcast_if_small,
    first_per_group,
    skew_aware_join,
    find_duplicate_keys,
    estimate_task_count,
)
from scorebook.tables import CORE_TABLES, Table
from scorebook.warehouse.access import CoreTables
from scorebook.warehouse.scratch import temporary_location, materialize_to_parquet
from scorebook.warehouse.warehouse import Warehouse

NULL_VALUE = "null_value"
MISSING_PARENT_REASONS = {"match_id": "missing_match", "player_id": "missing_player"}
DUPLICATE_KEY = "repeated_key"

# Maps each core table to its quarantine table, which stores the full row plus a reason.
QUARANTINE_TABLES = {
    table: Table(f"quarantined_{table.name}", {**table.columns, "reason": "string"})
    for table in CORE_TABLES
}


def enforce_constraints(source: CoreTables, target: Warehouse) -> None:
    """Write each row of `source`, unchanged, to its table in a new warehouse or to the matching quarantine table.

    A row is quarantined for the first violation that applies: a null in a key or required column, a
    foreign key with no valid parent row, or a duplicate key. Among duplicates, the first row is kept,
    ordered by `created_at` and then by the other columns.

    Missing parents and duplicate keys are detected from the key columns alone. As long as they are small
    enough to broadcast, only rows with duplicate keys are shuffled in full before the write.
    """
    target.require_unused()
    rows_by_table: dict[Table, DataFrame] = {}
    with temporary_location(source.spark, "constraints") as scratch_root:
        for table in sorted(CORE_TABLES, key=lambda table: len(table.foreign_keys)):
            source_rows, scratch_dir = (
                source.read(table),
                f"{scratch_root}/{table.name}",
            )
            checked = _with_quarantine_reason(
                source_rows, table, rows_by_table, scratch_dir
            )
            valid = checked.where("reason IS NULL")
            duplicate_keys = find_duplicate_keys(
                valid, table.key, estimate_task_count(source_rows)
            ).select(*table.key)
            duplicate_keys = broadcast_if_small(
                materialize_to_parquet(
                    duplicate_keys.hint("rebalance"), f"{scratch_dir}/shared"
                )
            )
            first_rows, duplicates = _split_duplicates(
                skew_aware_join(valid, duplicate_keys, table.key, "left_semi"),
                table,
                scratch_dir,
            )
            rows_by_table[table] = skew_aware_join(
                valid, duplicate_keys, table.key, "left_anti"
            ).unionByName(first_rows)
            rows_by_table[QUARANTINE_TABLES[table]] = checked.where(
                "reason IS NOT NULL"
            ).unionByName(duplicates)
        target.append(rows_by_table)


def _with_quarantine_reason(
    df: DataFrame, table: Table, valid_tables: dict[Table, DataFrame], scratch_dir: str
) -> DataFrame:
    """Add a `reason` for null and foreign key violations. Rows are joined only to the missing keys, usually a small set."""
    reason = when(
        expr(" OR ".join(f"`{name}` IS NULL" for name in table.key + table.required)),
        NULL_VALUE,
    )
    flagged = df
    for column, parent in table.foreign_keys.items():
        missing_keys = (
            df.select(column)
            .dropna()
            .distinct()
            .join(valid_tables[parent], column, "left_anti")
        )
        missing_keys = materialize_to_parquet(
            missing_keys.withColumn(f"lacks_{column}", lit(True)),
            f"{scratch_dir}/missing-{column}",
        )
        flagged = skew_aware_join(
            flagged, broadcast_if_small(missing_keys), [column], "left"
        )
        reason = reason.when(col(f"lacks_{column}"), MISSING_PARENT_REASONS[column])
    return flagged.select(*table.columns, reason.alias("reason"))


def _split_duplicates(
    df: DataFrame, table: Table, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows with duplicate keys into the first row per key and the remaining rows, tagged with a `reason`."""
    # Materialize the row ids so they stay stable and can distinguish otherwise identical rows.
    df = materialize_to_parquet(
        df.withColumn("row", monotonically_increasing_id()), f"{scratch_dir}/rivals"
    )
    order_by = [
        "created_at",
        *(name for name in table.columns if name not in table.key),
        "row",
    ]
    first_rows = materialize_to_parquet(
        first_per_group(df, table.key, order_by), f"{scratch_dir}/firsts"
    )
    duplicates = df.join(first_rows.select("row"), "row", "left_anti").withColumn(
        "reason", lit(DUPLICATE_KEY)
    )
    return first_rows.drop("row"), duplicates.drop("row")
