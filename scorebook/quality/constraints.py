"""Check the declared constraints, which Parquet files do not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from scorebook.operators.groups import (
    aggregate,
    find_duplicate_keys,
    estimate_task_count,
)
from scorebook.tables import CORE_TABLES, Table
from scorebook.warehouse.access import CoreTables

_MAX_KEY_COLUMNS = max(len(table.key) for table in CORE_TABLES)


def null_counts(tables: CoreTables) -> DataFrame:
    """Return the null count of every required or key column, including zero counts, in one scan per table."""

    def count_nulls(table: Table) -> DataFrame:
        map_entries = ", ".join(
            f"'{column}', count(*) - count({column})"
            for column in table.key + table.required
        )
        return (
            tables.read(table)
            .selectExpr("count(*) AS total_rows", f"map({map_entries}) AS null_counts")
            .selectExpr(
                "total_rows", "explode(null_counts) AS (column_name, null_rows)"
            )
            .selectExpr(
                f"'{tables.name_of(table)}' AS table_name",
                "column_name",
                "total_rows",
                "null_rows",
            )
        )

    return reduce(DataFrame.unionByName, map(count_nulls, CORE_TABLES))


def find_primary_key_violations(tables: CoreTables) -> DataFrame:
    """Find primary key values that are duplicated or contain a null."""

    def find_violations(table: Table) -> DataFrame:
        has_null = " OR ".join(f"{column} IS NULL" for column in table.key)
        padded_key = table.key + ("NULL",) * (_MAX_KEY_COLUMNS - len(table.key))
        df = tables.read(table)
        return (
            find_duplicate_keys(
                df.where(f"NOT ({has_null})"), table.key, estimate_task_count(df)
            )
            .unionByName(aggregate(df.where(has_null), table.key, row_count=count("*")))
            .selectExpr(
                f"'{tables.name_of(table)}' AS table_name",
                *(
                    f"string({column}) AS key_{position}"
                    for position, column in enumerate(padded_key, start=1)
                ),
                "row_count",
                f"{has_null} AS has_null",
            )
        )

    return reduce(DataFrame.unionByName, map(find_violations, CORE_TABLES))


def find_foreign_key_violations(tables: CoreTables) -> DataFrame:
    """Find foreign key values missing from their parent table. Child rows are aggregated before the join."""

    def find_orphans(child: Table, column: str) -> DataFrame:
        return (
            aggregate(
                tables.read(child).where(f"{column} IS NOT NULL"),
                [column],
                orphan_rows=count("*"),
            )
            .join(tables.read(child.foreign_keys[column]), column, "left_anti")
            .selectExpr(
                f"'{tables.name_of(child)}' AS child_table",
                f"'{column}' AS column_name",
                f"{column} AS missing_value",
                "orphan_rows",
            )
        )

    return reduce(
        DataFrame.unionByName,
        (
            find_orphans(child, column)
            for child in CORE_TABLES
            for column in child.foreign_keys
        ),
    )
