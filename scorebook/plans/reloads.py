"""Deduplicate matches that repeated loads stored under different ids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, sha2, struct, to_json

from scorebook.operators.groups import aggregate, with_group_totals
from scorebook.tables import INNINGS, MATCH_PLAYERS, MATCHES, OFFICIALS, Table
from scorebook.warehouse.access import CoreTables
from scorebook.warehouse.scratch import staged
from scorebook.warehouse.warehouse import Warehouse

MATCH_TABLES = (MATCHES, INNINGS, MATCH_PLAYERS, OFFICIALS)

REMOVED_DUPLICATES = Table(
    "removed_copies",
    {
        "match_id": "string",
        "kept_match_id": "string",
        "deliveries_removed": "bigint",
        "roster_rows_removed": "bigint",
        "official_rows_removed": "bigint",
    },
    key=("match_id",),
)


def find_duplicate_matches(source: CoreTables) -> DataFrame:
    """Return the duplicate matches to remove, each with its child row counts and the id of the retained match.

    Duplicates are identical except for `match_id` and `created_at`. The match with the most deliveries
    is retained, with ties broken by earliest load time.
    """

    def with_row_count(
        matches: DataFrame, child_table: Table, count_column: str
    ) -> DataFrame:
        counts = aggregate(
            source.read(child_table), ["match_id"], **{count_column: count("*")}
        )
        return matches.join(counts, "match_id", "left").fillna(0, [count_column])

    content = struct(
        *(name for name in MATCHES.columns if name not in ("match_id", "created_at"))
    )
    matches = source.matches.select(
        "match_id", "created_at", sha2(to_json(content), 256).alias("fingerprint")
    )
    grouped = with_group_totals(
        with_row_count(matches, INNINGS, "deliveries_removed"),
        ["fingerprint"],
        kept_match_id=expr(
            "min_by(match_id, struct(-deliveries_removed, created_at, match_id))"
        ),
    )
    duplicates = with_row_count(
        grouped.where("match_id <> kept_match_id"), MATCH_PLAYERS, "roster_rows_removed"
    )
    return REMOVED_DUPLICATES.conform(
        with_row_count(duplicates, OFFICIALS, "official_rows_removed")
    )


def write_deduplicated(
    source: CoreTables, target: Warehouse, tables: Iterable[Table] | None = None
) -> DataFrame:
    """Copy `source` to a new warehouse without duplicate matches or their child rows, and return the removed matches.

    All other rows are preserved, including orphans. The record of loaded files is also preserved,
    which prevents the next load from reinserting a removed duplicate.
    """
    target.require_unused()
    with staged(find_duplicate_matches(source), "copies") as duplicates:
        rows_by_table = {table: source.read(table) for table in tables or source.tables}
        for table in MATCH_TABLES:
            rows_by_table[table] = source.read(table).join(
                duplicates, "match_id", "left_anti"
            )
        target.append({**rows_by_table, REMOVED_DUPLICATES: duplicates})
    return target.read(REMOVED_DUPLICATES)
