"""Upsert revised match files into a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.plans.load import LoadReport, load_landings
from scorebook.tables import MATCH_SOURCES
from scorebook.warehouse.warehouse import Warehouse


def apply_revisions(
    landings: DataFrame, warehouse: Warehouse, *, with_officials: bool = False
) -> LoadReport:
    """Upsert the latest loadable version of each file, replacing the rows from any earlier version.

    A revised match keeps its id, and the load that inserts its new rows deletes the old ones from all
    tables. An invalid revision is recorded as a reject and leaves the last valid version in place.
    Landings no newer than the stored version are skipped, so loads are idempotent.

    Landings are parsed without a shuffle and deduplicated by file name and landing order alone. New players
    and rejects are collected from every version, so the result does not depend on how landings are batched.
    """

    def flag_loaded(metadata: DataFrame) -> DataFrame:
        stored_versions = warehouse.read(MATCH_SOURCES).selectExpr(
            "file_name", "struct(landed_at, file_id) AS stored_version"
        )
        joined = metadata.join(stored_versions, "file_name", "left")
        return joined.selectExpr(
            *metadata.columns,
            "struct(landed_at, file_id) <= stored_version AS is_known",
        )

    return load_landings(
        landings, flag_loaded, warehouse, with_officials=with_officials, revise=True
    )
