"""Track data rejected by loads, keeping its status accurate as source files are overwritten.

A *version* is identified by file name and content hash. `rejects` stores each version's validation errors
once, however often it is seen or redelivered, and `rejected_files` tracks the current version of each file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from scorebook.documents.validation import build_reject_rows
from scorebook.operators.groups import first_per_group, skew_aware_join
from scorebook.tables import MATCH_SOURCES, REJECTED_FILES, REJECTS
from scorebook.warehouse.warehouse import Warehouse

LOADED = "loaded"
MENDED = "mended"
CURRENT = "current"
SUPERSEDED = "superseded"


def find_new_rejects(
    documents: DataFrame, rejects: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the reject rows not yet in `rejects`, taken from the earliest arrival of each version."""
    incoming_rejects = build_reject_rows(
        documents, "file_id", "landed_at", "body_sha256", *extra_cols
    )
    return skew_aware_join(
        first_per_group(incoming_rejects, REJECTS.key, ["landed_at", "file_id"]),
        rejects,
        REJECTS.key,
        "left_anti",
    )


def find_newly_rejected_files(
    documents: DataFrame, rejected_files: DataFrame
) -> DataFrame:
    """Return the rejected documents that are new relative to `rejected_files`. Document file names must be unique.

    A document with a `file_id` is new if it landed after the last rejected one. A file read from a
    directory is new if its content differs, since a copied file's timestamp is unreliable.
    """
    joined = documents.where("reason IS NOT NULL").join(
        _get_latest_rejections(rejected_files), "file_name", "left"
    )
    is_later = "(landed_at, file_id) > (rejection.landed_at, rejection.file_id)"
    return joined.where(
        f"rejection IS NULL OR if(file_id IS NULL, body_sha256 <> rejection.body_sha256, {is_later})"
    )


def fault_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per invalid field, or per error not tied to a field, for every processed version.

    `load_id` and `created_at` come from the load that first saw the version. Its `status` is `loaded`
    if it is the stored version and only had innings rejected, and `mended` if another version has been
    loaded since the file name was last rejected. Otherwise it is `current` if the file had this content
    when it was last seen, and `superseded` if not.
    """
    sources = warehouse.read(MATCH_SOURCES).select(
        "file_name", struct("body_sha256", "created_at").alias("source")
    )
    rejects = warehouse.read_with_load_id(REJECTS).join(sources, "file_name", "left")
    return rejects.join(
        _get_latest_rejections(warehouse.read(REJECTED_FILES)), "file_name", "left"
    ).selectExpr(
        "file_name",
        "innings_position",
        "reason",
        "inline_outer(breaches)",
        f"""CASE WHEN body_sha256 = source.body_sha256 THEN '{LOADED}'
            WHEN coalesce(source.created_at > rejection.created_at, source IS NOT NULL) THEN '{MENDED}'
            WHEN body_sha256 <> rejection.body_sha256 THEN '{SUPERSEDED}'
            ELSE '{CURRENT}' END AS status""",
        "body_sha256",
        "load_id",
        "created_at",
    )


def current_faults(warehouse: Warehouse) -> DataFrame:
    """Return the validation errors of each currently rejected file."""
    return fault_history(warehouse).where(col("status") == CURRENT)


def _get_latest_rejections(rejected_files: DataFrame) -> DataFrame:
    latest = first_per_group(rejected_files, ["file_name"], [desc("created_at")])
    return latest.select("file_name", struct("*").alias("rejection"))
