"""Select the files to load. Every source provides them as (file_id, file_name, landed_at, body)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from scorebook.operators.scans import first_per_group_in_place

LANDING_ORDER = ("landed_at", "file_id")


def latest_first_order() -> list[Column]:
    return [desc(name) for name in LANDING_ORDER]


def is_document(path_col: str = "file_name") -> Column:
    """Check whether the path in `path_col` is a match document: a top-level file ending in .json."""
    return expr(f"endswith({path_col}, '.json') AND NOT contains({path_col}, '/')")


def with_digest(files: DataFrame, content_col: str = "body") -> DataFrame:
    """Add `body_sha256`, a content hash that distinguishes file versions. A null body is hashed as empty."""
    return files.withColumn(
        "body_sha256", expr(f"sha2(coalesce(binary({content_col}), X''), 256)")
    )


def decode_files(raw_files: DataFrame) -> DataFrame:
    """Decode `content` into `body` (null for invalid UTF-8) and add a hash of the raw bytes."""
    body_expr = "try_validate_utf8(string(content)) AS body"
    hashed_files = with_digest(raw_files, "content")
    return hashed_files.selectExpr(
        "bigint(file_id) AS file_id", "file_name", "landed_at", "body_sha256", body_expr
    )


def get_latest_landings(landings: DataFrame, redistribute: bool = True) -> DataFrame:
    """Return the latest landing for each file name in a Parquet landings table."""
    return first_per_group_in_place(
        landings, ["file_name"], latest_first_order(), redistribute
    )


def get_current_files(landings: DataFrame) -> DataFrame:
    """Return the latest landing of each match document, which is what a load would find in the folder."""
    return get_latest_landings(landings.where(is_document()))


def take_first_files(files: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` files by name, regardless of content.

    The last selected name is applied as a literal filter, so predicate pushdown can skip the other files.
    """
    names = files.select("file_name").where(is_document()).distinct()
    cutoff_name = (
        names.orderBy("file_name").limit(limit).agg(F.max("file_name")).first()[0]
    )
    return files.where(col("file_name") <= lit(cutoff_name))
