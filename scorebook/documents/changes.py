"""Change log for revised files: match, roster and delivery differences between consecutive versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    lag,
    lit,
    struct,
    unix_seconds,
)

from scorebook.documents import flatten
from scorebook.documents.parsing import loadable, parse_documents
from scorebook.operators.groups import aggregate
from scorebook.operators.scans import first_per_group_in_place
from scorebook.sources.landings import is_document
from scorebook.warehouse.scratch import checkpoint_reliably, staged


def diff_revisions(landings_df: DataFrame) -> DataFrame:
    """Diff each loadable version of a file against the previous one, comparing the rows a load would store.

    A row present in only one version is `added` or `removed`. A row present in both produces one `changed`
    row per differing column, with the old and new values as strings. A file's first version is reported
    as a single added match. Each landed file is parsed once, without a shuffle, and only versions whose
    content differs are flattened.
    """
    parsed_df = loadable(parse_documents(landings_df.where(is_document())))
    content_hash = expr("sha2(to_json(struct(info, margin_units, innings)), 256)")
    with staged(
        parsed_df.withColumn("content", content_hash), "versions"
    ) as versions_df:
        with staged(_with_previous_version(versions_df), "steps") as history_df:
            return checkpoint_reliably(_diff_versions(versions_df, history_df))


def _diff_versions(versions_df: DataFrame, history_df: DataFrame) -> DataFrame:
    changed_pairs_df = history_df.where("content <> previous.content")
    changed_pairs_df = changed_pairs_df.selectExpr(
        "file_id AS step", "previous.file_id AS previous_file_id"
    )
    exploded_pairs_df = changed_pairs_df.selectExpr(
        "*", "explode(map(step, true, previous_file_id, false)) AS (file_id, is_new)"
    )
    documents_df = first_per_group_in_place(
        versions_df, ["file_id"], [], spread=False
    ).join(exploded_pairs_df, "file_id")
    flattened_df = _flatten_sections(
        documents_df, "step", "file_name", "previous_file_id", "is_new"
    )
    key_cols = ["step", "section", "row_key", "file_name", "previous_file_id"]
    old_cells = expr("max(cells) FILTER (WHERE NOT is_new)")
    new_cells = expr("max(cells) FILTER (WHERE is_new)")
    comparison_df = aggregate(flattened_df, key_cols, old=old_cells, new=new_cells)

    diff_df = comparison_df.where("NOT old <=> new").selectExpr(
        *key_cols,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        """inline_outer(filter(zip_with(old, new, (was, now) -> struct(was.name, was.value AS was, now.value AS now)),
            cell -> NOT cell.was <=> cell.now))""",
    )
    changes_df = diff_df.selectExpr(
        *key_cols, "change", "coalesce(name, '') AS column_name", "was", "now"
    )
    initial_versions_df = history_df.where("previous IS NULL").selectExpr(
        "file_id",
        "'match'",
        "''",
        "file_name",
        "bigint(NULL)",
        "'added'",
        "''",
        "string(NULL)",
        "string(NULL)",
    )
    return changes_df.union(initial_versions_df).selectExpr(
        "step AS file_id",
        *(
            "section",
            "row_key",
            "column_name",
            "file_name",
            "previous_file_id",
            "change",
        ),
        "was AS old_value",
        "now AS new_value",
    )


def _with_previous_version(versions_df: DataFrame) -> DataFrame:
    """Pair each version with the `previous` version of the same file name.

    To limit skew, each window partition holds either one file's versions for a day or one row per day for a file.
    """
    order_cols = ["landed_at", "file_id"]
    version = struct(*order_cols, "content")
    distinct_df = versions_df.select("file_name", *order_cols, "content").distinct()
    dated_df = distinct_df.withColumn("day", floor(unix_seconds("landed_at") / 86400))
    daily_latest_df = aggregate(dated_df, ["file_name", "day"], last=F.max(version))
    previous_day_latest = lag("last").over(
        Window.partitionBy("file_name").orderBy("day")
    )
    previous_day_df = daily_latest_df.select(
        "file_name", "day", previous_day_latest.alias("carried")
    )
    previous_in_day = lag(version).over(
        Window.partitionBy("file_name", "day").orderBy(*order_cols)
    )
    return dated_df.join(previous_day_df, ["file_name", "day"]).withColumn(
        "previous", coalesce(previous_in_day, "carried")
    )


def _flatten_sections(documents_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Flatten each document into the rows a load would store, as (section, row_key, cells) with string values."""
    innings_df = documents_df.selectExpr(
        *keep_cols, "posexplode(innings) AS (innings_place, played)"
    )
    innings_df = innings_df.selectExpr(
        *keep_cols, "innings_place + 1 AS number", "array(played) AS innings"
    )
    deliveries_df = flatten.delivery_rows(innings_df, *keep_cols, "number")
    deliveries_df = deliveries_df.withColumn(
        "row_key", concat_ws(":", "number", "delivery_number")
    )
    sections = {
        "match": flatten.flatten_match_info(documents_df, *keep_cols).withColumn(
            "row_key", lit("")
        ),
        "roster": flatten.roster_rows(documents_df, *keep_cols).withColumnRenamed(
            "player_id", "row_key"
        ),
        "delivery": deliveries_df.drop("number", "delivery_number", "innings_number"),
    }

    def pack_cells(section: str, df: DataFrame) -> DataFrame:
        cells = [
            _build_cell_struct(col_name, dtype)
            for col_name, dtype in df.dtypes
            if col_name not in (*keep_cols, "row_key")
        ]
        return df.select(
            *keep_cols,
            lit(section).alias("section"),
            "row_key",
            array(*cells).alias("cells"),
        )

    match_cells_df, roster_cells_df, delivery_cells_df = (
        pack_cells(*section) for section in sections.items()
    )
    return match_cells_df.union(roster_cells_df).union(delivery_cells_df)


def _build_cell_struct(col_name: str, dtype: str) -> Column:
    string_value = (
        array_join(col_name, "|")
        if dtype.startswith("array")
        else col(col_name).cast("string")
    )
    return struct(lit(col_name).alias("name"), string_value.alias("value"))
