"""Profile every document field to detect schema drift and fields that loads ignore."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, inline_outer

from scorebook.functions.strict_json import (
    allow_repeated_keys,
    bind_once,
    parse_variant,
    scalar_type,
)
from scorebook.operators.groups import aggregate
from scorebook.warehouse.scratch import (
    checkpoint_reliably,
    temporary_location,
    materialize_to_parquet,
)

# These objects are keyed by team or player name, so their keys are collapsed to the wildcard *.
DYNAMIC_KEY_PATHS = ("info.players", "info.registry.people")
# Nesting levels expanded per pass; the document schema has ten levels below the root.
LEVELS_PER_PASS = 12


def profile_fields(files_df: DataFrame) -> DataFrame:
    """Count occurrences and distinct files per path (e.g. `innings[].overs[].over`) and JSON type.

    Every body that is a single JSON object is included, even if it fails validation. Each row holds all
    of a file's values at one path and is expanded level by level with built-in functions. Values nested
    too deeply for one pass are materialised for the next, until none remain. Only the counts are shuffled.
    """
    allow_repeated_keys(files_df.sparkSession)
    top_level_df = files_df.selectExpr(
        "file_name", f"explode({parse_variant('body', 'map<string, variant>')})"
    )
    paths_df = top_level_df.selectExpr(
        "file_name", "key AS path", "array(value) AS unopened", "array() AS types"
    )
    count_dfs = []
    with temporary_location(files_df.sparkSession, "census") as temp_dir:
        for pass_index in itertools.count():
            for _ in range(LEVELS_PER_PASS):
                paths_df = _expand_level(paths_df)
            count_dfs.append(
                materialize_to_parquet(
                    paths_df.select("file_name", "path", inline_outer("types")),
                    f"{temp_dir}/{pass_index}",
                )
            )
            if count_dfs[-1].where("json_type IS NULL").isEmpty():
                break
            paths_df = materialize_to_parquet(
                paths_df.where("unopened IS NOT NULL"),
                f"{temp_dir}/{pass_index}-deeper",
            )
        type_counts_df = reduce(DataFrame.union, count_dfs).where(
            "json_type IS NOT NULL"
        )
        aggregations = {
            "occurrences": F.sum("occurrences"),
            "files": count_distinct("file_name"),
        }
        return checkpoint_reliably(
            aggregate(type_counts_df, ["path", "json_type"], **aggregations)
        )


def _expand_level(paths_df: DataFrame) -> DataFrame:
    """Count each row's `unopened` values by JSON type into `types`, and add an unexpanded row per child path."""
    members_sql = "try_cast(value AS map<string, variant>)"
    items_sql = "try_cast(value AS array<variant>)"
    expanded_sql = f"transform(unopened, value -> struct(value, {members_sql} AS members, {items_sql} AS items))"
    json_types_sql = f"""transform(opened, one -> CASE WHEN one.members IS NOT NULL THEN 'object'
        WHEN one.items IS NOT NULL THEN 'array' ELSE {scalar_type("one.value")} END)"""
    counts_sql = """transform(array_distinct(kinds), json_type ->
        struct(json_type, size(kinds) - size(array_remove(kinds, json_type)) AS occurrences))"""
    object_children_sql = f"""transform(array_distinct(flatten(transform(objects, one -> map_keys(one)))), key -> struct(
        concat(path, '.', if(path IN {DYNAMIC_KEY_PATHS}, '*', key)) AS path,
        array_compact(transform(objects, one -> try_element_at(one, key))) AS unopened, NULL AS types))"""
    array_child_sql = "struct(concat(path, '[]') AS path, flatten(array_compact(opened.items)) AS unopened, NULL AS types)"
    rows_sql = f"""concat(
        array(struct(path, cast(NULL AS array<variant>) AS unopened, {bind_once("kinds", json_types_sql, counts_sql)} AS types)),
        {bind_once("objects", "array_compact(opened.members)", object_children_sql)},
        filter(array({array_child_sql}), below -> size(below.unopened) > 0))"""
    passthrough_sql = "array(struct(path, unopened, types))"
    return paths_df.selectExpr(
        "file_name",
        f"inline(if(unopened IS NULL, {passthrough_sql}, {bind_once('opened', expanded_sql, rows_sql)}))",
    )
