"""Exact k-nearest-neighbour search in low dimensions, using equi-joins on a multi-resolution grid.

Each query position first gets a distance bound from the smallest enclosing cell that holds enough
points. It then probes the few cells within that bound, at a matching resolution. Dense regions
are therefore searched with small cells and sparse regions with large ones. Only a few positions
can probe any given cell, so the cost scales with the number of points rather than pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from scorebook.operators.groups import aggregate, skew_aware_join, top_n_per_group
from scorebook.warehouse.scratch import checkpoint_reliably

# Level n divides each axis into 2^n intervals.
FINEST_LEVEL = 20
# Pads a distance bound to cover floating-point rounding error.
_EPSILON = 1e-12


def nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return (key, place, neighbour, distance) for the `k` nearest neighbours of each point in the unit cube."""
    points = checkpoint_reliably(points.select(key, *axes))
    num_candidates = k + 1  # the nearest points include the query point itself
    # Points at the same position are interchangeable, so at most `num_candidates` of them are needed.
    candidates = top_n_per_group(points, axes, [key], num_candidates)
    grid = checkpoint_reliably(
        candidates.selectExpr(
            "*", f"explode(sequence(0, {FINEST_LEVEL})) AS level"
        ).selectExpr(
            f"{key} AS neighbour",
            "place = 1 AS is_first",
            *(f"{axis} AS other_{axis}" for axis in axes),
            "level",
            *(f"{_grid_cell_sql(axis)} AS cell_{axis}" for axis in axes),
        )
    )
    cell_keys = ["level", *(f"cell_{axis}" for axis in axes)]
    distance = expr(
        "sqrt(" + " + ".join(f"pow({axis} - other_{axis}, 2)" for axis in axes) + ")"
    )

    def find_nearest(probes: DataFrame) -> DataFrame:
        candidate_pairs = (
            probes.join(grid, cell_keys)
            .withColumn("distance", distance)
            .where("distance <= bound")
        )
        return top_n_per_group(
            candidate_pairs, axes, ["distance", "neighbour"], num_candidates
        )

    eligible_cells = aggregate(grid, cell_keys, size=count("*")).where(
        f"size >= {num_candidates} OR level = 0"
    )
    enclosing_cells = skew_aware_join(grid.where("is_first"), eligible_cells, cell_keys)
    position_cols = [col(f"other_{axis}").alias(axis) for axis in axes]
    initial_probes = aggregate(
        enclosing_cells, position_cols, level=F.max("level")
    ).selectExpr(
        "*",
        *(f"{_grid_cell_sql(axis)} AS cell_{axis}" for axis in axes),
        "double('inf') AS bound",
    )

    probes = aggregate(
        find_nearest(initial_probes), axes, bound=F.max("distance") + _EPSILON
    )
    # Use cells at least twice as wide as the bound, so the search covers at most two cells per axis.
    probes = probes.withColumn(
        "level",
        expr(f"int(greatest(0, least({FINEST_LEVEL}, floor(-log2(2 * bound)))))"),
    )
    for axis in axes:
        cell_range_sql = f"sequence({_grid_cell_sql(f'({axis} - bound)')}, {_grid_cell_sql(f'({axis} + bound)')})"
        probes = probes.selectExpr("*", f"explode({cell_range_sql}) AS cell_{axis}")

    nearest = aggregate(
        find_nearest(probes),
        axes,
        nearest=expr("sort_array(collect_list(struct(distance, neighbour)))"),
    )
    neighbours_sql = (
        f"slice(filter(nearest, found -> found.neighbour <> {key}), 1, {k})"
    )
    return (
        skew_aware_join(points, nearest, axes)
        .selectExpr(key, f"posexplode({neighbours_sql}) AS (index, found)")
        .selectExpr(key, "index + 1 AS place", "found.neighbour", "found.distance")
    )


def _grid_cell_sql(coordinate: str) -> str:
    """Return SQL for a coordinate's cell index along its axis, at the row's grid level."""
    return f"int(greatest(0, least(floor({coordinate} * shiftleft(1, level)), shiftleft(1, level) - 1)))"
