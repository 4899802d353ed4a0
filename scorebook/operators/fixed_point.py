"""Solve value = base + weights * value over a graph of any size, using iterative joins."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, coalesce, count, expr, lit

from scorebook.operators.groups import aggregate, with_group_totals
from scorebook.warehouse.scratch import checkpoint_reliably

STEPS_PER_PASS = 6
# Later passes skip extrapolation, which is slower but guaranteed to converge.
EXTRAPOLATED_PASSES = 10
MAX_PASSES = 100
# Each source's edges are salted into slices of about this size, to spread high-degree nodes across tasks.
LINKS_PER_SLICE = 1_000_000
MAX_LINKS_PER_TASK = 1_000_000
MIN_LINKS_PER_TASK = 30_000


def solve(nodes: DataFrame, edges: DataFrame, converged: Column) -> DataFrame:
    """Iterate value(target) = base + sum of weight * value(source) to convergence and return (node, value).

    `nodes` has (node, base, start); `edges` has (source, target, weight). `converged` is an
    aggregate condition over `value` and `change`, the absolute change in the last step.
    """
    # A zero-weight self-loop carries each node's base and previous values. Each step then
    # reads the values only once, so the query plan grows linearly with the number of steps.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS weight", "base", "start"
    )
    all_edges = edges.select("source", "target", "weight").unionByName(
        self_loops, allowMissingColumns=True
    )
    sized_edges = checkpoint_reliably(
        with_group_totals(
            all_edges, ["source"], source_slices=ceil(count("*") / LINKS_PER_SLICE)
        )
    )
    salted_edges = sized_edges.withColumn(
        "slice", expr("pmod(xxhash64(target), source_slices)")
    )
    salted_edges = salted_edges.repartition(
        _estimate_task_count(sized_edges), "source", "slice"
    ).persist()
    try:
        # Materialize the cache so the planner knows the edges need no further shuffle.
        salted_edges.count()
        values = sized_edges.where("base IS NOT NULL").selectExpr(
            "source AS node", "source_slices AS slices", "start AS v0"
        )
        for pass_index in range(MAX_PASSES):
            for step in range(STEPS_PER_PASS):
                values = _run_step(values, salted_edges, step)
            last_col, previous_col = f"v{STEPS_PER_PASS}", f"v{STEPS_PER_PASS - 1}"
            values = checkpoint_reliably(values).selectExpr(
                "*",
                f"{last_col} AS value",
                f"abs({last_col} - {previous_col}) AS change",
            )
            has_converged, gram_matrix = values.agg(
                coalesce(converged, lit(True)), _delta_gram_matrix()
            ).first()
            if has_converged:
                return values.select("node", "value")
            start_sql = (
                _extrapolation_sql(gram_matrix)
                if pass_index < EXTRAPOLATED_PASSES
                else "value"
            )
            values = values.selectExpr("node", "slices", f"{start_sql} AS v0")
    finally:
        salted_edges.unpersist()
    raise ArithmeticError(
        f"the values did not settle within {MAX_PASSES * STEPS_PER_PASS} steps"
    )


def _estimate_task_count(edges: DataFrame) -> int:
    """Return a task count that caps the edges per task and uses every core if there is enough work."""
    edge_count = edges.count()
    usable_cores = min(
        edges.sparkSession.sparkContext.defaultParallelism,
        edge_count // MIN_LINKS_PER_TASK,
    )
    return max(1, usable_cores, math.ceil(edge_count / MAX_LINKS_PER_TASK))


def _run_step(values: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Run one iteration and append its result to the columns v0, v1, ..., which hold this pass's iterates."""

    def self_loop_value(column: str) -> Column:
        return expr(f"max(if(base IS NULL, NULL, {column}))")

    replicated_values = values.selectExpr(
        "*", "node AS source", "explode(sequence(0L, slices - 1)) AS slice"
    )
    iterates = {
        f"v{prior_step}": self_loop_value(f"v{prior_step}")
        for prior_step in range(step + 1)
    }
    iterates[f"v{step + 1}"] = expr(f"max(base) + sum(weight * v{step})")
    messages = replicated_values.join(edges, ["source", "slice"])
    return aggregate(
        messages,
        [expr("target AS node")],
        slices=self_loop_value("source_slices"),
        **iterates,
    )


def _delta_gram_matrix() -> Column:
    """Build the Gram matrix (pairwise inner products) of the per-step deltas in a pass."""
    deltas = [f"(v{step + 1} - v{step})" for step in range(STEPS_PER_PASS)]
    rows = (", ".join(f"sum({left} * {right})" for right in deltas) for left in deltas)
    return expr(f"array({', '.join(f'array({row})' for row in rows)})")


def _extrapolation_sql(gram_matrix: list[list[float]]) -> str:
    """Return SQL for the reduced rank extrapolation of a pass's iterates, which roughly halves the step count."""
    weights = np.linalg.lstsq(gram_matrix, np.ones(STEPS_PER_PASS), rcond=1e-12)[0]
    if weights.sum() <= 0:
        return "value"
    return " + ".join(
        f"{weight}D * v{step}"
        for step, weight in enumerate(weights / weights.sum(), start=1)
    )
