"""Tests that full-table jobs shuffle deliveries at most once and keep task sizes bounded."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from scorebook.models.anomalies import detect_anomalous_matches
from scorebook.operators import groups
from scorebook.plans.facts import publish_facts, read_facts
from scorebook.plans.quarantine import QUARANTINE_TABLES, enforce_constraints
from scorebook.quality.constraints import find_primary_key_violations
from scorebook.sources.export import DataFolder
from scorebook.tables import CORE_TABLES, INNINGS, MATCHES, REPLACED_MATCHES
from scorebook.warehouse.layout import Layout
from scorebook.warehouse.warehouse import Warehouse
from tests.support.compare import assert_rows_equal
from tests.support.spark import plan_of, measure_shuffle_bytes

NUM_DELIVERIES = 24_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> DataFolder:
    """Generate deliveries for 100 matches. The last match has no parent row, and innings_id 1 is duplicated."""
    folder = tmp_path_factory.mktemp("large")
    exprs_by_table = {
        MATCHES: {
            "match_id": "md5(string(id))",
            "date": "concat(2010 + id % 4, '-01-01')",
            "gender": "'male'",
        },
        INNINGS: {
            "innings_id": "greatest(id, 1)",
            "match_id": "md5(string(id div 240))",
            "over": "id % 240 div 6",
            "batter": "md5(string(id div 2))",
            "bowler": "md5(string(id div 6))",
        },
    }
    defaults = {"string": "'x'", "int": "1", "timestamp": "timestamp_seconds(0)"}
    for table in CORE_TABLES:
        column_exprs = {
            name: defaults.get(dtype, "NULL") for name, dtype in table.columns.items()
        } | exprs_by_table.get(table, {})
        df = spark.range(
            {MATCHES: 99, INNINGS: NUM_DELIVERIES}.get(table, 0), numPartitions=1
        )
        df = df.select(
            [F.expr(expr).alias(name) for name, expr in column_exprs.items()]
        )
        table.conform(df).write.parquet(f"{folder}/stored_{table.name}.parquet")
    return DataFolder(spark, folder)


@pytest.fixture(scope="module")
def one_shuffle(spark, tables) -> int:
    return measure_shuffle_bytes(
        spark,
        tables.deliveries.repartition(8, "match_id")
        .write.format("noop")
        .mode("append")
        .save,
    )


def test_enforce_constraints_shuffles_full_delivery_rows_once(
    spark, tables, one_shuffle, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    assert (
        measure_shuffle_bytes(spark, lambda: enforce_constraints(tables, warehouse))
        < 1.6 * one_shuffle
    )
    reason_counts_df = (
        warehouse.read(QUARANTINE_TABLES[INNINGS]).groupBy("reason").count()
    )
    assert_rows_equal(reason_counts_df, [("missing_match", 240), ("repeated_key", 1)])
    assert warehouse.deliveries.count() == NUM_DELIVERIES - 241


def test_anomaly_detection_shuffles_deliveries_once(spark, tables, one_shuffle):
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: detect_anomalous_matches(tables.deliveries, tables.matches).count(),
        )
        < 1.3 * one_shuffle
    )


def test_primary_key_check_scales_partitions_with_row_count(tables, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", NUM_DELIVERIES // 150)
    violations_df = find_primary_key_violations(tables)
    assert re.search(
        r"hashpartitioning\(innings_id#\w+, 150\), REPARTITION_BY_NUM",
        plan_of(violations_df),
    )
    assert_rows_equal(violations_df, [("stored_innings", "1", None, None, 2, False)])


def test_facts_are_denormalized_after_single_shuffle_with_bounded_file_count(
    spark, tables, one_shuffle, tmp_path
):
    assert (
        measure_shuffle_bytes(spark, lambda: publish_facts(tables, tmp_path))
        < 1.5 * one_shuffle
    )
    year_counts_df = read_facts(spark, tmp_path).groupBy("year").count()
    assert_rows_equal(
        year_counts_df, [(2010, 6000), (2011, 6000), (2012, 6000), (2013, 5760)]
    )
    assert (
        len(list(tmp_path.rglob("*.parquet")))
        < groups.estimate_task_count(tables.deliveries) + 4
    )


def test_revising_every_bucket_shuffles_retained_deliveries_once(
    spark, tables, one_shuffle, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, Layout(2))
    revised_df = tables.matches.where("date LIKE '2010%'")
    warehouse.import_tables(tables, [MATCHES, INNINGS])
    assert "regexp" not in str(warehouse.database.may_hold(MATCHES, revised_df))
    assert (
        measure_shuffle_bytes(
            spark, lambda: warehouse.append({REPLACED_MATCHES: revised_df})
        )
        < 1.1 * one_shuffle
    )
    assert (warehouse.matches.count(), warehouse.deliveries.count()) == (
        74,
        NUM_DELIVERIES - 6000,
    )
