"""Tests for the jobs that write deduplicated, published and sampled copies of the warehouse."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from scorebook.plans import facts, queries, reloads
from scorebook.sources.export import DataFolder
from scorebook.warehouse.warehouse import Warehouse
from tests.support.compare import (
    assert_rows_equal,
    run_sql,
    read_table_rows,
    collect_tuples,
)


def test_deduplication_drops_exactly_the_rows_of_removed_matches(
    spark, odd_dir, tmp_path
):
    removed_ids = {
        row[0]
        for row in collect_tuples(
            queries.remove_reloaded_matches(spark, odd_dir, tmp_path)
        )
    }
    cleaned_warehouse = Warehouse(spark, tmp_path)
    assert len(removed_ids) == 20
    for table in reloads.MATCH_TABLES:
        expected = [
            (row["match_id"],)
            for row in read_table_rows(odd_dir, f"stored_{table.name}")
            if row["match_id"] not in removed_ids
        ]
        assert_rows_equal(cleaned_warehouse.read(table).select("match_id"), expected)
    assert reloads.find_duplicate_matches(cleaned_warehouse).isEmpty()


def test_republishing_replaces_facts_and_reads_prune_partitions(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        facts.publish_facts(DataFolder(spark, odd_dir), tmp_path)
    partition_df = facts.read_facts(spark, tmp_path, year=2020, gender="male")
    source_sql = "FROM stored_innings JOIN stored_matches USING (match_id) WHERE date LIKE '2020%' AND gender = 'male'"
    assert_rows_equal(
        partition_df.select("innings_id", "venue"),
        collect_tuples(run_sql(odd_dir, f"SELECT innings_id, venue {source_sql}")),
    )
    files = collect_tuples(partition_df.selectExpr("input_file_name()").distinct())
    assert all("/load_id=2/year=2020/gender_folder=male/" in name for (name,) in files)


def test_stratified_sample_takes_ten_percent_as_complete_matches(spark, data_dir):
    stratum_sizes = Counter(
        (row["gender"], row["match_type"])
        for row in read_table_rows(data_dir, "stored_matches")
    )
    delivery_counts = dict(
        collect_tuples(
            run_sql(
                data_dir, "SELECT match_id, count(*) FROM stored_innings GROUP BY 1"
            )
        )
    )
    sampled_rows = queries.sample_matches(spark, data_dir).collect()
    assert len({row.match_id for row in sampled_rows}) == len(sampled_rows)
    assert Counter((row.gender, row.match_type) for row in sampled_rows) == {
        key: math.ceil(n / 10) for key, n in stratum_sizes.items()
    }
    assert all(
        row.deliveries == delivery_counts.get(row.match_id, 0) for row in sampled_rows
    )
    assert sum(row.weight for row in sampled_rows) == pytest.approx(
        stratum_sizes.total()
    )
