"""Tests for the query plan properties needed to scale to large and skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from scorebook.catalog import discover_queries
from scorebook.operators import scans
from scorebook.operators.groups import with_group_totals
from scorebook.operators.ordered import (
    Ordering,
    collapse_consecutive_rows,
    with_running_totals,
)
from scorebook.operators.sampling import stratified_sample
from scorebook.plain_sql import read_query_sql
from scorebook.plans.load import load_files
from scorebook.plans.queries import upsert_revised_matches
from scorebook.plans.revisions import apply_revisions
from scorebook.reports import queries
from scorebook.sources.archives import get_latest_members, list_members, read_members
from scorebook.sources.export import DataFolder
from scorebook.sources.folder import listed, read_page
from scorebook.sources.landings import take_first_files
from scorebook.tables import LANDINGS, MATCH_SOURCES
from scorebook.warehouse import warehouse as warehouses
from scorebook.warehouse.layout import Layout
from scorebook.warehouse.warehouse import Warehouse
from tests.support.compare import assert_equals_sql, assert_rows_equal, collect_tuples
from tests.support.documents import MATCH_TEXT, changed, make_landing
from tests.support.spark import executed_plans, plan_of, settings_changed
from tests.support.warehouses import write_files

# Make small tables behave as if they were too large to broadcast or coalesce into a single partition.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.maxMetadataStringLength": "2000",
}
TABLE_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if re.search("reports|quality", query.__module__)
}
HOT_KEY_ROWS = 20_000
BLOCK_ORDERING = Ordering(("key",), ("id",), "id div 100")


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings_changed(spark, LARGE_SCALE_CONFIG):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about 90% of the rows have key 0."""
    return spark.range(HOT_KEY_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id % 700, 0) AS key"
    )


def measure_largest_task_share(df) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow().to_pandas().task
    )
    return partition_ids.value_counts(normalize=True).max()


def get_shuffled_columns(plans: list[str]) -> set[str]:
    exchange_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_plan_has_no_broadcast_cross_join_or_python_udf(spark, odd_dir, name):
    assert not re.search(
        "Broadcast|Cartesian|Python|Arrow|Pandas",
        plan_of(TABLE_QUERIES[name](spark, odd_dir)),
    )


def test_report_scans_prune_columns_and_push_down_filters(spark, sample_dir):
    plan = plan_of(queries.top_strike_rates(spark, sample_dir))
    assert (
        "ReadSchema: struct<match_id:string,batter:string,runs_batter:int,extras_wides:int>"
        in plan
    )
    assert "GreaterThanOrEqual(date,2019-01-01)" in plan
    assert "TakeOrderedAndProject" in plan
    assert plan_of(queries.team_win_records(spark, sample_dir)).count("FileScan") == 1


def test_file_limit_reads_only_selected_files(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.json": "{}", "b.json": "long enough", "sub/a.json": "long enough"}
    )
    with listed(spark, folder) as listing:
        files_df = read_page(spark, take_first_files(listing, 1).toArrow(), folder)
    assert [path.rpartition("/")[2] for path in files_df.inputFiles()] == ["a.json"]
    assert_rows_equal(files_df.select("file_name", "body"), [("a.json", "{}")])


def test_date_filter_is_applied_before_aggregating_deliveries(spark, sample_dir):
    plan = plan_of(queries.top_strike_rates(spark, sample_dir))
    assert plan.rindex("HashAggregate") < plan.index("LeftSemi")


def test_archive_members_are_extracted_after_last_shuffle(spark, sample_dir):
    archives_df = DataFolder(spark, sample_dir).archives
    plan = plan_of(
        read_members(archives_df, get_latest_members(list_members(archives_df)))
    )
    assert plan.count("MapInArrow") == 1 and plan.index("MapInArrow") < plan.index(
        "Exchange"
    )


def test_key_lookup_uses_dynamic_partition_pruning(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, tmp_path)
    for load_index in range(2):
        names_df = spark.range(500 * load_index, 500 * (load_index + 1)).selectExpr(
            "string(id) AS file_name"
        )
        warehouse.append(
            {
                MATCH_SOURCES: MATCH_SOURCES.empty(spark).unionByName(
                    names_df, allowMissingColumns=True
                )
            }
        )
    keys_df = spark.createDataFrame(
        [("7",), ("777",), ("new",), (None,)], "file_name string"
    )
    with monkeypatch.context() as patch:
        patch.setattr(warehouses, "MAX_PROBE_KEYS", 3)
        full_scan_df = warehouse.rows_for(MATCH_SOURCES, keys_df, most_keys=4)
        assert full_scan_df.count() == 1000 and "Broadcast" not in plan_of(full_scan_df)

    key_partitions = {
        f"key_bucket={bucket}"
        for (bucket,) in collect_tuples(
            keys_df.select(warehouse.layout.key_bucket("file_name"))
        )
    }
    pruned_files = [
        path
        for path in (tmp_path / "match_sources").rglob("*.parquet")
        if path.parent.name not in key_partitions
    ]
    for path in pruned_files:
        path.write_text("made unreadable for this test")
    lookup_df = warehouse.rows_for(MATCH_SOURCES, keys_df, most_keys=4)
    assert len(pruned_files) >= 24 and re.search(
        r"PartitionFilters: .*dynamicpruningexpression\(key_bucket", plan_of(lookup_df)
    )
    assert_rows_equal(
        keys_df.join(lookup_df, "file_name", "left_anti"), [("new",), (None,)]
    )


@pytest.mark.parametrize("load", [load_files, apply_revisions])
def test_incremental_load_does_not_shuffle_body_column(
    spark, sample_dir, tmp_path, load
):
    warehouse = Warehouse(spark, tmp_path)
    landings_df = DataFolder(spark, sample_dir).landings
    first_report = load(landings_df.where("hash(file_name) > 0"), warehouse)
    with executed_plans(spark) as plans:
        second_report = load(landings_df, warehouse)
    assert (
        second_report.loaded > 20
        and second_report.already_loaded >= first_report.loaded > 20
    )
    assert "file_name" in get_shuffled_columns(
        plans
    ) and "body" not in get_shuffled_columns(plans)


def test_revision_reads_only_affected_buckets(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, Layout(match_buckets=5, key_buckets=1))
    initial_landings = [make_landing(i, f"{i}.json", MATCH_TEXT) for i in range(30)]
    apply_revisions(spark.createDataFrame(initial_landings, LANDINGS.ddl), warehouse)
    n_deliveries = warehouse.deliveries.count()
    source_df = warehouse.read(MATCH_SOURCES).where("file_name = '7.json'")
    bucket_suffix = (
        f"_{source_df.selectExpr('pmod(hash(match_id), 5)').first()[0]:05d}."
    )
    files = [
        *tmp_path.glob("innings/load_id=1/*.parquet"),
        *tmp_path.glob("matches/load_id=1/*.parquet"),
    ]
    pruned_files = {
        path: path.read_bytes() for path in files if bucket_suffix not in path.name
    }
    assert len(pruned_files) >= 8
    for path in pruned_files:
        path.write_text("made unreadable for this test")

    revision = [make_landing(30, "7.json", changed({"info.venue": "Elsewhere"}))]
    assert (
        apply_revisions(spark.createDataFrame(revision, LANDINGS.ddl), warehouse).loaded
        == 1
    )
    for path, content in pruned_files.items():
        path.write_bytes(content)
    assert_rows_equal(
        warehouse.matches.selectExpr("count(*)", "count_if(venue = 'Elsewhere')"),
        [(30, 1)],
    )
    assert warehouse.deliveries.count() == n_deliveries


def test_replayed_landings_are_parsed_without_shuffling_or_staging(spark, sample_dir):
    with executed_plans(spark) as plans:
        upsert_revised_matches(spark, sample_dir)
    assert "body" not in get_shuffled_columns(plans) and not any(
        "/scan-" in plan for plan in plans
    )


@pytest.mark.parametrize("buckets", [3, 0])
def test_bucketed_join_of_deliveries_and_matches_avoids_shuffle(
    spark, odd_dir, tmp_path, buckets
):
    warehouse = Warehouse(spark, tmp_path, Layout(buckets))
    source = DataFolder(spark, odd_dir)
    for load_index in range(2):
        load_filter = pmod(xxhash64("*"), 2) == load_index
        warehouse.append(
            {
                table: source.read(table).where(load_filter)
                for table in source.tables
                if table.bucketed_by
            }
        )
    rates_df = queries.top_strike_rates(spark, tmp_path)
    assert_equals_sql(rates_df, odd_dir, read_query_sql(queries.top_strike_rates))
    sql_join_df = warehouse.sql(
        "SELECT innings_id, venue FROM innings JOIN matches USING (match_id)"
    )
    for plan in map(plan_of, (rates_df, sql_join_df)):
        assert ("Exchange" in plan[plan.rindex("SortMergeJoin") :]) == (buckets == 0)


@pytest.mark.parametrize(
    "most_bytes, in_place", [(scans.MAX_BROADCAST_BYTES, True), (1, False)]
)
def test_wide_row_deduplication_broadcasts_only_below_size_limit(
    spark, tmp_path, monkeypatch, most_bytes, in_place
):
    monkeypatch.setattr(scans, "MAX_BROADCAST_BYTES", most_bytes)
    n_files = spark.sparkContext.defaultParallelism
    df = spark.range(40_000 * n_files, numPartitions=n_files).selectExpr(
        "hash(id) % 9000 AS key", "id % 5 AS version"
    )
    df.selectExpr("*", "concat(key, '/', version) AS body").write.parquet(
        str(tmp_path / "log")
    )
    scan_df = spark.read.parquet(str(tmp_path / "log")).where("key <> 0")

    latest_df = scans.first_per_group_in_place(scan_df, ["key"], [desc("version")])
    expected = [
        (key, version, f"{key}/{version}")
        for key, version in collect_tuples(scan_df.groupBy("key").max("version"))
    ]
    assert_rows_equal(latest_df, expected)
    plan = plan_of(latest_df)
    assert ("BroadcastHashJoin" in plan) == in_place
    assert "body" not in plan[plan.rindex("WindowGroupLimit") :]


def test_running_totals_match_window_sum_and_split_hot_key(skewed):
    totals_df = with_running_totals(skewed, BLOCK_ORDERING, total=expr("id % 7 - 3"))
    window = Window.partitionBy("key").orderBy("id")
    assert_rows_equal(
        totals_df.select("id", "total"),
        collect_tuples(skewed.select("id", F.sum(expr("id % 7 - 3")).over(window))),
    )
    assert measure_largest_task_share(totals_df) < 0.25


def test_running_totals_do_not_broadcast_input_when_joining_groups(spark, skewed):
    groups_df = spark.range(10**9).selectExpr("id AS key", "-id AS label")
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = plan_of(
            with_running_totals(skewed, BLOCK_ORDERING, groups_df, place=lit(1))
        )
    assert not re.search(r"BroadcastHashJoin \[key#\w+, _block", plan)


def test_group_totals_split_hot_key(skewed):
    assert (
        measure_largest_task_share(with_group_totals(skewed, ["key"], size=count("*")))
        < 0.25
    )


@pytest.mark.parametrize("length", [1, 30, 100, 250])
def test_consecutive_rows_collapse_across_block_boundaries(spark, length):
    df = spark.range(1500).selectExpr(
        "id", "0 AS key", f"id div {length} % 2 AS side", "1 AS size"
    )
    collapsed_df = collapse_consecutive_rows(
        df, BLOCK_ORDERING, ["side"], {"size": F.sum}
    )
    assert_rows_equal(
        collapsed_df.select("id", "size"),
        [(start, length) for start in range(0, 1500, length)],
    )


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(3000).selectExpr("id", "id < 100 AS stratum")

    def sample_ids(source_df, seed):
        return sorted(
            row[0]
            for row in collect_tuples(
                stratified_sample(source_df, ["stratum"], "id", 0.07, seed)
            )
        )

    sampled_ids = sample_ids(df, 1)
    assert (sum(key < 100 for key in sampled_ids), len(sampled_ids)) == (7, 210)
    assert sum(sampled_ids) / len(sampled_ids) == pytest.approx(1500, abs=200)
    assert sampled_ids == sample_ids(df.orderBy(desc("id")), 1) != sample_ids(df, 2)
