"""Entry points that run each write job on a data folder and read back its output.

The data folder is never modified. Output goes to `location`, defaulting to a new folder in the
cluster's shared storage, so each function is a safe trial run of its job. Loads and extracts
can be rerun against an existing location and add only new rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, sha2

from scorebook.documents import flatten
from scorebook.documents.landed import read_landed_files, read_loadable_documents
from scorebook.documents.parsing import parse_documents
from scorebook.documents.validation import compute_document_stats
from scorebook.operators.groups import aggregate
from scorebook.operators.scans import duplicate_rows_in_place, first_per_group_in_place
from scorebook.plans import facts, quarantine, reloads, sample
from scorebook.plans.contents import summarize_loaded_matches, table_sizes
from scorebook.plans.end_to_end import load_and_report
from scorebook.plans.faults import find_new_rejects
from scorebook.plans.load import (
    TRIAL_FILE_COUNT,
    load_archives,
    load_files,
    with_created_at,
    find_new_players,
)
from scorebook.plans.revisions import apply_revisions
from scorebook.sources.archives import list_members, extract_members
from scorebook.sources.export import DataFolder, open_tables
from scorebook.sources.folder import read_folder
from scorebook.sources.landings import LANDING_ORDER, is_document, with_digest
from scorebook.tables import (
    ARCHIVE_MEMBERS,
    INNINGS,
    MATCH_PLAYERS,
    MATCH_SOURCES,
    MATCHES,
    OFFICIALS,
    PLAYERS,
    REJECTS,
    Table,
)
from scorebook.warehouse.scratch import checkpoint_reliably, new_scratch_path
from scorebook.warehouse.warehouse import Warehouse

LOAD_COLUMNS = (
    "file_name",
    "date",
    "team_1",
    "team_2",
    "roster_rows",
    "deliveries",
    "runs",
    "wickets",
)


def _open_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    warehouse = Warehouse(spark, location or new_scratch_path(spark, "warehouse"))
    warehouse.finish_last_load()
    return warehouse


def _bootstrap_warehouse(
    source: DataFolder, location: str | None, *tables: Table
) -> Warehouse:
    """Open a warehouse and seed it with a copy of the source tables, unless it already contains a load."""
    warehouse = _open_warehouse(source.spark, location)
    if not warehouse.last_load():
        warehouse.import_tables(source, tables)
    return warehouse


def create_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Import a warehouse without `officials`, initialize it twice to exercise idempotency, and list its tables."""
    warehouse = _bootstrap_warehouse(
        DataFolder(spark, data_dir), location, MATCHES, INNINGS, PLAYERS, MATCH_PLAYERS
    )
    warehouse.create_tables()
    warehouse.create_tables()
    return table_sizes(warehouse)


def ingest_archives(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run a full load of the downloaded archives and return one row per loaded match."""
    warehouse = _open_warehouse(spark, location)
    load_archives(DataFolder(spark, data_dir).archives, warehouse)
    return summarize_loaded_matches(warehouse).select(*LOAD_COLUMNS)


def ingest_trial_run(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    file_count: int = TRIAL_FILE_COUNT,
) -> DataFrame:
    """Load the first `file_count` files as a smoke test and return one row per selected file, loaded or rejected."""
    warehouse = _open_warehouse(spark, location)
    load_files(DataFolder(spark, data_dir).landings, warehouse, limit=file_count)
    loaded = summarize_loaded_matches(warehouse).selectExpr(
        "file_name", "true AS loaded", "roster_rows", "deliveries"
    )
    rejected = warehouse.read(REJECTS).where("innings_position = 0")
    return loaded.union(rejected.selectExpr("file_name", "false", "0L", "0L"))


def ingest_into_stored_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the landed files twice into a copy of the stored tables and return row counts before and after."""
    source = DataFolder(spark, data_dir)
    warehouse = _bootstrap_warehouse(source, location)
    load_files(source.landings, warehouse)
    load_files(source.landings, warehouse)
    counts_before = table_sizes(source).selectExpr(
        "table_name", "row_count AS rows_before"
    )
    return counts_before.join(table_sizes(warehouse), "table_name").selectExpr(
        "table_name",
        "rows_before",
        "row_count - rows_before AS rows_added",
        "row_count AS rows_after",
    )


def ingest_with_breach_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the landed files and return the recorded violations, one row per invalid field of a rejected file or innings."""
    warehouse = _open_warehouse(spark, location)
    load_files(DataFolder(spark, data_dir).landings, warehouse)
    loaded = warehouse.read(MATCH_SOURCES).select("file_name", "match_id")
    return (
        warehouse.read(REJECTS)
        .join(loaded, "file_name", "left")
        .selectExpr(
            "file_name",
            "innings_position",
            "reason",
            "inline_outer(breaches)",
            "match_id IS NOT NULL AS file_loaded",
        )
    )


def upsert_revised_matches(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Replay the landings in two loads, initial versions then revisions, and return one row per stored match."""
    warehouse = _open_warehouse(spark, location)
    landings = DataFolder(spark, data_dir).landings
    apply_revisions(
        first_per_group_in_place(landings, ["file_name"], LANDING_ORDER, spread=False),
        warehouse,
    )
    apply_revisions(
        duplicate_rows_in_place(landings, ["file_name"], LANDING_ORDER), warehouse
    )
    return summarize_loaded_matches(warehouse).select(
        "file_name",
        "file_id",
        "venue",
        "outcome_winner",
        "roster_rows",
        "deliveries",
        "runs",
    )


def archives_to_reports(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the archives, run the three standard reports, and union their rows into one DataFrame."""
    reports = load_and_report(
        DataFolder(spark, data_dir).archives, _open_warehouse(spark, location)
    )
    column_mapping = {
        **dict.fromkeys(("team", "batter"), "name"),
        **dict.fromkeys(("total_matches", "balls_faced"), "attempts"),
        **dict.fromkeys(("total_wins", "runs_scored"), "score"),
        **dict.fromkeys(("win_percentage", "strike_rate"), "rate"),
    }
    labelled_reports = [
        df.withColumnsRenamed(column_mapping).selectExpr(f"'{name}' AS report", "*")
        for name, df in reports.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_reports
    )


def unpack_archives(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Extract all archive members into a table and return one row per member or unreadable archive."""
    warehouse = _open_warehouse(spark, location)
    archives = DataFolder(spark, data_dir).archives
    new_members = list_members(archives).join(
        warehouse.read(ARCHIVE_MEMBERS), list(ARCHIVE_MEMBERS.key), "left_anti"
    )
    warehouse.append({ARCHIVE_MEMBERS: extract_members(archives, new_members)})
    return warehouse.read(ARCHIVE_MEMBERS).select(
        "archive_id",
        "entry_number",
        "member_name",
        is_document("member_name").alias("is_document"),
        expr("bigint(length(content)) AS size_bytes"),
        sha2("content", 256).alias("sha256"),
    )


def reject_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write only the `rejects` table and return every file and innings a load would reject, with the reason."""
    warehouse = _open_warehouse(spark, location)
    documents = parse_documents(with_digest(read_landed_files(spark, data_dir)))
    warehouse.append(
        with_created_at({REJECTS: find_new_rejects(documents, warehouse.read(REJECTS))})
    )
    return warehouse.read(REJECTS).select("file_name", "innings_position", "reason")


def merge_new_players(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert new players from the landed files into a copy of `players`. Existing rows are never updated."""
    source = DataFolder(spark, data_dir)
    warehouse = _open_warehouse(spark, location)
    warehouse.append(
        {PLAYERS: source.players.join(warehouse.players, "player_id", "left_anti")}
    )
    warehouse.append(
        with_created_at(
            {
                PLAYERS: find_new_players(
                    read_loadable_documents(spark, data_dir), warehouse.players
                )
            }
        )
    )
    flagged = warehouse.players.join(
        source.players.selectExpr("player_id", "true AS was_stored"),
        "player_id",
        "left",
    )
    return flagged.selectExpr(
        "player_id", "player_name", "registry_id", "was_stored IS NULL AS is_new"
    )


def extract_officials(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write only the `officials` table and return one row per file, official and role."""
    warehouse = _open_warehouse(spark, location)
    documents = read_loadable_documents(spark, data_dir).withColumn(
        "match_id", flatten.match_id()
    )
    officials = checkpoint_reliably(
        flatten.flatten_officials(documents, "match_id", "file_name")
    )
    join_keys = list(OFFICIALS.key)
    warehouse.append(
        with_created_at(
            {
                OFFICIALS: officials.join(
                    warehouse.officials, join_keys, "left_anti"
                ).hint("rebalance")
            }
        )
    )
    return warehouse.officials.join(officials, join_keys).select(
        "file_name", "official_name", "role"
    )


def enforce_constraints(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write tables that satisfy every declared constraint and list the quarantined rows."""
    warehouse = _open_warehouse(spark, location)
    quarantine.enforce_constraints(open_tables(spark, data_dir), warehouse)

    def read_quarantined_rows(table: Table) -> DataFrame:
        def first_existing_column_sql(*names: str) -> str:
            return f"string({next((name for name in names if name in table.columns), 'NULL')})"

        return warehouse.read(quarantine.QUARANTINE_TABLES[table]).selectExpr(
            f"'{table.name}' AS table_name",
            f"{first_existing_column_sql('match_id')} AS match_id",
            f"{first_existing_column_sql('innings_id', 'player_id', 'official_name')} AS item",
            f"{first_existing_column_sql('team', 'role')} AS detail",
            "reason",
        )

    return reduce(
        DataFrame.union, map(read_quarantined_rows, quarantine.QUARANTINE_TABLES)
    )


def remove_reloaded_matches(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the four match tables without duplicates from repeated loads and return one row per removed match."""
    return reloads.write_deduplicated(
        open_tables(spark, data_dir),
        _open_warehouse(spark, location),
        reloads.MATCH_TABLES,
    )


def publish_delivery_facts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the denormalized delivery fact table and return control totals per year and gender."""
    location = location or new_scratch_path(spark, "facts")
    facts.publish_facts(open_tables(spark, data_dir), location)
    return aggregate(
        facts.read_facts(spark, location),
        ["year", "gender"],
        match_count=count_distinct("match_id"),
        deliveries=count("*"),
        runs=F.sum("runs_total"),
        min_innings_id=F.min("innings_id"),
        max_innings_id=F.max("innings_id"),
    )


def sample_matches(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a stratified sample of whole matches and return one row per sampled match, with its weight."""
    warehouse = _open_warehouse(spark, location)
    sample.write_sample(open_tables(spark, data_dir), warehouse, fraction, seed)
    delivery_counts = aggregate(
        warehouse.deliveries, ["match_id"], deliveries=count("*")
    )
    return (
        warehouse.matches.join(warehouse.read(sample.SAMPLE_WEIGHTS), "match_id")
        .join(delivery_counts, "match_id", "left")
        .selectExpr(
            "match_id",
            *sample.STRATA,
            "coalesce(deliveries, 0) AS deliveries",
            "weight",
        )
    )
