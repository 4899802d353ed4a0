"""Entry points for data quality checks. `data_dir` is a warehouse location or a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.quality import audits, constraints
from scorebook.sources.export import open_tables


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required or key column."""
    return constraints.null_counts(open_tables(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null primary keys in the five core tables."""
    return constraints.find_primary_key_violations(open_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference a missing match or player."""
    return constraints.find_foreign_key_violations(open_tables(spark, data_dir))


def find_partial_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that a failed load left without deliveries or rosters."""
    tables = open_tables(spark, data_dir)
    return audits.partial_loads(tables.matches, tables.deliveries, tables.match_players)


def audit_delivery_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries with inconsistent run or wicket fields."""
    return audits.find_inconsistent_deliveries(open_tables(spark, data_dir).deliveries)


def audit_match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches with invalid date, team, toss or outcome fields."""
    return audits.find_inconsistent_matches(open_tables(spark, data_dir).matches)


def find_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams, venues and other labels stored with more than one spelling."""
    return audits.spelling_variants(open_tables(spark, data_dir).matches)


def audit_over_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overs that are too long, are too short or have duplicate numbering."""
    tables = open_tables(spark, data_dir)
    return audits.find_irregular_overs(tables.deliveries, tables.matches)


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each recorded winner and run margin against the ball-by-ball scores."""
    tables = open_tables(spark, data_dir)
    return audits.reconcile_match_results(tables.matches, tables.deliveries)


def find_unrostered_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in deliveries that do not resolve to exactly one rostered player."""
    tables = open_tables(spark, data_dir)
    return audits.find_unresolved_names(
        tables.deliveries, tables.match_players, tables.players
    )
