"""Predefined read-only queries over the landed documents in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from scorebook.documents import census, changes, flatten, targets, validation
from scorebook.documents.landed import read_landed_files, read_loadable_documents
from scorebook.documents.parsing import list_schema_violations, parse_documents
from scorebook.sources.export import DataFolder


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and return each file's validation status, teams, dates and valid innings count."""
    return validation.verdicts(parse_documents(read_landed_files(spark, data_dir)))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files a load would accept and the innings it would keep and drop."""
    return validation.summarise_load(
        parse_documents(read_landed_files(spark, data_dir))
    )


def validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every schema violation with its field path, for data providers to fix."""
    return list_schema_violations(
        read_landed_files(spark, data_dir).select("file_name", "body")
    )


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field path and JSON type in use, including fields that loads ignore."""
    return census.profile_fields(read_landed_files(spark, data_dir))


def find_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate a match under a different file name, which a load would store twice."""
    return validation.find_duplicates(
        parse_documents(read_landed_files(spark, data_dir))
    )


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `matches` row for each loadable file, with `player_of_match` pipe-delimited."""
    documents_df = read_loadable_documents(spark, data_dir).withColumn(
        "match_id", flatten.match_id()
    )
    matches_df = flatten.flatten_match_info(documents_df, "file_name", "match_id")
    return matches_df.withColumn("player_of_match", array_join("player_of_match", "|"))


def flatten_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per delivery in each loadable file, with `fielders` pipe-delimited."""
    deliveries_df = flatten.delivery_rows(
        read_loadable_documents(spark, data_dir), "file_name"
    )
    return deliveries_df.withColumn("fielders", array_join("fielders", "|"))


def extract_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players in each loadable file, with their ids and teams."""
    return flatten.roster_rows(read_loadable_documents(spark, data_dir), "file_name")


def extract_all_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every wicket and fielder, including the second wickets and substitute flags that `innings` omits."""
    return flatten.flatten_wickets(
        read_loadable_documents(spark, data_dir), "file_name"
    )


def extract_chase_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chase's official target and allotted overs, and whether the recorded result is consistent."""
    return targets.build_chase_targets(read_landed_files(spark, data_dir))


def diff_file_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes each revision of a file makes to its match, rosters and deliveries."""
    return changes.diff_revisions(DataFolder(spark, data_dir).landings)
