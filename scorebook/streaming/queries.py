"""Convenience wrappers that run a streaming job over all available data and return its output table.

`data_dir` is a data folder or, for the match and delivery jobs, a warehouse. When rerun with the same
`location`, a job resumes from its checkpoint and reads only new data. If `location` is omitted, it
starts from the beginning in the cluster's shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.sources.export import open_stream, open_tables
from scorebook.streaming import landings, pairing, reports
from scorebook.tables import INNINGS, LANDINGS, MATCHES
from scorebook.warehouse.scratch import new_scratch_path


def stream_win_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update the team win records from newly loaded matches and return them."""
    location = location or new_scratch_path(spark, "win-records")
    reports.start_win_records_stream(
        open_stream(spark, data_dir, MATCHES), location
    ).awaitTermination()
    return reports.read_win_records(spark, location)


def stream_strike_rates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update the batters' yearly strike rates from newly loaded deliveries and return them."""
    location = location or new_scratch_path(spark, "strike-rates")
    deliveries = open_stream(spark, data_dir, INNINGS)
    reports.start_strike_rates_stream(
        deliveries, open_tables(spark, data_dir).matches, location
    ).awaitTermination()
    return reports.read_strike_rates(spark, location)


def stream_live_scores(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update and return the live score of each innings."""
    location = location or new_scratch_path(spark, "live-scores")
    reports.start_live_scores_stream(
        open_stream(spark, data_dir, INNINGS), location
    ).awaitTermination()
    return reports.read_live_scores(spark, location)


def stream_distinct_file_versions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate landed documents and return one row per distinct version."""
    location = location or new_scratch_path(spark, "file-versions")
    landings.start_file_versions_stream(
        open_stream(spark, data_dir, LANDINGS), location
    ).awaitTermination()
    return landings.read_file_versions(spark, location).drop("body")


def stream_reject_rates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update and return the fraction of landings rejected in each four-week sliding window."""
    location = location or new_scratch_path(spark, "reject-rates")
    landings.start_reject_rates_stream(
        open_stream(spark, data_dir, LANDINGS), location
    ).awaitTermination()
    return landings.read_reject_rates(spark, location)


def stream_match_delivery_join(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Join each new delivery to its match if they were loaded at most an hour apart, and return all joined rows."""
    location = location or new_scratch_path(spark, "paired-deliveries")
    deliveries = open_stream(spark, data_dir, INNINGS)
    matches = open_stream(spark, data_dir, MATCHES)
    pairing.start_delivery_join_stream(deliveries, matches, location).awaitTermination()
    return pairing.read_joined_deliveries(spark, location)
