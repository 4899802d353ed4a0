"""Denormalized fact table of deliveries and their match columns, partitioned by year and gender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when, xxhash64

from scorebook.functions.dates import match_year
from scorebook.operators.groups import broadcast_if_small, estimate_task_count
from scorebook.tables import INNINGS, MATCHES, Table
from scorebook.warehouse.access import CoreTables
from scorebook.warehouse.scratch import staged
from scorebook.warehouse.store import TableStore

DELIVERY_FACTS = Table(
    "delivery_facts",
    {**INNINGS.columns, **MATCHES.columns, "year": "int", "gender_folder": "string"},
    key=("innings_id",),
    partitioned_by=("year", "gender_folder"),
)


def _gender_partition_value(gender: Column) -> Column:
    """Hash unsafe free-text gender values: directory names cannot be empty, very long or differ only by case."""
    return when(gender.rlike(r"^[a-z]{1,30}\z"), gender).otherwise(md5(gender))


def _open_facts_store(spark: SparkSession, location: str) -> TableStore:
    """Open a dedicated store, so that overwriting the facts cannot affect other tables at `location`."""
    return TableStore(spark, f"{location}/published")


def publish_facts(source: CoreTables, location: str) -> None:
    """Write the facts for all deliveries that have a match. Readers see the previous version until the write completes.

    Matches are range-partitioned by output partition, so each task writes few files and a large partition
    spans many tasks. Each delivery is shuffled once, to its match's task, before the match columns are added.
    """
    matches = source.matches.drop("created_at").withColumns(
        {"year": match_year(), "gender_folder": _gender_partition_value(col("gender"))}
    )
    deliveries = source.deliveries
    num_tasks = estimate_task_count(deliveries)
    match_hash = xxhash64("match_id").alias("match_hash")
    range_partitioned = matches.repartitionByRange(
        num_tasks, *DELIVERY_FACTS.partitioned_by, "match_id"
    )
    with staged(
        range_partitioned.withColumn("task", spark_partition_id()), "fact-matches"
    ) as assigned_matches:
        # A hash collision only sends a delivery to an extra task, where the join on match_id drops it.
        task_lookup = broadcast_if_small(
            assigned_matches.where("match_id IS NOT NULL")
            .select(match_hash, "task")
            .distinct()
        )
        assigned_deliveries = (
            deliveries.select("*", match_hash)
            .join(task_lookup, "match_hash")
            .drop("match_hash")
        )
        assigned_deliveries, assigned_matches = (
            df.repartitionById(num_tasks, col("task"))
            for df in (assigned_deliveries, assigned_matches)
        )
        facts = assigned_deliveries.join(
            assigned_matches.hint("shuffle_hash"), ["task", "match_id"]
        )
        _open_facts_store(source.spark, location).replace({DELIVERY_FACTS: facts})


def read_facts(
    spark: SparkSession,
    location: str,
    year: int | None = None,
    gender: str | None = None,
) -> DataFrame:
    """Read the published facts, pruning partitions by `year` and `gender` when given."""
    facts = _open_facts_store(spark, location).read(DELIVERY_FACTS)
    if year is not None:
        facts = facts.where(col("year") == year)
    if gender is not None:
        facts = facts.where(
            col("gender_folder") == _gender_partition_value(lit(gender))
        )
    return facts.drop("gender_folder")
