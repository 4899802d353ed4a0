"""Extract ZIP archives in memory in Spark tasks, without leaving extracted files on disk.

Input rows either hold the archive bytes in `content` or come from `list_zip_files`. The latter may
be any size and are read through `scorebook.sources.entries`. Members are numbered by their 1-based
position among all entries. An archive is valid only if every entry decompresses with the correct
checksum, so a first pass validates and lists the entries. That pass outputs only metadata, which is
used to select the entries that the second pass extracts.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, lit

from scorebook.operators.groups import aggregate, first_per_group
from scorebook.sources.entries import (
    ARCHIVE_COLUMNS,
    BUFFER_BYTES,
    MEMBER_COLUMNS,
    damage_as_bad_zip,
    in_batches,
    list_entries,
    read_entries,
)
from scorebook.sources.landings import decode_files, is_document
from scorebook.tables import ARCHIVE_MEMBERS, Table
from scorebook.warehouse.scratch import new_scratch_path, materialize_to_parquet

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEMBER_NAMES = Table(
    "member_names", {name: ARCHIVE_MEMBERS.columns[name] for name in MEMBER_COLUMNS}
)


def list_zip_files(
    spark: SparkSession, location: str, pattern: str = "*.zip"
) -> DataFrame:
    """List the non-empty archives at a path, folder or glob, one row per archive with its `path`."""
    return spark.read.load(
        str(location), format="binaryFile", pathGlobFilter=pattern
    ).selectExpr(
        "xxhash64(path) AS archive_id",
        "substring_index(path, '/', -1) AS archive_name",
        "modificationTime AS fetched_at",
        "path",
    )


def list_members(archives: DataFrame, scratch_path: str | None = None) -> DataFrame:
    """List archive members without content. An unreadable archive yields one row with entry number 0 and no name.

    The listing is materialized to the new folder `scratch_path`, by default in the cluster's shared scratch space.
    """
    scratch_path = scratch_path or new_scratch_path(archives.sparkSession, "members")
    if "path" in archives.columns:
        return list_entries(archives, scratch_path)
    listing = _map_archives(
        archives.select(*ARCHIVE_COLUMNS, "content"),
        archives,
        _list_verified_members,
        _MEMBER_NAMES,
    )
    return materialize_to_parquet(listing, scratch_path)


def get_latest_members(members: DataFrame) -> DataFrame:
    """Return the latest version of each document in the `list_members` output, adding its `file_name`."""
    documents = members.where(is_document("member_name")).withColumn(
        "file_name", col("member_name")
    )
    latest_first = [desc("fetched_at"), desc("archive_id"), desc("entry_number")]
    return first_per_group(documents, ["file_name"], latest_first)


def extract_members(archives: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Return the given `list_members` rows with their extracted content. Defaults to all members."""
    members = list_members(archives) if members is None else members
    unreadable = members.where("entry_number = 0").withColumn("content", lit(None))
    return _read_member_contents(archives, members.where("entry_number > 0")).union(
        ARCHIVE_MEMBERS.conform(unreadable)
    )


def read_members(archives: DataFrame, members: DataFrame) -> DataFrame:
    """Read the given members of valid archives as files to load, using the archive id as `file_id`."""
    column_mapping = {
        "archive_id": "file_id",
        "member_name": "file_name",
        "fetched_at": "landed_at",
    }
    return decode_files(
        _read_member_contents(archives, members).withColumnsRenamed(column_mapping)
    )


def _read_member_contents(archives: DataFrame, members: DataFrame) -> DataFrame:
    if "path" in archives.columns:
        return read_entries(members)
    selected_entries = aggregate(
        members, ["archive_id"], wanted=collect_set("entry_number")
    )
    selected_archives = archives.select(*ARCHIVE_COLUMNS, "content").join(
        selected_entries, "archive_id"
    )
    return _map_archives(
        selected_archives, archives, _read_selected_members, ARCHIVE_MEMBERS
    )


def _map_archives(
    df: DataFrame,
    source: DataFrame,
    func: Callable[[dict], Iterable],
    output_table: Table,
) -> DataFrame:
    """Flat-map archive rows to members with `func`.

    Repartitions when `source` has fewer partitions than cores, since a few splits can be expensive to process.
    """
    schema = output_table.arrow_schema
    parallelism = df.sparkSession.sparkContext.defaultParallelism

    def iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for index in range(len(batch)):
                (row,) = batch.slice(index, 1).to_pylist()
                yield from (
                    {name: row[name] for name in ARCHIVE_COLUMNS} | member
                    for member in func(row)
                )

    partitioned = (
        df.repartition(parallelism)
        if source.rdd.getNumPartitions() < parallelism
        else df
    )
    return partitioned.mapInArrow(
        lambda batches: in_batches(iter_members(batches), schema), output_table.ddl
    )


def _list_verified_members(row: dict) -> list[dict]:
    try:
        with damage_as_bad_zip():
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            for entry in archive.infolist():
                with archive.open(entry) as member:
                    while member.read(BUFFER_BYTES):
                        pass
    except zipfile.BadZipFile:
        return [{"entry_number": 0}]
    numbered_names = enumerate(archive.namelist(), start=1)
    return [
        {"entry_number": number, "member_name": name}
        for number, name in numbered_names
        if not name.endswith("/")
    ]


def _read_selected_members(row: dict) -> Iterator[dict]:
    archive = zipfile.ZipFile(io.BytesIO(row["content"]))
    for entry_number in sorted(row["wanted"]):
        entry = archive.infolist()[entry_number - 1]
        yield {
            "entry_number": entry_number,
            "member_name": entry.filename,
            "content": archive.read(entry),
        }
