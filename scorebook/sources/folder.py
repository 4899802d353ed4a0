"""List and read a folder's top-level .json files using a paginated listing.

Spark's built-in folder scan holds the status of every file in memory at once. This module instead
streams the listing into a table. Jobs select files from that table with joins, and each page of selected
names is read in one scan. No process holds more than one page, regardless of folder size.
"""

from __future__ import annotations

import itertools
import os
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from scorebook.sources.landings import decode_files
from scorebook.tables import Table
from scorebook.warehouse.folder import Folder, escape_glob
from scorebook.warehouse.scratch import new_scratch_path, temporary_location

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_PER_PAGE = 100_000
BYTES_PER_TASK = 64 << 20
# Per-task validation setup takes about as long as validating this many bytes.
MIN_BYTES_PER_TASK = 1 << 20

# A file version is identified by its name, modification time and size.
LISTING = Table(
    "listing",
    {"file_name": "string", "landed_at": "timestamp", "size": "bigint"},
    key=("file_name",),
)

# Spark treats names starting with "." or "_" as hidden, and Hadoop cannot open names containing ":".
_UNSCANNABLE_NAME_PATTERN = "^[._]|:"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listed(spark: SparkSession, location: str) -> Iterator[DataFrame]:
    """Yield a temporary `LISTING` table of the folder's documents. Raises if the folder cannot be listed."""
    entries = _iter_folder_entries(Folder(spark, location))
    with temporary_location(spark, "listing") as path:
        temp_folder = Folder(spark, path)
        for page_number in itertools.count():
            page = [
                dict(zip(LISTING.columns, entry))
                for entry in itertools.islice(entries, FILES_PER_PAGE)
            ]
            temp_folder.create_parquet(
                f"page-{page_number}.parquet",
                pa.Table.from_pylist(page, LISTING.arrow_schema),
            )
            if len(page) < FILES_PER_PAGE:
                break
        yield spark.read.schema(LISTING.ddl).parquet(escape_glob(path))


def paginate_listing(listing: DataFrame, max_files: int) -> Iterator[pa.Table]:
    """Yield the listing one page at a time. `max_files` is a known upper bound on its row count."""
    listing, spark = LISTING.conform(listing), listing.sparkSession
    if max_files <= FILES_PER_PAGE:
        yield listing.toArrow()
        return
    with temporary_location(spark, "pages") as path:
        listing.hint("rebalance").write.option(
            "maxRecordsPerFile", FILES_PER_PAGE
        ).parquet(path)
        for name in Folder(spark, path).names("*.parquet"):
            yield spark.read.schema(LISTING.ddl).parquet(
                f"{escape_glob(path)}/{name}"
            ).toArrow()


def read_page(spark: SparkSession, page: pa.Table, location: str) -> DataFrame:
    """Read each document on a listing page as one row, skipping files deleted since they were listed.

    Files are read in the JVM, with a Python fallback for those Spark cannot open, such as _1.json or a:b.json.
    """
    folder = Folder(spark, location)
    non_empty = page.filter(pc.field("size") > 0)
    names = [
        name
        for name in non_empty["file_name"].to_pylist()
        if not re.search(_UNSCANNABLE_NAME_PATTERN, name)
    ]
    try:
        contents = _scan_files(spark, folder, names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        names = list(filter(folder.exists, names))
        contents = _scan_files(spark, folder, names)
    if len(names) < len(non_empty):
        unscanned = spark.createDataFrame(
            non_empty.filter(~pc.field("file_name").isin(pa.array(names, pa.string())))
        )
        contents = contents.unionByName(_read_in_python(unscanned, folder.uri))
    if len(non_empty) < len(page):
        empty = spark.createDataFrame(page.filter(pc.field("size") == 0))
        contents = contents.unionByName(
            empty.selectExpr("file_name", "landed_at", "X'' AS content").coalesce(1)
        )
    # Spark's default file open cost is 4 MB, which would give each task only a few documents.
    total_bytes = pc.sum(page["size"], min_count=0).as_py()
    parallelism = spark.sparkContext.defaultParallelism
    num_tasks = max(
        total_bytes // BYTES_PER_TASK,
        min(total_bytes // MIN_BYTES_PER_TASK, 2 * parallelism),
        1,
    )
    return decode_files(contents.coalesce(num_tasks).withColumn("file_id", lit(None)))


def read_folder(
    spark: SparkSession,
    location: str,
    work: Callable[[DataFrame], DataFrame],
    only: str | None = None,
) -> DataFrame:
    """Apply `work` to each page of documents and return the combined results. `only` filters to one file name."""
    path = new_scratch_path(spark, "documents")
    with listed(spark, location) as listing:
        selected_files = (
            listing if only is None else listing.where(col("file_name") == only)
        )
        for page in paginate_listing(selected_files, selected_files.count()):
            results = work(read_page(spark, page, location))
            results.write.parquet(path, "append")
    return spark.read.schema(results.schema).parquet(escape_glob(path))


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, for use in Python tasks."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _iter_folder_entries(folder: Folder) -> Iterator[tuple[str, int, int]]:
    """Yield each document's name, modification time in microseconds and size, using the file system's iterator."""
    if not folder.uri.startswith("file:"):
        yield from (entry for entry in folder.files() if entry[0].endswith(".json"))
        return
    # Hadoop cannot list a locally mounted folder lazily and would fetch all entries at once.
    with os.scandir(folder.uri.removeprefix("file:")) as dir_entries:
        for entry in dir_entries:
            if entry.name.endswith(".json") and entry.is_file():
                try:
                    status = entry.stat()
                except FileNotFoundError:
                    continue
                yield entry.name, status.st_mtime_ns // 1000, status.st_size


def _scan_files(spark: SparkSession, folder: Folder, names: Sequence[str]) -> DataFrame:
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        # Cap listing parallelism, or the scan launches one task per file just to look up its size.
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    files = spark.read.load(
        [*map(folder.pattern, names)], "binaryFile", ignoreMissingFiles=True
    )
    return files.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS landed_at",
        "content",
    )


def _read_in_python(listing: DataFrame, uri: str) -> DataFrame:
    @arrow_udf("binary")
    def read_contents(names: pa.Array) -> pa.Array:
        file_system, root = open_file_system(uri)

        def read_file(name: str) -> bytes | None:
            try:
                with file_system.open_input_file(f"{root}/{name}") as stream:
                    return stream.read()
            except FileNotFoundError:
                return None

        return pa.array(map(read_file, names.to_pylist()), pa.binary())

    content = read_contents.asNondeterministic()("file_name").alias("content")
    return listing.select("file_name", "landed_at", content).where(
        "content IS NOT NULL"
    )
