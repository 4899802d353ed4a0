"""Filter and deduplicate wide rows, such as whole documents, without shuffling them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, expr

from scorebook.operators.groups import aggregate, first_per_group
from scorebook.warehouse.scratch import staged

# At one bit per row this covers four billion documents, or about 200 TB, for any typical file count.
MAX_BROADCAST_BYTES = 512 << 20
# When there are few splits, repartition across the idle cores above this many rows per split.
REPARTITION_ROW_THRESHOLD = 500
# Columns that uniquely identify a row in a scan. `LOCATION` adds the input split that reads it.
ROW_POSITION_COLUMNS = ("_file", "_bitmap", "_bit")
LOCATION = (*ROW_POSITION_COLUMNS, "_split")


@contextmanager
def as_scan(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield `rows` if it is already a Parquet scan, otherwise a temporary copy staged as Parquet.

    The scan is read more than once, so any filter applied to it must be deterministic.
    """
    try:
        rows.select(rows.metadataColumn("_metadata")["row_index"])
        scan_context = nullcontext(rows)
    except AnalysisException:
        scan_context = staged(rows, "scan")
    with scan_context as scan:
        yield scan


def with_row_location(scan: DataFrame) -> DataFrame:
    """Add the `LOCATION` columns to a Parquet scan."""
    return scan.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _split",
        "bitmap_bucket_number(_metadata.row_index + 1) AS _bitmap",
        "bitmap_bit_position(_metadata.row_index + 1) AS _bit",
    )


def filter_by_location(scan: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the rows of a scan whose `LOCATION` appears in `locations`.

    The locations are joined as bitmaps with one bit per row, broadcast if small enough. The result is
    repartitioned only if it is large and concentrated in so few splits that most cores would be idle.
    """
    num_cores, (bitmap_bytes, num_splits, row_count) = (
        scan.sparkSession.sparkContext.defaultParallelism,
        _compute_bitmap_stats(locations),
    )
    selected = (
        _marked(with_row_location(scan), locations, bitmap_bytes)
        .where("_is_chosen")
        .select(*scan.columns)
    )
    return (
        selected.repartition(num_cores)
        if 2 * num_splits <= num_cores
        and row_count > REPARTITION_ROW_THRESHOLD * num_splits
        else selected
    )


def first_per_group_in_place(
    scan: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    spread: bool = True,
) -> DataFrame:
    """Deduplicate a Parquet scan like `first_per_group`, without sorting or shuffling its wide columns.

    Rows are selected using only the key and sort columns, then joined back as bitmaps with one bit
    per row, broadcast if small enough. With `spread`, a scan that would leave most cores idle is
    considered small enough to shuffle in full instead.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if spread and scan.rdd.getNumPartitions() < num_cores:
        return first_per_group(scan, keys, order_by)
    rows = with_row_location(scan)
    bitmap_bytes, num_splits, _ = _compute_bitmap_stats(rows)
    # A file with few row groups produces empty splits, so also check the number of non-empty splits.
    if spread and 2 * num_splits <= num_cores:
        return first_per_group(scan, keys, order_by)
    return (
        _marked(rows, _select_first_rows(rows, keys, order_by), bitmap_bytes)
        .where("_is_chosen")
        .select(*scan.columns)
    )


def duplicate_rows_in_place(
    scan: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the duplicate rows that `first_per_group_in_place` drops."""
    rows = with_row_location(scan)
    return (
        _marked(
            rows,
            _select_first_rows(rows, keys, order_by),
            _compute_bitmap_stats(rows)[0],
        )
        .where("NOT _is_chosen")
        .select(*scan.columns)
    )


def _select_first_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per group, breaking ties by row position so that task retries are deterministic."""
    return first_per_group(rows, keys, [*order_by, *ROW_POSITION_COLUMNS])


def _compute_bitmap_stats(locations: DataFrame) -> tuple[int, int, int]:
    """Return (upper bound on the bytes of all bitmaps and their keys, non-empty split count, row count)."""
    bitmap_bytes = expr("max(_bit) div 8 + octet_length(_file) + 64")
    bitmap_stats = aggregate(
        locations, ["_file", "_split", "_bitmap"], size=bitmap_bytes, count=count("*")
    )
    totals = bitmap_stats.selectExpr(
        "zeroifnull(sum(size))",
        "count(DISTINCT _file, _split)",
        "zeroifnull(sum(count))",
    )
    return tuple(totals.first())


def _marked(rows: DataFrame, locations: DataFrame, size: int) -> DataFrame:
    trimmed_bitmap = expr(
        "substring(bitmap_construct_agg(_bit), 1, max(_bit) div 8 + 1)"
    )
    bitmaps = aggregate(locations, ["_file", "_bitmap"], _bits=trimmed_bitmap).toDF(
        "_in_file", "_number", "_bits"
    )
    bitmaps = broadcast(bitmaps) if size <= MAX_BROADCAST_BYTES else bitmaps
    # Join on an expression rather than column names to preserve the metadata column, so the result can be filtered again.
    joined = rows.join(bitmaps, expr("_file = _in_file AND _bitmap = _number"), "left")
    bit = expr(
        "getbit(int(conv(hex(substring(_bits, _bit div 8 + 1, 1)), 16, 10)), _bit % 8)"
    )
    return joined.withColumn("_is_chosen", bit.eqNullSafe(1))
