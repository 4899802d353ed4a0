"""Read ZIP files of any size using an index of their entries.

Each file's central directory is streamed once into rows that record the entry offsets. Spark
partitions those rows into ranges of similar byte size, and each task seeks directly to its entries.
No task loads a whole central directory, so task memory is independent of the number of entries.
"""

from __future__ import annotations

import io
import itertools
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from scorebook.sources.folder import open_file_system
from scorebook.tables import ARCHIVE_MEMBERS, Table
from scorebook.warehouse.scratch import materialize_to_parquet

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum row count and approximate content size of each output batch.
BATCH_ROWS = 10_000
BATCH_BYTES = 16 << 20
# Target uncompressed bytes per task, and the fixed overhead added to each entry's size.
BYTES_PER_TASK = 128 << 20
ENTRY_BYTES = 4 << 10
BUFFER_BYTES = 1 << 20
# A corrupt directory can report any size, so partitioning caps it at this multiple of the compressed size.
MAX_COMPRESSION_RATIO = 1024

ARCHIVE_COLUMNS = ["archive_id", "archive_name", "fetched_at"]
MEMBER_COLUMNS = [*ARCHIVE_COLUMNS, "entry_number", "member_name"]

# `work` is an entry's estimated cost in bytes; `work_before` is the cumulative cost of the archive's earlier entries.
ENTRIES = Table(
    "entries",
    {
        **{name: ARCHIVE_MEMBERS.columns[name] for name in MEMBER_COLUMNS},
        "path": "string",
        **dict.fromkeys(
            ("offset", "packed_size", "size", "method", "crc", "name_crc"), "bigint"
        ),
        **dict.fromkeys(("work", "work_before"), "bigint"),
    },
)

# Struct formats and signatures of the ZIP records. Unused fields are skipped.
_END, _END_MARK = "<12xLL2x", b"PK\x05\x06"
_LONG_END = "<4s36xQQ4s16x"
_LONG_END_MARKS = (b"PK\x06\x06", b"PK\x06\x07")
_CENTRAL = "<4s4xHH4xLLLHHH8xL"
_CENTRAL_MARK = b"PK\x01\x02"
_LOCAL, _LOCAL_MARK = "<4s22xHH", b"PK\x03\x04"
_LONG_NUMBERS_FIELD = 0x0001
_UNICODE_NAME_FIELD = 0x7075
_ENCRYPTED_OR_PATCHED_FLAGS = 0x0061
_UTF8_FLAG = 0x0800
# Corruption can raise any of these, depending on the codec and where it occurs.
_CORRUPT_ARCHIVE_ERRORS = (
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def list_entries(archives: DataFrame, scratch_path: str) -> DataFrame:
    """List the files in the archives at `path` as `ENTRIES` rows, materialized to the new folder `scratch_path`.

    An unreadable archive yields a single row with entry number 0.
    """
    schema = ENTRIES.arrow_schema
    listing = archives.mapInArrow(
        lambda batches: in_batches(_list(batches), schema), ENTRIES.ddl
    )
    entries = materialize_to_parquet(listing, f"{scratch_path}/entries")
    partitioned = _partition_entries(entries.where("entry_number > 0"))
    corrupt_entries = partitioned.mapInArrow(
        lambda batches: in_batches(_damaged(batches), schema), ENTRIES.ddl
    )
    unreadable = (
        corrupt_entries.union(entries.where("entry_number = 0"))
        .select(ARCHIVE_COLUMNS)
        .distinct()
    )
    unreadable = materialize_to_parquet(
        unreadable.withColumn("entry_number", lit(0)), f"{scratch_path}/unreadable"
    )
    valid_files = entries.where("NOT endswith(member_name, '/')").join(
        unreadable, "archive_id", "left_anti"
    )
    return valid_files.unionByName(unreadable, allowMissingColumns=True)


def read_entries(entries: DataFrame) -> DataFrame:
    """Extract only the given `list_entries` rows and return them as archive members with content."""
    schema = ARCHIVE_MEMBERS.arrow_schema

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            {**entry, "content": _open_entry(stream, entry).read()}
            for stream, entry in _with_streams(batches)
        )
        return in_batches(members, schema)

    return _partition_entries(entries).mapInArrow(extract_batches, ARCHIVE_MEMBERS.ddl)


@contextmanager
def damage_as_bad_zip() -> Iterator[None]:
    """Re-raise corruption errors as BadZipFile. I/O errors propagate unchanged so that Spark retries the task."""
    try:
        yield
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise zipfile.BadZipFile from error
    except OSError as error:
        # Unlike the other codecs, bzip2 has no dedicated exception type.
        if "Invalid data stream" not in str(error):
            raise
        raise zipfile.BadZipFile from error


def in_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield record batches of bounded size, regardless of an archive's uncompressed size."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row.get("content", b""))
        if buffered_bytes >= BATCH_BYTES or len(buffered_rows) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def _partition_entries(entries: DataFrame) -> DataFrame:
    """Assign equal-cost entry ranges to partitions round-robin, and sort each partition by path and offset."""
    total_cost = entries.selectExpr("zeroifnull(sum(work))").first()[0]
    num_tasks = max(
        total_cost // BYTES_PER_TASK,
        entries.sparkSession.sparkContext.defaultParallelism,
    )
    partition_id = expr(
        f"int(pmod(hash(archive_id) + work_before div {total_cost // num_tasks + 1}, {num_tasks}))"
    )
    return (
        entries.select(*ENTRIES.columns)
        .repartitionById(num_tasks, partition_id)
        .sortWithinPartitions("path", "offset")
    )


def _with_streams(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[BinaryIO, dict]]:
    """Yield (stream, row) pairs, reusing one open stream for consecutive rows with the same `path`."""
    rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    for uri, file_rows in itertools.groupby(rows, itemgetter("path")):
        file_system, path = open_file_system(uri)
        with io.BufferedReader(
            file_system.open_input_file(path), BUFFER_BYTES
        ) as stream:
            yield from zip(itertools.repeat(stream), file_rows)


def _list(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for stream, archive in _with_streams(batches):
        try:
            with damage_as_bad_zip():
                cumulative_cost = 0
                for number, entry in enumerate(
                    _read_central_directory(stream), start=1
                ):
                    cost = (
                        min(entry["size"], MAX_COMPRESSION_RATIO * entry["packed_size"])
                        + ENTRY_BYTES
                    )
                    yield {
                        **archive,
                        **entry,
                        "entry_number": number,
                        "work": cost,
                        "work_before": cumulative_cost,
                    }
                    cumulative_cost += cost
        except zipfile.BadZipFile:
            yield {**archive, "entry_number": 0}


def _damaged(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the entries that fail decompression or CRC validation."""
    for stream, entry in _with_streams(batches):
        try:
            with damage_as_bad_zip():
                entry_stream = _open_entry(stream, entry)
                while entry_stream.read(BUFFER_BYTES):
                    pass
        except zipfile.BadZipFile:
            yield entry


def _read_record(stream: BinaryIO, struct_format: str) -> tuple:
    return struct.unpack(struct_format, stream.read(struct.calcsize(struct_format)))


def _locate_central_directory(stream: BinaryIO) -> tuple[int, int, int]:
    """Return the central directory's start and end offsets, and the number of bytes prepended to the archive."""
    max_tail_size = struct.calcsize(_END) + 0xFFFF
    tail_start = stream.seek(max(stream.seek(0, io.SEEK_END) - max_tail_size, 0))
    tail = stream.read(max_tail_size)
    eocd_index = tail.rindex(_END_MARK, 0, len(_END_MARK) - struct.calcsize(_END))
    (size, offset), end = (
        struct.unpack_from(_END, tail, eocd_index),
        tail_start + eocd_index,
    )
    if (zip64_eocd_offset := end - struct.calcsize(_LONG_END)) >= 0:
        stream.seek(zip64_eocd_offset)
        record_signature, *size_and_offset, locator_signature = _read_record(
            stream, _LONG_END
        )
        if (record_signature, locator_signature) == _LONG_END_MARKS:
            (size, offset), end = size_and_offset, zip64_eocd_offset
    if size > end:
        raise zipfile.BadZipFile("the directory is larger than the file")
    return end - size, end, end - size - offset


def _read_central_directory(stream: BinaryIO) -> Iterator[dict]:
    start, end, prefix_size = _locate_central_directory(stream)
    position = stream.seek(start)
    while position < end:
        signature, flags, method, crc, compressed_size, size, *lengths, offset = (
            _read_record(stream, _CENTRAL)
        )
        if signature != _CENTRAL_MARK or flags & _ENCRYPTED_OR_PATCHED_FLAGS:
            raise zipfile.BadZipFile("not a plain entry")
        raw_name, extra_fields, _ = map(stream.read, lengths)
        position += struct.calcsize(_CENTRAL) + sum(lengths)
        name = raw_name.decode("utf-8" if flags & _UTF8_FLAG else "cp437")
        name_crc = zlib.crc32(raw_name)
        extent = {"size": size, "packed_size": compressed_size, "offset": offset}
        while len(extra_fields) >= 4:
            field_id, length = struct.unpack_from("<HH", extra_fields)
            field = extra_fields[4 : 4 + length]
            extra_fields = extra_fields[4 + length :]
            if field_id == _LONG_NUMBERS_FIELD:
                zip64_keys = [
                    key for key, value in extent.items() if value == 0xFFFFFFFF
                ]
                extent.update(
                    zip(zip64_keys, struct.unpack_from(f"<{len(zip64_keys)}q", field))
                )
            elif field_id == _UNICODE_NAME_FIELD and struct.unpack_from(
                "<BL", field
            ) == (1, name_crc):
                name = field[5:].decode() or name
        extent["offset"] += prefix_size
        if min(extent.values()) < 0 or extent["offset"] + extent["packed_size"] > start:
            raise zipfile.BadZipFile("an entry lies outside the file")
        yield {
            **extent,
            "member_name": name.partition("\0")[0],
            "method": method,
            "crc": crc,
            "name_crc": name_crc,
        }


def _open_entry(stream: BinaryIO, entry: dict) -> BinaryIO:
    """Open the entry's content as a stream that validates the CRC at EOF."""
    stream.seek(entry["offset"])
    signature, *lengths = _read_record(stream, _LOCAL)
    name, _ = map(stream.read, lengths)
    if signature != _LOCAL_MARK or zlib.crc32(name) != entry["name_crc"]:
        raise zipfile.BadZipFile("an entry is not where the directory says")
    info = zipfile.ZipInfo()
    info.compress_type, info.compress_size = entry["method"], entry["packed_size"]
    info.file_size, info.CRC = entry["size"], entry["crc"]
    return zipfile.ZipExtFile(stream, "r", info)
