"""Compare reading ZIP files via their central directory with Python's ZIP reader. All corruption is synthetic."""

from __future__ import annotations

import struct
import subprocess
import sys
import zipfile
import zlib
from collections import defaultdict
from pathlib import Path

from pyspark.sql.functions import length, spark_partition_id

from scorebook.sources import entries
from scorebook.sources.archives import list_members, extract_members, list_zip_files
from tests.support import plain_loader
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.documents import make_zip
from tests.support.warehouses import write_files

CONTENT = b'{"note": "the same few words, the same few words"}'

# Lists and verifies an archive like a Spark task, then prints the total and corrupt entry counts and peak memory in KB.
TASK_SCRIPT = """
import re, sys
import pyarrow as pa
from scorebook.sources import entries
sizes, rows = [], entries._list([pa.record_batch({"path": ["file:" + sys.argv[1]]})])
batches = (sizes.append(len(batch)) or batch for batch in entries.in_batches(rows, pa.schema(
    {"path": "string", **dict.fromkeys(["offset", "packed_size", "size", "method", "crc", "name_crc"], "int64")})))
damaged = list(entries._damaged(batches))
print(sum(sizes), len(damaged), re.search(r"VmHWM:\\s*(\\d+)", open("/proc/self/status").read())[1])
"""


def write_empty_entries(path: Path, count: int) -> None:
    """Write a ZIP64 file with `count` empty entries without holding its central directory in memory."""
    with path.open("wb") as file:
        for i in range(count):
            file.write(struct.pack("<4s22xH2x", b"PK\x03\x04", 12) + b"%07d.json" % i)
        for i in range(count):
            file.write(
                struct.pack("<4s24xH12xL", b"PK\x01\x02", 12, 42 * i) + b"%07d.json" % i
            )
        file.write(
            struct.pack(
                "<4sQ12x4Q", b"PK\x06\x06", 44, count, count, 58 * count, 42 * count
            )
        )
        file.write(struct.pack("<4s4xQL", b"PK\x06\x07", 100 * count, 1))
        file.write(struct.pack("<4s4x2h2l2x", b"PK\x05\x06", -1, -1, -1, -1))


def test_peak_memory_stays_bounded_as_entry_count_grows(tmp_path):
    peaks_kb = []
    for count in (50_000, 1_000_000):
        write_empty_entries(tmp_path / "many.zip", count)
        command = [sys.executable, "-c", TASK_SCRIPT, tmp_path / "many.zip"]
        *counts, peak_kb = map(
            int,
            subprocess.check_output(
                command, cwd=Path(entries.__file__).parents[2]
            ).split(),
        )
        assert counts == [count, 0]
        peaks_kb.append(peak_kb)
    assert peaks_kb[1] < peaks_kb[0] + 10_000


def test_partitions_are_balanced_by_bytes_not_entry_count(spark, tmp_path):
    members = [(f"{i}.json", b"x" * (1_000_000 if i < 64 else 10)) for i in range(1000)]
    members_df = list_members(
        list_zip_files(spark, write_files(tmp_path, {"uneven.zip": make_zip(*members)}))
    )
    sizes_df = entries.read_entries(members_df).select(
        spark_partition_id().alias("task"), length("content").alias("n")
    )
    max_partition_bytes = max(
        size for _, size in collect_tuples(sizes_df.groupBy("task").sum("n"))
    )
    assert (
        max_partition_bytes
        <= 70_000_000 / spark.sparkContext.defaultParallelism + 1_000_000
    )


def test_extracts_valid_edge_case_archives(spark, tmp_path, monkeypatch):
    unicode_entry = zipfile.ZipInfo("a.json")
    unicode_entry.extra = struct.pack(
        "<HHBL7s", 0x7075, 12, 1, zlib.crc32(b"a.json"), "ä.json".encode()
    )
    archives = {
        "prefixed.zip": b"#!/bin/sh\n" + make_zip(("a.json", CONTENT)),
        "commented.zip": make_zip(("a.json", CONTENT))[:-2]
        + struct.pack("<H", 60_000)
        + b"c" * 60_000,
        "lzma.zip": make_zip(
            ("a.json", CONTENT),
            ("folder/", ""),
            ("b.json", ""),
            method=zipfile.ZIP_LZMA,
        ),
        "renamed.zip": make_zip((unicode_entry, CONTENT)),
    }
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    archives["long numbers.zip"] = make_zip(
        ("a.json", CONTENT), ("b.json", "{}"), ("c.json", CONTENT)
    )
    expected = [
        (name, *member)
        for name, content in archives.items()
        for member in plain_loader.entries(content)
    ]
    members_df = extract_members(
        list_zip_files(spark, write_files(tmp_path, archives))
    ).select("archive_name", "member_name", "content")
    assert_rows_equal(members_df, [row for row in expected if row[1] != "folder/"])


def test_corrupt_archive_returns_null_or_original_content(spark, tmp_path):
    corrupt_archives = []
    for method in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2):
        archive = make_zip(("é.json", CONTENT), ("b.json", CONTENT), method=method)
        for offset, byte in enumerate(archive):
            corrupt_archives += [archive[:offset], archive[offset:]]
            corrupt_archives += [
                archive[:offset] + bytes([byte ^ mask]) + archive[offset + 1 :]
                for mask in (0x01, 0xFF)
            ]
    folder = write_files(
        tmp_path, {f"{i}.zip": content for i, content in enumerate(corrupt_archives)}
    )
    contents_by_archive = defaultdict(set)
    for archive_id, content in collect_tuples(
        extract_members(list_zip_files(spark, folder)).select("archive_id", "content")
    ):
        contents_by_archive[archive_id].add(content)
    assert {frozenset(contents) for contents in contents_by_archive.values()} == {
        frozenset([None]),
        frozenset([CONTENT]),
    }
