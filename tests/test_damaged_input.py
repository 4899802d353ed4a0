"""Byte-level corruption tests: invalid input must never fail a job or be accepted as valid."""

from __future__ import annotations

import zipfile
from collections import defaultdict

from scorebook.documents.parsing import parse_documents
from scorebook.sources.archives import extract_members
from scorebook.tables import ARCHIVES
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.documents import (
    MATCH_TEXT,
    START_TIME,
    create_landings_df,
    create_df,
    make_zip,
)
from tests.support.plain_loader import Document

CONTENT = b'{"note": "the same few words, the same few words"}'


def test_corrupt_archive_is_unreadable_or_yields_original_content(spark):
    corrupt_archives = []
    for method in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2):
        archive = make_zip(("é.json", CONTENT), ("b.json", CONTENT), method=method)
        for offset, byte in enumerate(archive):
            corrupt_archives += [archive[:offset], archive[offset:]]
            corrupt_archives += [
                archive[:offset] + bytes([byte ^ mask]) + archive[offset + 1 :]
                for mask in (0x01, 0x06, 0xFF)
            ]
    rows = [
        {
            "archive_id": index,
            "archive_name": "a.zip",
            "fetched_at": START_TIME,
            "content": content,
        }
        for index, content in enumerate(corrupt_archives)
    ]
    contents_by_archive = defaultdict(set)
    for archive_id, content in collect_tuples(
        extract_members(create_df(spark, ARCHIVES, rows)).select(
            "archive_id", "content"
        )
    ):
        contents_by_archive[archive_id].add(content)
    assert {frozenset(contents) for contents in contents_by_archive.values()} == {
        frozenset([None]),
        frozenset([CONTENT]),
    }


def test_document_with_missing_characters_gets_expected_reject_reason(spark):
    bodies = [
        body
        for offset in range(len(MATCH_TEXT))
        for body in (
            MATCH_TEXT[:offset],
            MATCH_TEXT[:offset] + MATCH_TEXT[offset + 1 :],
        )
    ]
    bodies += [MATCH_TEXT.replace("50", "[" * 900 + "]" * 900), "[" * 900]
    documents_df = parse_documents(
        create_landings_df(
            spark, {f"{index}.json": body for index, body in enumerate(bodies)}
        )
    )
    expected = [
        (index, document.reason, document.dropped)
        for index, document in enumerate(map(Document, bodies))
    ]
    assert_rows_equal(
        documents_df.select("file_id", "reason", "dropped_innings"), expected
    )


def test_excessively_nested_document_is_malformed(spark):
    deeply_nested_body = MATCH_TEXT.replace("50", "[" * 100_000 + "]" * 100_000)
    assert (
        parse_documents(create_landings_df(spark, {"deep.json": deeply_nested_body}))
        .first()
        .reason
        == "malformed_document"
    )
