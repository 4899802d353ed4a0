"""Exact deduplication of long passages using difference-cover anchors.

A difference cover modulo a period is a set of residues such that any two positions can be shifted
into it by the same offset, smaller than the period. Two copies of a word window therefore contain
the same shorter anchor at covered positions, so only anchors at those positions need to be hashed
and compared across the corpus: 6 of every 31 by default.
"""

from __future__ import annotations

import itertools
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_list, collect_set, inline

from scorebook.llm.blocks import (
    RaggedArray,
    EncodedTexts,
    hash_pairs,
    map_blocks,
    combine_windows,
)
from scorebook.llm.corpus import select_texts
from scorebook.llm.workspace import Stage, materialize_result, workspace
from scorebook.operators.groups import aggregate, skew_aware_join

# Largest period for which to search for a minimum cover; the search cost grows steeply beyond it.
MAX_SEARCH_PERIOD = 39


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a small set of residues whose pairwise differences cover every residue modulo `period`."""
    if period > MAX_SEARCH_PERIOD or period < 3:
        step = math.isqrt(period)
        return tuple(
            sorted(
                {
                    residue % period
                    for residue in (*range(step), *range(0, period + step, step))
                }
            )
        )
    candidates = (
        (0, 1, *rest)
        for size in itertools.count()
        for rest in itertools.combinations(range(2, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, period: int = 31
) -> DataFrame:
    """Remove word windows that also occur in a document with a smaller id.

    Anchors shared between documents are extended to their enclosing windows, which are compared by
    a 128-bit hash. Each window is assigned to the smallest id that contains it and removed from the
    other documents. Occurrences are never compared pairwise, so the cost per occurrence stays the
    same even for a passage found in a third of the corpus.

    Returns (doc_id, n_words, n_removed, text) for every row, where `text` is the remaining words joined
    by single spaces. Duplicates are detected on the original input, and windows repeated only within
    one document are kept. `period` affects performance only. Null or empty text has zero words. Rows
    with the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    if not 1 <= period <= window_words:
        raise ValueError("the period must be between 1 and the window's length")
    texts = select_texts(docs)
    with workspace(docs.sparkSession, "substrings") as stage:
        anchors = _find_shared_anchors(texts, window_words - period + 1, period, stage)
        candidates = texts.join(anchors.hint("shuffle_hash"), "doc_id")
        schema = "doc_id bigint, found array<struct<key bigint, check bigint>>"
        windows = map_blocks(
            candidates, partial(_extend_anchors, window_words, period), schema
        )
        windows = windows.select("doc_id", inline("found"))
        first_occurrences = aggregate(windows, ["key", "check"], doc_id=F.min("doc_id"))
        retained_keys = aggregate(
            first_occurrences.repartition("doc_id"),
            ["doc_id"],
            awarded=collect_list("key"),
        )
        dedup_metadata = materialize_result(
            anchors.join(retained_keys, "doc_id", "left"), "repeated-windows"
        )

    annotated = texts.join(dedup_metadata, "doc_id", "left")
    annotated = annotated.withColumns(
        {name: coalesce(name, array()) for name in ("anchors", "awarded")}
    )
    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"
    return map_blocks(annotated, partial(_cut, window_words, period), schema)


def _find_shared_anchors(
    texts: DataFrame, width: int, period: int, output_stage: Stage
) -> DataFrame:
    """Return (doc_id, anchors), the start positions of the `width`-word anchors shared with another id."""
    with workspace(texts.sparkSession, "anchors") as stage:
        extract = partial(_extract_anchors, width, period, difference_cover(period))
        anchors = stage(
            map_blocks(
                texts,
                extract,
                "doc_id bigint, found array<struct<start int, key bigint>>",
            )
        )
        anchors = anchors.where("doc_id IS NOT NULL").select("doc_id", inline("found"))
        shared_keys = aggregate(
            anchors, ["key"], first=F.min("doc_id"), last=F.max("doc_id")
        ).where("first < last")
        shared = skew_aware_join(
            anchors, shared_keys.hint("shuffle_hash"), ["key"], "left_semi"
        )
        return output_stage(
            aggregate(
                shared.repartition("doc_id"), ["doc_id"], anchors=collect_set("start")
            )
        )


def _extract_anchors(
    width: int, period: int, cover: tuple[int, ...], block: pa.RecordBatch
) -> dict:
    keys = combine_windows(EncodedTexts.of(block["text"]).hashes(), width, hash_pairs)
    starts = keys.positions.astype(np.int32)
    is_covered = np.isin(np.arange(period), cover)[starts % period]
    anchors = pa.StructArray.from_arrays(
        [starts[is_covered], keys.values[is_covered].view(np.int64)], ["start", "key"]
    )
    return {
        "doc_id": block["doc_id"],
        "found": keys.where(is_covered).to_arrow(anchors),
    }


def _contains_shared_anchor(
    keys: RaggedArray, period: int, block: pa.RecordBatch
) -> np.ndarray:
    """Return a mask of the windows that contain a shared anchor, i.e. start fewer than `period` words before one."""
    return _offset_range_mask(
        keys, RaggedArray.from_arrow(block["anchors"]), 1 - period, 1
    )


def _extend_anchors(width: int, period: int, block: pa.RecordBatch) -> dict:
    words = EncodedTexts.of(block["text"])
    keys, checksums = (
        combine_windows(words.hashes(seed), width, hash_pairs) for seed in (0, 1)
    )
    has_anchor = _contains_shared_anchor(keys, period, block)
    hash_parts = [
        hashes.values[has_anchor].view(np.int64) for hashes in (keys, checksums)
    ]
    windows = keys.where(has_anchor).to_arrow(
        pa.StructArray.from_arrays(hash_parts, ["key", "check"])
    )
    return {"doc_id": block["doc_id"], "found": windows}


def _cut(width: int, period: int, block: pa.RecordBatch) -> dict:
    words = EncodedTexts.of(block["text"])
    retained_keys = RaggedArray.from_arrow(block["awarded"])
    keys = combine_windows(words.hashes(), width, hash_pairs)
    is_dup = _contains_shared_anchor(keys, period, block)
    is_dup[is_dup] = pc.invert(
        pc.is_in(
            _salt_keys_by_row(keys.where(is_dup)), _salt_keys_by_row(retained_keys)
        )
    ).to_numpy(False)
    dup_starts = RaggedArray(keys.positions, keys.lengths).where(is_dup)
    remaining = words.codes.where(
        ~_offset_range_mask(words.codes, dup_starts, 0, width)
    )
    return {
        "doc_id": block["doc_id"],
        "n_words": words.codes.lengths,
        "n_removed": words.codes.lengths - remaining.lengths,
        "text": pc.binary_join(
            remaining.to_arrow(
                words.vocabulary.cast(pa.string()).take(remaining.values)
            ),
            " ",
        ),
    }


def _salt_keys_by_row(keys: RaggedArray) -> pa.Array:
    """Salt each key with its row index so that a single lookup can serve all rows in a block."""
    return pa.array(
        hash_pairs(keys.owners.view(np.uint64), keys.values.view(np.uint64))
    )


def _offset_range_mask(
    rows: RaggedArray, indices: RaggedArray, start: int, end: int
) -> np.ndarray:
    """Return a mask over the values of `rows` that covers [i + start, i + end) for each i in that row's `indices`."""
    base = rows.offsets[indices.owners]
    length = rows.lengths[indices.owners]
    size = len(rows.values) + 1
    n_starts, n_ends = (
        np.bincount(base + (indices.values + offset).clip(0, length), minlength=size)
        for offset in (start, end)
    )
    return np.cumsum(n_starts - n_ends)[:-1] > 0
