"""Detect and collapse periodic runs: spans of text in which a word sequence repeats consecutively."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    expr,
    format_string,
    get,
    sha2,
    transform,
    when,
)

from scorebook.llm.blocks import (
    RaggedArray,
    EncodedTexts,
    map_blocks,
    number_pairs,
    concat_ranges,
)
from scorebook.llm.corpus import select_texts
from scorebook.llm.lyndon import find_runs

_RUN_FIELDS = ("start", "length", "period")
_RUN_TYPE = "struct<start: bigint, length: bigint, period: bigint>"


@dataclass(frozen=True)
class PeriodicityConfig:
    """Run detection thresholds: at least `min_words` words and `min_repeats` full periods (`min_repeats` >= 2)."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run has its period at least twice")

    def collapse(self, block: pa.RecordBatch) -> dict:
        words = EncodedTexts.of(block["text"])
        codes = words.codes
        segment_starts, segments = self._repetitive_stretches(codes)
        candidate_runs = find_runs(segments, self.min_repeats)
        segment_index, start, length, period = candidate_runs[
            candidate_runs[:, 2] >= self.min_words
        ].T
        start = start + segment_starts[segment_index]
        doc_index = codes.owners[start]
        runs = pa.StructArray.from_arrays(
            [start - codes.offsets[doc_index], length, period], _RUN_FIELDS
        )

        size = len(codes.values) + 1
        repeat_coverage = np.cumsum(
            np.bincount(start + period, minlength=size)
            - np.bincount(start + length, minlength=size)
        )
        collapsed_codes = codes.where(repeat_coverage[:-1] == 0)
        return {
            "doc_id": block["doc_id"],
            "n_words": codes.lengths,
            "runs": RaggedArray(
                start, np.bincount(doc_index, minlength=len(block))
            ).to_arrow(runs),
            "text": pc.binary_join(
                collapsed_codes.to_arrow(words.vocabulary.take(collapsed_codes.values)),
                " ",
            ),
        }

    def _repetitive_stretches(
        self, codes: RaggedArray
    ) -> tuple[np.ndarray, RaggedArray]:
        """Return the block offsets and word codes of the segments that could contain a run.

        Every bigram in a run of k periods occurs at least k - 1 times in its text. No run can cross a
        rarer bigram, so splitting on those excludes ordinary prose from the run search.
        """
        bigram_ids = number_pairs(
            codes.owners[1:], number_pairs(codes.values[:-1], codes.values[1:])
        )
        is_boundary = np.ones(len(codes.values) + 1, bool)
        is_boundary[1:-1] = np.bincount(bigram_ids)[bigram_ids] < self.min_repeats - 1
        is_boundary[codes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        long_enough = np.diff(boundaries) >= max(self.min_words, self.min_repeats)
        starts = boundaries[:-1][long_enough]
        lengths = np.diff(boundaries)[long_enough]
        return starts, RaggedArray(
            codes.values[concat_ranges(starts, lengths)], lengths
        )


def collapse_runs(
    docs: DataFrame, periodicity: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Return (doc_id, n_words, runs, text) for every row, with each run collapsed to its first period.

    A run is (start, length, period), measured in words with a zero-based start. Words one period apart
    are identical, the period is minimal, and the run cannot be extended in either direction. Runs may
    overlap and are ordered by start, then period. `text` drops every word that falls after the first
    period of a run and joins the rest with single spaces.

    A null or wordless text has no runs and becomes empty. Rows are processed independently without a
    shuffle, so duplicate rows and null ids need no special handling. Long texts are searched in full, in
    near-linear time. Other columns are ignored, and empty input gives empty output.
    """
    schema = f"doc_id bigint, n_words bigint, runs array<{_RUN_TYPE}>, text string"
    return map_blocks(select_texts(docs), periodicity.collapse, schema)


def most_repeated_run(runs_column: str = "runs") -> Column:
    """Return the run with the highest exact length/period ratio, or null if there is none. Ties go to the first run."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs_column, get(runs_column, 0), max_by_repeats)


def build_run_report(
    docs: DataFrame, periodicity: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Return each row's run count, most repeated run, and SHA-256 digests of its runs and collapsed text."""
    lines = transform(
        "runs",
        lambda run: format_string("%s,%s,%s\n", *(run[name] for name in _RUN_FIELDS)),
    )
    collapsed = collapse_runs(docs, periodicity).withColumn(
        "strongest", most_repeated_run()
    )
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length div strongest.period AS exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("text", 256).alias("collapsed_sha256"),
    )
