"""Quality filtering using document-level statistics, two fixed rules, and a decision list learned from labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

from scorebook.llm.blocks import (
    RaggedArray,
    EncodedTexts,
    map_blocks,
    number_pairs,
    concat_ranges,
    combine_windows,
)
from scorebook.llm.corpus import get_valid_labels, select_texts, sample_training_rows
from scorebook.llm.decision_list import DecisionList, learn_decision_list

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW_WORDS = 3

_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stutters",
    "n_upper_words",
    "n_plain_words",
    "n_numeric_words",
)
# Features for rule learning. Ratios are comparable across texts of any length.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "plain_word_share": ("n_plain_words", "n_words"),
    "numeric_word_share": ("n_numeric_words", "n_words"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id, the counts below, their `RATIOS`, and whether a fixed rule rejects it (`base_failed`).

    `word_chars`: code points in words. `n_symbols`: characters among #*$%&|<>. `n_lines`: non-blank
    lines. `n_dup_lines`: non-blank lines that duplicate an earlier one. `n_repeat_words`: words in a
    repeated trigram. `n_stutters`: words equal to the previous word. `n_upper_words`: uppercase words.
    `n_plain_words`: alphabetic words. `n_numeric_words`: words containing a digit.

    A null or empty text gets all zeros and fails as too short. Rows are processed independently, so
    duplicate rows and null ids need no special handling. Long texts are not truncated, other
    columns are ignored, and empty input gives empty output.
    """
    counts = map_blocks(
        select_texts(docs),
        _count,
        ", ".join(f"{name} bigint" for name in ("doc_id", *_COUNTS)),
    )
    ratios = {
        name: coalesce(try_divide(numerator, denominator), lit(0.0))
        for name, (numerator, denominator) in RATIOS.items()
    }
    failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    return counts.withColumns({**ratios, "base_failed": failed})


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_labelled: int = 50_000, seed: int = 0
) -> DecisionList:
    """Learn rules that reject texts which pass the fixed rules but have a `labels.quality` of 0.

    Training uses at most `max_labelled` rows. Null and conflicting labels are ignored. The decision
    list is empty unless both classes are present.
    """
    labelled = statistics.where("NOT base_failed").join(
        get_valid_labels(labels, "quality"), "doc_id"
    )
    sample = (
        sample_training_rows(
            labelled.select("doc_id", "label", *RATIOS), max_labelled, seed
        )
        .toArrow()
        .to_pandas()
    )
    return learn_decision_list(sample[list(RATIOS)], sample["label"] == 0)


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add a `kept` flag and `rejected_by`, the first learned rule to reject a text that passed the fixed rules."""
    evaluated = statistics.withColumn(
        "rejected_by", when(~col("base_failed"), rules.first_rule())
    )
    return evaluated.withColumn("kept", expr("NOT base_failed AND rejected_by IS NULL"))


def _count(block: pa.RecordBatch) -> dict:
    words = EncodedTexts.of(block["text"])
    lines = EncodedTexts.from_lists(pc.split_pattern(block["text"], "\n"))
    vocabulary, codes = words.vocabulary, words.codes
    is_blank = pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)
    non_blank_lines = lines.codes.where(~is_blank[lines.codes.values])
    adjacent_repeats = combine_windows(codes, 2, np.equal)
    return {
        "doc_id": block["doc_id"],
        "n_words": codes.lengths,
        "word_chars": words.totals(pc.utf8_length(vocabulary)),
        "n_symbols": words.totals(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": non_blank_lines.lengths - non_blank_lines.tally()[0].lengths,
        "n_repeat_words": _count_repeated_words(codes),
        "n_lines": non_blank_lines.lengths,
        "n_stutters": adjacent_repeats.sums(adjacent_repeats.values),
        "n_upper_words": words.totals(pc.utf8_is_upper(vocabulary)),
        "n_plain_words": words.totals(pc.utf8_is_alpha(vocabulary)),
        "n_numeric_words": words.totals(pc.match_substring_regex(vocabulary, "[0-9]")),
    }


def _count_repeated_words(codes: RaggedArray) -> np.ndarray:
    doc_word_ids = RaggedArray(number_pairs(codes.owners, codes.values), codes.lengths)
    ngrams = combine_windows(doc_word_ids, REPEAT_WINDOW_WORDS, number_pairs)
    starts = concat_ranges(codes.offsets[:-1], ngrams.lengths)[
        np.bincount(ngrams.values)[ngrams.values] > 1
    ]
    is_repeated = np.zeros(len(codes.values), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_repeated[starts + offset] = True
    return codes.sums(is_repeated)
