"""Mine the top bigram and trigram collocations per language using best-first branch and bound.

A phrase with count a scores a^2 / (l * r), where l and r are the counts of the parts at its lowest-scoring split.
Each part is at least as frequent as the phrase, so f(x y) / f(x) is an upper bound for any phrase that
starts with the bigram x y. This bound orders the search frontier. Each iteration lowers a language's
score threshold (`level`) and extends the bigrams whose bound meets it, which finalises every phrase at or
above the threshold. Once a language has enough such phrases, its remaining bigrams are pruned.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    struct,
    substring_index,
)

from scorebook.llm.blocks import map_blocks, mix64
from scorebook.llm.corpus import clean_text
from scorebook.llm.phrases import COUNTS_SCHEMA, PHRASE_BLOCK_BYTES, TokenizedSegments
from scorebook.llm.workspace import Stage, top_n_per_key, materialize_result, workspace
from scorebook.operators.groups import aggregate, skew_aware_join

# Maximum score, reached when a phrase's words only ever occur together.
SCORE_SCALE = 1_000_000
# The target number of candidates grows by this factor on each iteration.
SEARCH_GROWTH_FACTOR = 4
# Size cap for the broadcast bitmap filter, which allocates one 64-bit word per frontier entry.
MAX_FILTER_WORDS = 1 << 22

_RIGHTWARDS, _LEFTWARDS = 0, 1
_PHRASE_KEY = ["lang", "phrase"]
_SCORED_COLUMNS = [*_PHRASE_KEY, "a", "l", "r", "score"]


@dataclass(frozen=True)
class MiningConfig:
    """Settings for selecting the `top` phrases per language with at least `min_count` occurrences.

    A bigram is dropped if a single frequent trigram accounts for at least `covered_percent` of its occurrences.
    """

    top: int = 2000
    min_count: int = 10
    covered_percent: int = 50


def mine_collocations(
    docs: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (lang, rank, phrase, a, l, r, n, score) for the top phrases, where n is the language's total word count.

    Texts are lowercased (A-Z only) and segmented at punctuation and line breaks; phrases never span
    segments. Scores are computed exactly and rounded down, and the first split is used when splits tie.
    Phrases with equal scores are ordered by descending frequency, then by UTF-8 bytes.

    A null `lang` becomes `und`, and null text is treated as empty. Duplicate rows are counted, and long
    texts are not truncated. Ids and other columns are ignored. Empty input returns an empty result.
    """
    texts = docs.select(
        expr("coalesce(string(lang), 'und') AS lang"), clean_text().alias("text")
    )
    with workspace(docs.sparkSession, "collocations") as stage:
        counts = stage(
            _count_frequent_phrases(texts, _count_unigrams_and_bigrams, mining)
        )
        candidates = _search_top_phrases(
            texts, stage(_score_bigrams(counts)), mining, stage
        )
        top_phrases = top_n_per_key(
            candidates, "lang", [desc("score"), desc("a"), "phrase"], mining.top, stage
        )
        word_totals = stage(counts.where("phrase = ''").selectExpr("lang", "a AS n"))
        ranked = skew_aware_join(top_phrases, word_totals, ["lang"]).withColumnRenamed(
            "place", "rank"
        )
        return materialize_result(
            ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"),
            "collocations",
        )


def score(count: str, left: str, right: str) -> Column:
    """Compute `SCORE_SCALE` * count^2 / (left * right), rounded down. Decimals keep it exact beyond 64 bits."""
    return expr(
        f"cast({count} AS decimal(20)) * {count} * {SCORE_SCALE} div (cast({left} AS decimal(20)) * {right})"
    )


def _count_frequent_phrases(
    texts: DataFrame,
    count_block: Callable[[pa.RecordBatch], dict],
    mining: MiningConfig,
) -> DataFrame:
    counts = aggregate(
        map_blocks(texts, count_block, COUNTS_SCHEMA, PHRASE_BLOCK_BYTES),
        _PHRASE_KEY,
        a=F.sum("a"),
    )
    return counts.where(col("a") >= mining.min_count)


def _count_unigrams_and_bigrams(block: pa.RecordBatch) -> dict:
    """Count unigrams and bigrams, recording the total word count under the empty phrase."""
    segments = TokenizedSegments(block)
    return segments.counts(
        {0: segments.starts(1), 1: segments.starts(1), 2: segments.starts(2)}
    )


def _score_bigrams(counts: DataFrame) -> DataFrame:
    """Score each frequent bigram and add an upper `bound` on the score of any phrase that starts with it."""
    bigrams = counts.where("contains(phrase, ' ')")
    unigrams = counts.where("NOT contains(phrase, ' ')")
    for name, side in (("l", 1), ("r", -1)):
        keyed = bigrams.withColumn("word", substring_index("phrase", " ", side))
        bigrams = skew_aware_join(
            keyed, unigrams.toDF("lang", "word", name), ["lang", "word"]
        )
    return bigrams.withColumn("score", score("a", "l", "r")).select(
        *_SCORED_COLUMNS, score("a", "l", "a").alias("bound")
    )


def _search_top_phrases(
    texts: DataFrame, bigrams: DataFrame, mining: MiningConfig, stage: Stage
) -> DataFrame:
    """Return a superset of the top `mining.top` phrases per language, including ties at the cutoff."""
    thresholds = bigrams.select(
        "lang", lit(SCORE_SCALE + 1).alias("level"), lit(True).alias("is_open")
    ).distinct()
    candidates = bigrams.select(_SCORED_COLUMNS)
    for iteration in itertools.count(1):
        thresholds = stage(
            _lower_thresholds(
                thresholds, candidates, mining.top * SEARCH_GROWTH_FACTOR**iteration
            )
        )
        frontier = stage(_select_frontier(bigrams, thresholds))
        trigrams = stage(
            _score_trigrams(_count_triples(texts, frontier, mining), bigrams, mining)
        )
        covered = trigrams.select("lang", explode("covers").alias("phrase")).distinct()
        candidates = stage(
            candidates.join(covered, _PHRASE_KEY, "left_anti")
            .union(trigrams.select(_SCORED_COLUMNS))
            .distinct()
        )

        confirmed = (
            skew_aware_join(candidates, thresholds, ["lang"])
            .where("score >= level")
            .select(_SCORED_COLUMNS)
        )
        thresholds = thresholds.join(
            aggregate(confirmed, ["lang"], n_settled=F.count("*")), "lang", "left"
        )
        thresholds = stage(
            thresholds.withColumn(
                "is_open", expr(f"level > 0 AND zeroifnull(n_settled) < {mining.top}")
            )
        )
        if thresholds.where("is_open").isEmpty():
            return confirmed


def _lower_thresholds(
    thresholds: DataFrame, candidates: DataFrame, wanted: int
) -> DataFrame:
    """Lower each active language's threshold to the highest score that `wanted` candidates reach, or to 0.

    The old threshold is kept as `before`. Pre-aggregating by score limits window partitions to about a million rows.
    """
    score_window = Window.partitionBy("lang").orderBy(desc("score"))
    cumulative_counts = (
        candidates.groupBy("lang", "score")
        .count()
        .withColumn("count", F.sum("count").over(score_window))
    )
    cutoffs = aggregate(
        cumulative_counts.where(col("count") >= wanted), ["lang"], lower=F.max("score")
    )
    threshold_expr = "if(is_open, zeroifnull(lower), level) AS level"
    return thresholds.join(cutoffs, "lang", "left").selectExpr(
        "lang", "level AS before", threshold_expr
    )


def _select_frontier(bigrams: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return (lang, phrase, way) for the bigrams to extend in this iteration.

    A bigram is extended to the right when the threshold reaches its upper bound. When the threshold reaches
    its own score, which is never earlier, it is also extended to the left to check whether a trigram covers it.
    """
    extensions = bigrams.selectExpr(
        *_PHRASE_KEY,
        f"stack(2, {_RIGHTWARDS}, bound, {_LEFTWARDS}, score) AS (way, priority)",
    )
    return (
        skew_aware_join(extensions, thresholds, ["lang"])
        .where("level <= priority AND priority < before")
        .select(*_PHRASE_KEY, "way")
    )


def _count_triples(
    texts: DataFrame, frontier: DataFrame, mining: MiningConfig
) -> DataFrame:
    """Return (lang, phrase, a) for the frequent trigrams that extend a frontier bigram.

    Hash collisions in the bitmap filter admit a few extra trigrams, but their counts are still complete.
    """
    bitmap = np.zeros(min(frontier.count() + 1, MAX_FILTER_WORDS), np.int64)
    entries = map_blocks(
        frontier.toDF("lang", "text", "way"),
        partial(_bitmap_entries_for_block, len(bitmap)),
        "word bigint, bit bigint",
    )
    word_masks = aggregate(entries, ["word"], bits=bit_or("bit")).toArrow()
    bitmap[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)
    return _count_frequent_phrases(
        texts, lambda block: _count_extensions(broadcast_bitmap.value, block), mining
    )


def _bitmap_positions(
    bigram_hashes: np.ndarray, direction: np.ndarray | int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap word index and bit mask for each bigram and extension direction."""
    word_index, bit_offset = np.divmod(
        mix64(bigram_hashes + np.uint64(direction)).view(np.int64) % (64 * n_words), 64
    )
    return word_index, 1 << bit_offset


def _bitmap_entries_for_block(n_words: int, block: pa.RecordBatch) -> dict:
    bigrams = TokenizedSegments(block)
    word_index, bit_mask = _bitmap_positions(
        bigrams.pair_hashes()[bigrams.starts(2)], block["way"].to_numpy(), n_words
    )
    return {"word": word_index, "bit": bit_mask}


def _count_extensions(bitmap: np.ndarray, block: pa.RecordBatch) -> dict:
    segments = TokenizedSegments(block)
    starts = segments.starts(3)
    hashes = segments.pair_hashes()

    def should_extend(direction: int, bigram_starts: np.ndarray) -> np.ndarray:
        word_index, bit_mask = _bitmap_positions(
            hashes[bigram_starts], direction, len(bitmap)
        )
        return bitmap[word_index] & bit_mask != 0

    return segments.counts(
        {
            3: starts[
                should_extend(_RIGHTWARDS, starts)
                | should_extend(_LEFTWARDS, starts + 1)
            ]
        }
    )


def _score_trigrams(
    trigrams: DataFrame, bigrams: DataFrame, mining: MiningConfig
) -> DataFrame:
    """Score each trigram at its lower-scoring split and list which of its two bigrams it `covers`."""
    for name, side in (("head", 2), ("tail", -2)):
        bigram_stats = bigrams.select(
            "lang",
            col("phrase").alias("pair"),
            struct("phrase", "a", "l", "r").alias(name),
        )
        keyed = trigrams.withColumn("pair", substring_index("phrase", " ", side))
        trigrams = skew_aware_join(keyed, bigram_stats, ["lang", "pair"])

    def score_split(position: int, left: str, right: str) -> Column:
        fields = {
            "score": score("a", left, right),
            "place": lit(position),
            "l": col(left),
            "r": col(right),
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    covered_bigrams = F.filter(
        array("head", "tail"),
        lambda bigram: 100 * col("a") >= mining.covered_percent * bigram["a"],
    )
    scored = trigrams.withColumn(
        "cut",
        least(score_split(1, "head.l", "tail.a"), score_split(2, "head.a", "tail.r")),
    )
    return scored.select(
        *_PHRASE_KEY,
        "a",
        "cut.l",
        "cut.r",
        "cut.score",
        covered_bigrams["phrase"].alias("covers"),
    )
