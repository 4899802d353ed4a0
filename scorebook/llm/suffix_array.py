"""Distributed suffix array over integer sequences, with repeat detection using longest common prefix (LCP) intervals.

The input has one row per sequence: a `sequence` id and its non-negative `items`. A suffix is
identified by (sequence, position) and is *earlier* than another if that key sorts first.
"""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    expr,
    lag,
    last,
    lead,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from scorebook.llm.workspace import Stage, numbered, distribute_package
from scorebook.operators.groups import aggregate, skew_aware_join

BLOCKS_PER_MERGE = 16

_SEQUENCE_ORDER = ("sequence", "position")
_ENTRY_SCHEMA = "index bigint, head bigint, sequence bigint, position int, lcp int, longest int, open boolean"


def build_suffix_array(sequences: DataFrame, stage: Stage) -> DataFrame:
    """Return each distinct suffix's lexicographic `index` and earliest (sequence, position).

    Uses prefix doubling: each iteration ranks the distinct pairs of a suffix's rank and the rank
    `prefix_len` items ahead, doubling the sorted prefix length. Only distinct pairs are sorted, so
    frequent suffixes do not skew the sort. A sequence is skipped once `prefix_len` reaches its length.
    `ranks` holds a suffix's rank after each iteration it needed and has the same sort order as the suffix.
    """
    window = Window.partitionBy("sequence").orderBy("position")
    suffixes = sequences.selectExpr(
        "sequence", "size(items) AS length", "posexplode(items) AS (position, rank)"
    )
    suffixes = suffixes.withColumns(
        {
            "remaining": expr("length - position"),
            "ranks": array("rank"),
            "before": lag("rank").over(window),
        }
    )
    max_len = sequences.select(F.max(size("items"))).first()[0] or 0
    prefix_len = 1
    completed = suffixes.where("length = 1")
    while prefix_len < max_len:
        active = suffixes.where(col("length") > prefix_len).withColumn(
            "next", lead("rank", prefix_len, -1).over(window)
        )
        pairs = active.select("rank", "next").distinct().orderBy("rank", "next")
        ranked = skew_aware_join(
            active,
            pairs.withColumn("doubled", monotonically_increasing_id()),
            ["rank", "next"],
        )
        ranks = when(
            col("remaining") > prefix_len, array_append("ranks", col("doubled"))
        ).otherwise(col("ranks"))
        suffixes = stage(
            ranked.withColumns({"rank": col("doubled"), "ranks": ranks}).drop(
                "next", "doubled"
            )
        )
        prefix_len *= 2
        completed = completed.unionByName(suffixes.where(col("length") <= prefix_len))
    distinct = aggregate(
        completed,
        ["ranks"],
        earliest=F.min(struct(*_SEQUENCE_ORDER, "remaining", "before")),
    )
    return numbered(distinct.select("ranks", "earliest.*"), ["ranks"], "index", stage)


def with_common_prefixes(
    suffixes: DataFrame, sequences: DataFrame, stage: Stage
) -> DataFrame:
    """Return (index, head, sequence, position, lcp): each suffix's first item and LCP length with its predecessor.

    Matching ranks bound the length to within a factor of two. Items are compared only for irreducible
    LCP values, where the two suffixes are preceded by different items. Otherwise the length is one less
    than at the previous position (Kärkkäinen, Manzini and Puglisi, 2009), giving O(n log n) comparisons.
    """
    previous = suffixes.select(
        (col("index") + 1).alias("index"), struct("*").alias("other")
    )
    adjacent_pairs = stage(
        suffixes.join(previous, "index", "left")
        .withColumn(
            "steps",
            expr(
                "coalesce(size(filter(zip_with(ranks, other.ranks, (a, b) -> a = b), x -> x)), 0)"
            ),
        )
        .withColumn("known", expr("shiftleft(1, steps) div 2"))
        .selectExpr(
            "index",
            "ranks[0] AS head",
            *_SEQUENCE_ORDER,
            *(f"other.{name} AS other_{name}" for name in _SEQUENCE_ORDER),
            "known",
            "least(shiftleft(1, steps) - 1, remaining, other.remaining) - known AS doubtful",
            "(before = other.before) IS NOT TRUE AS is_irreducible",
        )
    )
    match_lengths = _compare_items(
        adjacent_pairs.where("doubtful > 0 AND is_irreducible"), sequences
    )
    end = expr("position + known + if(doubtful = 0, 0, agreeing)").alias("end")
    prefix_ends = adjacent_pairs.join(match_lengths, "index", "left").select(
        "index", "head", *_SEQUENCE_ORDER, end
    )
    filled_end = last("end", ignorenulls=True).over(
        Window.partitionBy("sequence").orderBy("position")
    )
    return prefix_ends.withColumn(
        "lcp", (filled_end - col("position")).cast("int")
    ).drop("end")


def _compare_items(adjacent_pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return (index, agreeing), each pair's LCP length over the `doubtful` items that follow the `known` prefix.

    Slice requests are grouped by sequence, so each sequence is shuffled once and only slices are shuffled afterwards.
    """
    unpivot_expr = "stack(2, sequence, position, other_sequence, other_position) AS (sequence, position)"
    request = expr("struct(index, position + known + 1 AS start, doubtful)")
    requests = adjacent_pairs.selectExpr("index", "known", "doubtful", unpivot_expr)
    joined = sequences.join(
        aggregate(requests, ["sequence"], requests=collect_list(request)), "sequence"
    )
    slices = joined.selectExpr(
        "inline(transform(requests, r -> (r.index, slice(items, r.start, r.doubtful) AS part)))"
    )
    first_mismatch = "array_position(array_append(zip_with(both[0], both[1], (a, b) -> a = b), false), false)"
    slice_pairs = aggregate(slices, ["index"], both=collect_list("part"))
    return slice_pairs.selectExpr("index", f"{first_mismatch} - 1 AS agreeing")


def longest_earlier_matches(
    sequences: DataFrame, stage: Stage, block_size: int = 1 << 16
) -> DataFrame:
    """Add `matches` to `sequences`: for each position, the length of the longest prefix shared with an earlier suffix.

    This longest previous factor is the depth of the deepest LCP interval in which a suffix is not the
    earliest. Each task scans the intervals in one block of the suffix array. For intervals that cross a
    block boundary, only the earliest suffixes (at most two per depth) are passed to the next level,
    which merges several blocks. This repeats until a single block remains.
    """
    distribute_package(sequences.sparkSession)
    suffixes = build_suffix_array(sequences, stage)
    entries = with_common_prefixes(suffixes, sequences, stage)
    n_suffixes = suffixes.count()
    level_results = []
    for level in itertools.count():
        span = block_size * BLOCKS_PER_MERGE**level
        blocks = entries.withColumn("block", expr(f"index div {span}")).groupBy("block")
        level_results.append(
            stage(blocks.applyInPandas(_scan_suffix_block, _ENTRY_SCHEMA))
        )
        entries = level_results[-1].where("open")
        if span >= n_suffixes:
            break

    scanned = reduce(DataFrame.unionByName, level_results)
    longest = aggregate(
        scanned.repartition("sequence"), _SEQUENCE_ORDER, longest=F.max("longest")
    )
    per_sequence = aggregate(
        longest,
        ["sequence"],
        firsts=sort_array(collect_list(struct("position", "longest"))),
    )
    # Only a sequence's longest suffixes survive deduplication. The rest match an earlier suffix in full.
    matches = expr(
        "transform(items, (item, i) -> coalesce(get(firsts, i).longest, size(items) - i))"
    )
    return (
        sequences.join(per_sequence, "sequence", "left")
        .withColumn("matches", matches)
        .drop("firsts")
    )


def _scan_suffix_block(entries: pd.DataFrame) -> pd.DataFrame:
    """Compute `longest` within a block of consecutive suffixes and flag entries needed at the next level as `open`.

    The `lcp` of each open entry is recomputed relative to the previous open entry.
    """
    entries = entries.sort_values("index", ignore_index=True)
    lcp = entries["lcp"].to_numpy(copy=True)
    input_rank = pd.Series(
        np.lexsort((entries["position"], entries["sequence"])).argsort()
    )
    entries["longest"] = _find_deepest_intervals(input_rank.tolist(), lcp.tolist())

    left_lcp = np.minimum.accumulate(lcp)
    right_lcp = np.minimum.accumulate(np.append(lcp[1:], np.iinfo(np.int32).max)[::-1])[
        ::-1
    ]
    open_indices = np.union1d(
        input_rank.groupby(left_lcp).idxmin(), input_rank.groupby(right_lcp).idxmin()
    )
    lcp[open_indices] = np.minimum.reduceat(lcp, np.append(0, open_indices[:-1] + 1))
    entries = entries.assign(lcp=lcp, open=entries.index.isin(open_indices))
    return entries[["index", "head", "sequence", "position", "lcp", "longest", "open"]]


def _find_deepest_intervals(input_rank: list[int], lcp: list[int]) -> list[int]:
    """Return each suffix's longest earlier match length by traversing the LCP intervals bottom-up.

    When two intervals merge, the later of their earliest suffixes gets the merge depth as its match length.
    """
    match_lengths, stack = [0] * len(input_rank), []
    for earliest, next_depth in enumerate([*lcp[1:], 0]):
        while stack and stack[-1][0] >= next_depth:
            depth, other = stack.pop()
            earliest, later = (
                (earliest, other)
                if input_rank[earliest] < input_rank[other]
                else (other, earliest)
            )
            match_lengths[later] = depth
        stack.append((next_depth, earliest))
    return match_lengths
