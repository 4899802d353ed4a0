"""Mix sources to target weights by Sainte-Laguë apportionment, using only built-in Spark functions.

Each source's documents are concatenated in a seeded order into a circular sequence (a ring), which is
split into blocks with a fixed word count. The mix is a sequence of shards with a fixed block count.
Blocks are allocated to sources by the highest quotient, target / (2 * blocks allocated + 1). This gives
every shard integer quotas and keeps every prefix of the shards proportional. A source fills its quotas
with consecutive blocks from a seeded offset, wrapping around when its target requires oversampling.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from scorebook.llm.corpus import WORD_PATTERN, version, clean_text
from scorebook.llm.workspace import Stage, numbered, materialize_result, workspace
from scorebook.operators.groups import aggregate, skew_aware_join
from scorebook.operators.ordered import Ordering, with_running_totals

_DOCUMENT_KEY = ["doc_id", "version", "source"]
# Running totals are computed over 2^12 hash ranges per source, so no source has to fit in a single task.
_SEEDED_ORDER = Ordering(
    ("source_number",), ("lot", "doc_id", "version"), "shiftright(lot, 52)"
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` is either a mapping by source name, where unlisted sources get 0, or a list cycled over the
    sources in code point order, nulls last. The mix has `volume` times the word count of the corpus. Each
    source is capped at `max_epochs` times its word count, and any shortfall is redistributed to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 32
    shard_blocks: int = 1 << 19
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    `documents`: (doc_id, version, source, size, source_size, target), with sizes in words.
    `quotas`: (shard, source, quota), in blocks.
    `pieces`: (shard, doc_id, version, source, epoch, first_word, n_words), the sampled word spans.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame

    def words_taken(self) -> DataFrame:
        """Return `documents` with `taken`, the number of words sampled from each document, including repeats."""
        word_counts = aggregate(self.pieces, _DOCUMENT_KEY, taken=F.sum("n_words"))
        return skew_aware_join(
            self.documents, word_counts, _DOCUMENT_KEY, "left"
        ).fillna({"taken": 0})

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` as many times as it is sampled.

        Counts are rounded for the two partial documents at the ends of each source's selection.
        """
        repeat_counts = self.words_taken().select(
            *_DOCUMENT_KEY, expr("int(round(try_divide(taken, size))) AS times")
        )
        rows = docs.select(struct("*").alias("row"), *_document_key_columns())
        sampled = skew_aware_join(
            rows, repeat_counts.where("times > 0").hint("shuffle_hash"), _DOCUMENT_KEY
        )
        return sampled.select("row", explode(sequence(lit(1), "times"))).select("row.*")


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of (doc_id, text, source) rows. Each source meets its target to within about one block.

    Null texts and texts with no words have size 0 and are never sampled. Null sources and ids are valid keys.
    Rows with the same id, text and source are merged into one document with their word counts summed. The plan
    depends only on the rows and the seed, not on row order or partitioning: quotient ties go to the earlier
    source. Long texts span multiple blocks. Other columns are ignored. Empty input produces an empty plan.
    """
    weights = list(
        config.weights.values()
        if isinstance(config.weights, Mapping)
        else config.weights
    )
    if not weights or min(*weights, config.volume, config.max_epochs) < 0:
        raise ValueError("a recipe needs weights, and no amount may be negative")
    with workspace(docs.sparkSession, "mix") as stage:
        sizes = docs.select(
            *_document_key_columns(),
            regexp_count(clean_text(), lit(WORD_PATTERN)).alias("size"),
        )
        sizes = stage(aggregate(sizes, _DOCUMENT_KEY, size=F.sum("size")))
        sources, total_target = _compute_targets(sizes, config, stage)
        quotas = materialize_result(
            _allocate_quotas(sources, total_target, config), "mix-quotas"
        )

        documents = skew_aware_join(sizes, sources, ["source"])
        documents = stage(
            documents.withColumn("lot", xxhash64("doc_id", "version", lit(config.seed)))
        )
        documents = materialize_result(
            with_running_totals(documents, _SEEDED_ORDER, ring_end=col("size")),
            "mix-documents",
        )
    return MixPlan(
        documents.select(*_DOCUMENT_KEY, "size", "source_size", "target"),
        quotas.select("shard", "source", "quota"),
        _split_by_quota(documents, quotas, config),
    )


def _document_key_columns() -> list[Column]:
    return [
        col("doc_id"),
        version().alias("version"),
        col("source").cast("string").alias("source"),
    ]


def _compute_targets(
    sizes: DataFrame, config: MixConfig, stage: Stage
) -> tuple[DataFrame, float]:
    """Return the sources with their `target` word count and `share` of the mix, plus the sum of all targets."""
    sources = aggregate(sizes, ["source"], source_size=F.sum("size"))
    sources = numbered(sources, [asc_nulls_last("source")], "source_number", stage)
    if isinstance(config.weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in config.weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        weight = lit(list(map(float, config.weights)))[
            (col("source_number") % len(config.weights)).cast("int")
        ]
    cap = col("source_size") * float(config.max_epochs)

    # Water-filling: raise the words per unit of weight as sources reach their cap, until no more are capped.
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap < weight * words_per_weight
        totals = sources.select(
            count_if(is_capped),
            coalesce(F.sum("source_size"), lit(0)),
            coalesce(F.sum(when(is_capped, col("source_size"))), lit(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))),
        )
        n_capped, corpus_words, capped_words, uncapped_weight = totals.first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        prev_n_capped = n_capped
        words_per_weight = (
            config.volume * corpus_words - config.max_epochs * capped_words
        ) / float(uncapped_weight)
    total_target = (
        config.volume * corpus_words
        if uncapped_weight
        else config.max_epochs * capped_words
    )
    target = least(cap, weight * words_per_weight)
    return (
        sources.withColumns(
            {"target": target, "share": try_divide(target, lit(float(total_target)))}
        ),
        total_target,
    )


def _allocate_quotas(
    sources: DataFrame, total_target: float, config: MixConfig
) -> DataFrame:
    """Return the block `quota` and the cumulative allocated `blocks` for each shard and source.

    Rounding share * x gives the Sainte-Laguë allocation for a total within half a block per source of x.
    Two such roundings bound each allocation, so only the quotients of the blocks between them need ranking.
    """
    sources = sources.where("target > 0")
    n_blocks = round(total_target / config.block_words)
    slack = sources.count() / 2 + 1
    n_shards = math.ceil(n_blocks / config.shard_blocks)
    shards = F.slice(sequence(lit(0), lit(n_shards)), 1, n_shards)
    block_budget = least(
        (col("shard").cast("bigint") + 1) * config.shard_blocks, lit(n_blocks)
    )
    max_source_blocks = ceil(
        col("source_size") * float(config.max_epochs) / config.block_words
    )

    def round_allocation(total_blocks: Column) -> Column:
        return least(
            floor(col("share") * greatest(total_blocks, lit(0.0)) + 0.5),
            max_source_blocks,
        )

    bounds = sources.withColumn("shard", explode(shards)).repartition("shard")
    bounds = bounds.withColumns(
        {
            "certain": round_allocation(block_budget - slack),
            "possible": round_allocation(block_budget + slack),
        }
    )
    # A source's first candidate row represents all its guaranteed blocks; each later row adds one block.
    candidates = bounds.withColumn("claim", explode(sequence("certain", "possible")))
    is_guaranteed = col("claim") == col("certain")
    quotient = when(is_guaranteed, math.inf).otherwise(
        col("target") / (2 * col("claim") - 1)
    )
    quotient_window = Window.partitionBy("shard").orderBy(
        quotient.desc(), "source_number"
    )
    running_total = F.sum(when(is_guaranteed, col("certain")).otherwise(1)).over(
        quotient_window
    )
    granted = candidates.withColumn("granted", running_total <= block_budget).where(
        "granted"
    )
    allocations = aggregate(
        granted, ["shard", "source", "source_number", "share"], blocks=F.max("claim")
    )
    prev_blocks = lag("blocks", 1, 0).over(
        Window.partitionBy("source_number").orderBy("shard")
    )
    return allocations.withColumn("quota", col("blocks") - prev_blocks)


def _split_by_quota(
    documents: DataFrame, quotas: DataFrame, config: MixConfig
) -> DataFrame:
    """Intersect each document's word spans in its source's selection with the spans covered by the shard quotas.

    The range join runs as an equi-join on bins of about one quota, so each document joins only to nearby shards.
    """
    ring_blocks = ceil(col("source_size") / config.block_words)
    first_block = pmod(xxhash64("source", lit(config.seed)), ring_blocks)
    doc_spans = (
        documents.where("size > 0 AND target > 0")
        .withColumn(
            "place",
            pmod(
                expr("ring_end - size") - first_block * config.block_words,
                "source_size",
            ),
        )
        # The document that straddles the starting offset appears at both the start and the end of each epoch.
        .withColumn(
            "place",
            expr(
                "explode(filter(array(place, place - source_size), at -> at + size > 0))"
            ),
        )
        .withColumn(
            "epoch", explode(lit(list(range(math.ceil(config.max_epochs) or 1))))
        )
        .withColumn("origin", expr("epoch * source_size + place"))
        .withColumn("start", expr("greatest(origin, epoch * source_size)"))
        .withColumn(
            "end",
            expr(
                f"least(origin + size, floor(least(epoch + 1, {config.max_epochs}D) * source_size))"
            ),
        )
    )
    quota_spans = quotas.withColumn("end", col("blocks") * config.block_words)
    quota_spans = quota_spans.withColumn(
        "start", col("end") - col("quota") * config.block_words
    )

    def explode_into_bins(spans: DataFrame) -> DataFrame:
        with_width = spans.withColumn(
            "width", ceil(col("share") * config.shard_blocks) * config.block_words
        )
        bins = expr("explode(sequence(start div width, (end - 1) div width))")
        return with_width.where("start < end").withColumn("cell", bins)

    quota_spans = explode_into_bins(quota_spans).selectExpr(
        "source_number", "cell", "shard", "start AS shard_start", "end AS shard_end"
    )
    overlaps = explode_into_bins(doc_spans).join(quota_spans, ["source_number", "cell"])
    overlaps = overlaps.withColumns(
        {"start": greatest("start", "shard_start"), "end": least("end", "shard_end")}
    )
    return overlaps.where("start < end AND cell = start div width").selectExpr(
        "shard",
        *_DOCUMENT_KEY,
        "epoch",
        "start - origin AS first_word",
        "end - start AS n_words",
    )
