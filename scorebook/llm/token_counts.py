"""Count tokens without materialising ids, by weighting each pre-token's piece count by its frequency in a document."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from scorebook.llm.blocks import map_blocks
from scorebook.llm.corpus import select_texts
from scorebook.llm.pretokens import SPECIAL_MARK, pre_tokenizer, broadcast_tokenizer
from scorebook.llm.workspace import materialize_result, workspace
from scorebook.operators.groups import aggregate, skew_aware_join

# Longer pre-tokens are never broadcast, which bounds the broadcast in bytes as well as in rows.
MAX_BROADCAST_PRETOKEN_BYTES = 64


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_broadcast_pretokens: int = 1 << 18
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) per row, matching the `tokenizers` library without added special tokens.

    The BPE model tokenizes each distinct pre-token in the corpus once. Pre-token frequencies are
    heavily skewed, so piece counts are joined back to the documents in two parts: a broadcast join
    for up to `max_broadcast_pretokens` of the most frequent pre-tokens, and a shuffle join for the
    rest. This limit only shifts work between the two joins and never affects the counts.

    Null or empty text has 0 bytes and 0 tokens. Duplicate rows and null ids are counted like any
    other row. Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    with workspace(spark, "token-counts") as stage:
        block_counts = map_blocks(
            texts, partial(_count_pretokens, tokenizer), "text string, frequency bigint"
        )
        pretokens = aggregate(block_counts, ["text"], frequency=F.sum("frequency"))
        piece_counts = stage(
            map_blocks(
                pretokens,
                partial(_count_pieces, tokenizer),
                "pretoken string, frequency bigint, pieces bigint",
            )
        )
        common = spark.sparkContext.broadcast(
            _collect_most_frequent(piece_counts, max_broadcast_pretokens)
        )

        schema = "doc_id bigint, n_bytes bigint, n_common bigint, rare array<struct<pretoken string, times bigint>>"
        partial_counts = map_blocks(
            texts, partial(_join_common, tokenizer, common), schema
        )
        partial_counts = stage(
            partial_counts.withColumn("row", monotonically_increasing_id())
        )
        rare = skew_aware_join(
            partial_counts.select("row", inline("rare")), piece_counts, ["pretoken"]
        )
        rare_totals = aggregate(
            rare, ["row"], n_rare=F.sum(col("times") * col("pieces"))
        )
        totals = partial_counts.join(rare_totals, "row", "left")
        return materialize_result(
            totals.selectExpr(
                "doc_id", "n_bytes", "n_common + coalesce(n_rare, 0) AS n_tokens"
            ),
            "token-counts",
        )


def _collect_most_frequent(piece_counts: DataFrame, row_budget: int) -> pa.Table:
    """Collect the highest-frequency buckets that together fit in `row_budget`. There are fewer than 512 buckets."""
    bucketed = piece_counts.where(
        octet_length("pretoken") <= MAX_BROADCAST_PRETOKEN_BYTES
    )
    bucketed = bucketed.withColumn("level", floor(8 * log2("frequency")))
    buckets = []
    for bucket, count in sorted(
        bucketed.where("frequency > 0").groupBy("level").count().collect(), reverse=True
    ):
        if (row_budget := row_budget - count) < 0:
            break
        buckets.append(bucket)
    return (
        bucketed.where(col("level").isin(buckets))
        .select("pretoken", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _count_pretokens(tokenizer: Broadcast, block: pa.RecordBatch) -> dict:
    pretokens = pre_tokenizer(tokenizer.value).split(block["text"])
    frequencies = np.bincount(
        pretokens.codes.values, minlength=len(pretokens.vocabulary)
    )
    return {"text": pretokens.vocabulary, "frequency": frequencies}


def _count_pieces(tokenizer: Broadcast, block: pa.RecordBatch) -> dict:
    model = pre_tokenizer(tokenizer.value).library.model
    n_pieces = [
        1 if text.startswith(SPECIAL_MARK) else len(model.tokenize(text))
        for text in block["text"].to_pylist()
    ]
    return {
        "pretoken": block["text"],
        "frequency": block["frequency"],
        "pieces": n_pieces,
    }


def _join_common(
    tokenizer: Broadcast, common: Broadcast, block: pa.RecordBatch
) -> dict:
    """Return each document's token count for broadcast pre-tokens and the frequencies of its unmatched pre-tokens."""
    pretokens = pre_tokenizer(tokenizer.value).split(block["text"])
    vocabulary = pretokens.vocabulary.cast(pa.string())
    pieces_by_code = common.value["pieces"].take(
        pc.index_in(vocabulary, common.value["pretoken"])
    )
    codes, counts = pretokens.codes.tally()
    n_pieces = pieces_by_code.fill_null(0).to_numpy()[codes.values]
    rare = codes.where(n_pieces == 0)
    frequencies = pa.StructArray.from_arrays(
        [vocabulary.take(rare.values), counts[n_pieces == 0]], ["pretoken", "times"]
    )
    return {
        "doc_id": block["doc_id"],
        "n_bytes": pc.binary_length(block["text"]),
        "n_common": codes.sums(counts * n_pieces),
        "rare": rare.to_arrow(frequencies),
    }
