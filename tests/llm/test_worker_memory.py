"""Test that Python worker memory does not grow with partition size. All texts are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scorebook.llm import blocks, bpe, lexicons, near_dedup
from scorebook.llm.queries import TOKENIZER_FILE
from scorebook.llm.voters import LabelingFunctions
from scorebook.llm.workspace import workspace
from tests.support.spark import settings_changed

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MB = 1 << 20


def make_single_partition_df(spark, megabytes: int) -> DataFrame:
    text_expr = "repeat(concat(sha2(string(id), 512), ' '), 64)"
    return spark.range(128 * megabytes, numPartitions=1).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )


def mine(docs: DataFrame) -> None:
    with workspace(docs.sparkSession, "test") as stage:
        examples_df = docs.withColumn("label", expr("double(doc_id % 2)"))
        lexicons.mine_terms(
            examples_df, LabelingFunctions(), lexicons.EvidenceThresholds(), stage
        )


@pytest.mark.parametrize("chosen, megabytes", [(None, 4), ("8m", 8)])
def test_arrow_batches_are_small_unless_overridden_by_session_config(
    spark, chosen, megabytes
):
    def measure_block(block: pa.RecordBatch) -> dict:
        return {"n_rows": [len(block)], "held": [block.get_total_buffer_size()]}

    with settings_changed(spark, {BATCH_BYTES: chosen or "1m"}):
        if not chosen:
            spark.conf.unset(BATCH_BYTES)
        sizes_df = blocks.map_blocks(
            make_single_partition_df(spark, 20),
            measure_block,
            "n_rows bigint, held bigint",
        )
        n_rows, max_buffer_bytes = sizes_df.selectExpr(
            "sum(n_rows)", "max(held)"
        ).first()
    assert n_rows == 128 * 20 and max_buffer_bytes == pytest.approx(
        megabytes * MB, rel=0.05
    )


@pytest.mark.parametrize(
    "module, run, most_bytes",
    [
        (lexicons, mine, MB // 2),
        (near_dedup, near_dedup.near_duplicates, MB),
        (bpe, lambda docs: bpe.round_trip(docs, TOKENIZER_FILE), MB),
    ],
    ids=["terms", "sketches", "tokens"],
)
def test_memory_intensive_steps_use_small_blocks(
    spark, monkeypatch, module, run, most_bytes
):
    max_block_sizes = []

    def map_blocks_spy(texts, work, schema, block_bytes=None):
        sizes_df = blocks.map_blocks(
            texts,
            lambda block: {"size": [block["text"].nbytes]},
            "size bigint",
            block_bytes,
        )
        max_block_sizes.append(sizes_df.selectExpr("max(size)").first()[0])
        return blocks.map_blocks(texts, work, schema, block_bytes)

    monkeypatch.setattr(module, "map_blocks", map_blocks_spy)
    run(make_single_partition_df(spark, 3))
    assert 0 < max(max_block_sizes) <= most_bytes
