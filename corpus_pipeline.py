"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. Every
stage except the last returns only the columns of the `documents` table.

Texts are processed without truncation, and empty input produces empty output. The first three stages
pass through nulls in any column; mixing treats a null source as its own source and drops null and
empty texts. Duplicate rows are kept or dropped together. Ties are broken by the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, split, when

from scorebook.llm import bpe, toxicity
from scorebook.llm.corpus import WORD_PATTERN, read_table, select_texts, clean_text
from scorebook.llm.line_dedup import remove_repeated_lines
from scorebook.llm.mixing import plan_mix
from scorebook.llm.near_dedup import near_duplicates
from scorebook.llm.queries import DEFAULT_MIX_CONFIG, TOKENIZER_FILE, training_labels
from scorebook.llm.workspace import Stage, materialize_result, workspace
from scorebook.operators.scans import LOCATION, with_row_location, filter_by_location

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on `docs` and the training labels, then drop the documents it flags."""
    model = toxicity.train_toxicity_model(docs, training_labels(spark, data_dir))
    return docs.select(*DOCUMENT_COLUMNS).where(
        model.score_column() < toxicity.THRESHOLD
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and update `n_chars`.

    A document is dropped if removing lines leaves it with no words.
    """
    deduped_df = remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        deduped_df.where(is_unchanged | col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no words or a null id are always kept.

    Line deduplication removes exactly the lines that a near duplicate shares with its original. A document
    that lost lines is therefore compared on both its current and original text, and matches on either count.
    """
    with workspace(spark, "uncut-texts") as stage:
        texts_df = select_texts(docs).union(
            _get_untruncated_texts(
                docs, read_table(spark, data_dir, "documents"), stage
            )
        )
        duplicate_ids_df = near_duplicates(texts_df).where("NOT kept").select("doc_id")
    return docs.select(*DOCUMENT_COLUMNS).join(
        duplicate_ids_df.hint("shuffle_hash"), "doc_id", "left_anti"
    )


def _get_untruncated_texts(
    docs: DataFrame, raw_docs: DataFrame, stage: Stage
) -> DataFrame:
    """Return (doc_id, text) for the `raw_docs` that contain every line of their row in `docs`, plus extra lines.

    Only line hashes go through the join; the matching texts are then selected at scan time.
    """
    line_hashes = F.transform(split(clean_text(), "\n"), lambda line: F.hash(line))
    raw_hashes_df = with_row_location(raw_docs).select(
        "doc_id", *LOCATION, line_hashes.alias("all_lines")
    )
    joined_df = raw_hashes_df.join(
        docs.select("doc_id", line_hashes.alias("lines")).distinct(), "doc_id"
    )
    has_removed_lines = (
        "size(lines) < size(all_lines) AND size(array_except(lines, all_lines)) = 0"
    )
    return select_texts(
        filter_by_location(
            raw_docs, stage(joined_df.where(has_removed_lines).select(*LOCATION))
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix. Texts with no words are excluded."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return plan_mix(docs, DEFAULT_MIX_CONFIG).whole_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids with SHA-256 digests of the ids and the decoded text. Null texts have no tokens."""
    return bpe.round_trip(docs, TOKENIZER_FILE).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_round_trip", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on a corpus folder's `documents` table, materialising each stage's output to Parquet."""
    docs = read_table(spark, data_dir, "documents")
    *upstream_stages, (_, final_transform) = STAGES
    with workspace(spark, "pipeline") as stage:
        for _, transform in upstream_stages:
            docs = stage(transform(spark, docs, data_dir))
        return materialize_result(final_transform(spark, docs, data_dir), "pipeline")
