"""Predefined corpus queries. Each runs one operator over a full table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from scorebook.llm import bpe, pii, quality, toxicity
from scorebook.llm.collocations import mine_collocations
from scorebook.llm.corpus import read_table
from scorebook.llm.embedding_dedup import find_near_duplicate_vectors
from scorebook.llm.language_id import identify_languages, train_language_model
from scorebook.llm.line_dedup import remove_repeated_lines
from scorebook.llm.mixing import MixConfig, plan_mix
from scorebook.llm.near_dedup import SimilarityConfig, near_duplicates
from scorebook.llm.periodic_runs import build_run_report
from scorebook.llm.substring_dedup import remove_repeated_passages
from scorebook.llm.token_counts import count_tokens
from scorebook.llm.workspace import materialize_result

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)


def is_held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return a predicate for the evaluation fold, one of `folds` folds assigned by hashing `doc_id`."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels outside the held-out fold."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer_file)
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50+ words across documents, returning word counts and a digest of each cleaned text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus, returning line counts and the cleaned text per document."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on word bigrams."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate vectors within each label using a cosine similarity threshold of 0.93."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, an entity span digest, and all spans including identifying terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    kinds = [kind.name for kind in pii.ENTITY_KINDS]
    return pii.sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned quality rules."""
    statistics = materialize_result(
        quality.text_statistics(read_table(spark, data_dir, "documents")),
        "text-statistics",
    )
    rules = quality.learn_quality_rules(statistics, training_labels(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.apply_quality_rules(statistics, rules)
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target for a mix 1.5 times the corpus size."""
    mix = plan_mix(read_table(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG)
    return mix.words_taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periodic word runs per document: count, strongest run, and digests of all runs and the cleaned text."""
    return build_run_report(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language family, holding out 25% of documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=4, fold=2)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, with the counts used to score them."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
