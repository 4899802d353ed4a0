"""Corpus table readers and the document conventions shared by all operators.

Operators read `doc_id` and `text` and ignore all other columns, regardless of name. Null text is
treated as empty, long texts are not truncated, and empty input returns an empty result.
Each operator documents how it handles null and duplicate ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from scorebook.operators.groups import aggregate
from scorebook.warehouse.folder import escape_glob

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a corpus directory: `documents`, `labels` or `embeddings`."""
    return spark.read.parquet(
        f"{escape_glob(str(data_dir).rstrip('/'))}/{name}.parquet"
    )


def clean_text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def version() -> Column:
    """Return a content hash that distinguishes documents with the same id but different text."""
    return xxhash64(clean_text())


def select_texts(docs: DataFrame, versioned: bool = False) -> DataFrame:
    """Select (doc_id, text), adding the `version` column if `versioned` is set."""
    columns = [col("doc_id").cast("bigint").alias("doc_id"), clean_text().alias("text")]
    return docs.select(*columns, *([version().alias("version")] if versioned else []))


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (doc_id, label) row per document labelled 0 or 1, dropping nulls and documents with conflicting labels."""
    binary_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    binary_labels = binary_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges = aggregate(
        binary_labels, ["doc_id"], label=F.min("label"), highest=F.max("label")
    )
    return label_ranges.where("label = highest").drop("highest")


def sample_training_rows(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to `sample_size` rows deterministically using a seeded hash of `doc_id`.

    Prefiltering on the hash keeps about twice that many rows, so the final sort stays small at any scale.
    """
    sample_hash = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 1)
    candidates = df.where(
        sample_hash / 2.0**63 <= (2 * sample_size + 100) / max(df.count(), 1)
    )
    return candidates.orderBy(sample_hash, *df.columns).limit(sample_size)
