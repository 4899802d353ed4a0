"""Read documents from a data folder's landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.documents.parsing import loadable, parse_documents
from scorebook.sources.export import DataFolder
from scorebook.sources.landings import get_current_files


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently landed version of each document."""
    return get_current_files(DataFolder(spark, data_dir).landings)


def read_loadable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest landed files and return the documents eligible for loading."""
    return loadable(parse_documents(read_landed_files(spark, data_dir)))
