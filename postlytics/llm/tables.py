"""Readers for the tables in a corpus directory. Each returns all columns of its table."""

from pyspark.sql import DataFrame, SparkSession

from postlytics.sources.tables import read_with_inferred_schema


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id``, ``text``, ``source`` and, where known, ``lang``."""
    return read_with_inferred_schema(spark, input_dir, "documents")


def read_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the benchmark questions (``item_id``, ``text``) that must be excluded from training data."""
    return read_with_inferred_schema(spark, input_dir, "benchmark")


def read_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the embeddings: ``vec_id``, ``embedding`` and the ``label`` that groups them for comparison."""
    return read_with_inferred_schema(spark, input_dir, "embeddings")
