"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlytics.sources import schemas
from postlytics.sources.locations import Location

SCHEMAS: dict[str, StructType] = {
    "tweets": schemas.TWEETS,
    "tweet_updates": schemas.TWEET_UPDATES,
    "tweet_user": schemas.PROFILES,
    "tweet_ratings": schemas.RATINGS,
    "stopwords": schemas.STOPWORDS,
    "sentiment_lexicon": schemas.LEXICON,
}

# Spark's minimum file split size under the default configuration.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def table_location(spark: SparkSession, input_dir: str, table: str) -> Location:
    """Return the table's location in the input directory."""
    return Location(spark, str(input_dir)) / f"{table}.parquet"


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, to avoid reading Parquet footers during planning."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        table_location(spark, input_dir, table).path
    )


def read_with_inferred_schema(
    spark: SparkSession, input_dir: str, table: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, to inspect their actual columns."""
    return spark.read.parquet(table_location(spark, input_dir, table).path)


def read_tweets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw tweets, with one row for each time a tweet was collected."""
    return read_table(spark, input_dir, "tweets")


def read_tweets_repartitioned(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the tweets, repartitioning if the table is too small for its scan to use all cores."""
    tweets_df = read_tweets(spark, input_dir)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        table_location(spark, input_dir, "tweets").size()
        < parallelism * _SMALLEST_SPLIT_BYTES / 2
    )
    return tweets_df.repartition(parallelism) if is_small else tweets_df


def read_updates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the refetched tweets, each with its ``fetched_at`` timestamp."""
    return read_table(spark, input_dir, "tweet_updates")


def read_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the account profiles from an earlier ingestion run."""
    return read_table(spark, input_dir, "tweet_user")


def read_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the manual sentiment ratings of tweets."""
    return read_table(spark, input_dir, "tweet_ratings")


def read_stopwords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the stop words to exclude from term counts."""
    return read_table(spark, input_dir, "stopwords")


def read_corpus(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the tweets and stop words, the two inputs to every word count."""
    return read_tweets_repartitioned(spark, input_dir), read_stopwords(spark, input_dir)


def read_lexicon(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the sentiment lexicon: each word's polarity and the multiplier it applies to the next word."""
    return read_table(spark, input_dir, "sentiment_lexicon")


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives the optimiser an accurate size estimate."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def register_temp_views(**tables: DataFrame) -> None:
    """Register each DataFrame as a temp view named after its keyword, replacing any existing view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def input_fingerprint(spark: SparkSession, input_dir: str, *tables: str) -> str:
    """Hash the path, size and modification time of the tables' files, to detect input changes on restart."""
    paths = [table_location(spark, input_dir, table).path for table in tables]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"
