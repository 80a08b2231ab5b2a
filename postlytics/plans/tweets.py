"""Jobs that flatten, profile and filter tweets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from postlytics.operators import statistics, tweets
from postlytics.operators.activity import ENGAGEMENT_COLUMNS
from postlytics.operators.ranking import with_row_number
from postlytics.sources.schemas import PROFILES, SchemaError
from postlytics.sources.tables import (
    register_temp_views,
    read_with_inferred_schema,
    read_tweets,
)

_PROFILE_COUNTS = [
    field.name for field in PROFILES if isinstance(field.dataType, IntegralType)
]

_NAMES_BY_HANDLE_SQL = """
    SELECT screen_names AS screen_name, names AS name, count(*) AS cnt
    FROM name JOIN screen_name USING (number)
    GROUP BY screen_names, names"""


def prepare_tweets(
    spark: SparkSession, input_dir: str, year: int | None = None
) -> DataFrame:
    """Build the flattened tweets table, with parsed timestamps and each tweet's display text.

    Registers the temp views ``raw_tweets`` and ``prepared_tweets``. If ``year`` is set, only that year is prepared.
    """
    raw_df = read_tweets(spark, input_dir)
    prepared_df = tweets.prepare(
        raw_df if year is None else tweets.tweets_in_year(raw_df, year)
    )
    register_temp_views(raw_tweets=raw_df, prepared_tweets=prepared_df)
    return prepared_df


def preview_tweets(spark: SparkSession, input_dir: str, rows: int = 25) -> DataFrame:
    """Return the first ``rows`` tweets, to check the display text against the full text."""
    prepared_df = tweets.prepare(read_tweets(spark, input_dir))
    return tweets.preview(
        prepared_df.select("id", "screen_name", "created_at", "full_text", "just_text"),
        rows,
    )


def column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the type and completeness of every column in the tweet files' inferred schema."""
    return statistics.column_profile(
        read_with_inferred_schema(spark, input_dir, "tweets")
    )


def converted_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each column's type and completeness before and after converting IDs, timestamps and ranges."""
    return statistics.compare_column_profiles(
        read_with_inferred_schema(spark, input_dir, "tweets"),
        tweets.column_conversions(),
    )


def column_report(
    spark: SparkSession,
    input_dir: str,
    table: str | None = None,
    columns: Sequence[str] = (),
    threshold: int | None = None,
) -> DataFrame:
    """Report summary statistics, quartile bounds and values above a threshold for a table's integer columns.

    ``columns`` defaults to all integer columns in the table. If ``table`` is omitted, the report covers
    the count columns of ``tweet_user`` and the engagement columns of ``tweet_updates``. ``threshold``
    defaults to 10, or to 5 for ``tweet_user`` in that default report.
    """
    if table is None:
        if columns:
            raise SchemaError("Name the table whose columns are wanted.")
        account_threshold = 5 if threshold is None else threshold
        account_report_df = column_report(
            spark, input_dir, "tweet_user", _PROFILE_COUNTS, account_threshold
        )
        return account_report_df.union(
            column_report(
                spark, input_dir, "tweet_updates", ENGAGEMENT_COLUMNS, threshold
            )
        )
    threshold = 10 if threshold is None else threshold
    df = read_with_inferred_schema(spark, input_dir, table)
    integer_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    if invalid_columns := sorted(set(columns) - set(integer_columns)):
        raise SchemaError(
            f"Table '{table}' has no integer column {', '.join(invalid_columns)}."
        )
    report_df = statistics.column_report(
        df, sorted(set(columns or integer_columns)), threshold
    )
    return report_df.select(
        F.lit(table).alias("table_name"),
        F.col("measure").alias("column_name"),
        "stat",
        "value",
        "cnt",
    )


def entity_sql_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register entities and mentions as temp views, and count mentions by handle and display name.

    The views are ``entities``, ``user_mentions``, ``name`` and ``screen_name``. The last two have one row per
    mention and share the join key ``number``.
    """
    raw_df = read_tweets(spark, input_dir)
    mentions_df, _ = with_row_number(
        tweets.numbered_mentions(raw_df).select("screen_name", "name"), "position"
    )
    register_temp_views(
        entities=tweets.flatten_entities(raw_df),
        user_mentions=tweets.mention_arrays(raw_df),
        name=mentions_df.selectExpr("position + 1 AS number", "name AS names"),
        screen_name=mentions_df.selectExpr(
            "position + 1 AS number", "screen_name AS screen_names"
        ),
    )
    return spark.sql(_NAMES_BY_HANDLE_SQL)


def flatten_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten each tweet's hashtags, media, symbols, URLs and mentions into top-level columns."""
    return tweets.flatten_entities(read_tweets(spark, input_dir))


def mention_arrays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return arrays of mentioned IDs, names and handles for each tweet that has mentions."""
    return tweets.mention_arrays(read_tweets(spark, input_dir))


def numbered_mentions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per mention, with its position in the tweet."""
    return tweets.numbered_mentions(read_tweets(spark, input_dir))


def normalize_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return reply and quote IDs at full 64-bit precision, with missing values normalized to null."""
    return tweets.normalize_ids(read_tweets(spark, input_dir))


def public_tweets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return tweets that publicly address an account, along with that account."""
    return tweets.public_tweets(read_tweets(spark, input_dir))


def reply_tweets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return tweets that start as a reply, along with every handle in their text."""
    return tweets.reply_tweets(read_tweets(spark, input_dir))


def retweets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return retweets, along with the retweeted account."""
    return tweets.retweets(read_tweets(spark, input_dir))
