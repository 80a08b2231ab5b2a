"""Streaming aggregations, mostly backed by Spark's state store. They also work on batch DataFrames.

None uses a watermark, because tweets can arrive years late and must still be counted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions import dates, handles
from postlytics.functions.values import zero_if_negligible
from postlytics.operators.accounts import (
    extract_handle_occurrences,
    count_handle_occurrences,
)
from postlytics.operators.sentiment import with_sentiment
from postlytics.operators.terms import raw_token_counts, top_terms_per
from postlytics.operators.tweets import prepare

POST_COLUMNS = ("id", "user_id", "screen_name", "created_at", "full_text", "just_text")
RANKINGS_SCHEMA = "month string, rank int, term string, cnt bigint"
PERIOD_SUMS_SCHEMA = "period_start timestamp, scored bigint, negative bigint, total double, mean_sentiment double"


def deduplicate_posts(tweets_df: DataFrame) -> DataFrame:
    """Prepare and deduplicate tweets, keeping the first occurrence. The state stores hashes, not text."""
    # Prefix the text fields with their lengths so distinct tweets never serialize to the same string.
    text_columns = ("screen_name", "full_text", "just_text")
    length_exprs = (f"coalesce(octet_length({column}), -1)" for column in text_columns)
    concat_expr = f"concat_ws(':', id, user_id, unix_seconds(created_at), {', '.join([*length_exprs, *text_columns])})"
    digest_expr = f"unhex(sha2({concat_expr}, 256)) AS _digest"
    prepared_df = prepare(tweets_df, "user_id").selectExpr(*POST_COLUMNS, digest_expr)
    return (
        deduplicate_map_side(prepared_df, "_digest")
        .dropDuplicates(["_digest"])
        .select(*POST_COLUMNS)
    )


def deduplicate_map_side(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` already appeared in the same Arrow batch or the previous one.

    Streaming deduplication has no map-side step, so all duplicates of a row would be shuffled to one task.
    With this step, each input partition emits a hot key only once. It needs no shuffle or state store.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_keys = []
        for batch in batches:
            combined_keys = pa.concat_arrays([*previous_keys, batch[key]])
            row_indices = np.arange(len(combined_keys) - len(batch), len(combined_keys))
            yield batch.filter(
                pc.index_in(batch[key], combined_keys).to_numpy() == row_indices
            )
            previous_keys = [batch[key]]

    return df.mapInArrow(deduplicate_batches, df.schema)


def hourly_volume(tweets_df: DataFrame) -> DataFrame:
    """Count rows, retweets, replies and publicly addressed tweets per UTC hour."""
    text_col = F.col("text")
    hour_start = dates.epoch_to_timestamp(
        dates.period_number(F.col("created_at"), dates.HOUR) * dates.HOUR
    )
    return tweets_df.groupBy(hour_start.alias("hour_start")).agg(
        F.count("*").alias("tweet_count"),
        F.count_if(handles.is_retweet(text_col)).alias("retweets"),
        F.count_if(handles.is_reply(text_col)).alias("replies"),
        F.count_if(handles.is_public_address(text_col)).alias("public_posts"),
    )


def account_counters(tweets_df: DataFrame) -> DataFrame:
    """Compute the five profile counts for every valid handle, without applying thresholds."""
    occurrences_df = extract_handle_occurrences(tweets_df).filter(
        handles.is_valid_handle(F.col("handle"))
    )
    return count_handle_occurrences(
        occurrences_df.withColumnRenamed("handle", "screen_name"), ["screen_name"]
    )


def monthly_word_counts(tweets_df: DataFrame) -> DataFrame:
    """Count occurrences of each token, including stop words, per UTC calendar month."""
    counts_df = raw_token_counts(
        tweets_df.withColumn("month", dates.utc_month_number(F.col("created_at"))),
        ["month"],
    )
    return counts_df.withColumn("month", dates.month_label(F.col("month")))


def update_rankings(
    updated_counts_df: DataFrame, rankings_df: DataFrame, n: int
) -> DataFrame:
    """Recompute each month's top ``n`` tokens from the updated counts and the existing rankings.

    Counts only increase, so an unranked token whose count is unchanged cannot enter the top ``n``.
    """
    candidates_df = top_terms_per(updated_counts_df, "month", n).unionByName(
        rankings_df
    )
    latest_counts_df = candidates_df.groupBy("month", "term").agg(
        F.expr("max(cnt) AS cnt")
    )
    return top_terms_per(latest_counts_df, "month", n)


def update_period_sums(
    batch_df: DataFrame, lexicon_df: DataFrame, existing_df: DataFrame, days: int = 7
) -> DataFrame:
    """Return updated :data:`PERIOD_SUMS_SCHEMA` rows for each sliding window affected by a micro-batch.

    Windows span ``days`` days and start at midnight UTC. The micro-batch is a static DataFrame here,
    so it can be joined to a lexicon of any size.
    """
    day_col = dates.period_number(F.col("created_at"), dates.DAY).alias("day")
    daily_df = (
        with_sentiment(batch_df, lexicon_df)
        .filter("sentiment IS NOT NULL")
        .groupBy(day_col)
        .agg(
            F.expr("count(*) AS scored"),
            F.expr("count_if(sentiment < 0) AS negative"),
            F.expr("sum(sentiment) AS total"),
        )
    )
    increments_df = daily_df.withColumn(
        "day", F.expr(f"explode(sequence(day - {days - 1}, day))")
    )
    return (
        increments_df.withColumn(
            "period_start", dates.epoch_to_timestamp(F.col("day") * dates.DAY)
        )
        .unionByName(existing_df, allowMissingColumns=True)
        .groupBy("period_start")
        .agg(
            *(F.sum(name).alias(name) for name in ("scored", "negative", "total")),
            F.count("day").alias("news"),
        )
        .filter("news > 0")
        .drop("news")
        .withColumn("mean_sentiment", zero_if_negligible(F.expr("total / scored")))
    )


def latest_counters(updates_df: DataFrame) -> DataFrame:
    """Return each tweet's latest engagement counts and its retweet growth since the earliest fetch."""
    return updates_df.groupBy("id").agg(
        F.expr("min(fetched_at) AS first_fetched_at"),
        F.expr("max(fetched_at) AS last_fetched_at"),
        F.expr("max_by(retweet_count, fetched_at) AS retweet_count"),
        F.expr("max_by(favorite_count, fetched_at) AS favorite_count"),
        F.expr(
            "max_by(retweet_count, fetched_at) - min_by(retweet_count, fetched_at) AS retweet_growth"
        ),
    )
