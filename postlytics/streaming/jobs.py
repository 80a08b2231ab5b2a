"""Streaming jobs. Each maintains a table in ``output_dir`` and returns it when its stream stops.

Late data is always included, and restarting a job on the same ``output_dir`` neither loses nor
duplicates rows. Results do not depend on input order or micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators.terms import without_stopwords
from postlytics.sources.tables import read_lexicon, read_stopwords
from postlytics.sources.workspace import output_folder
from postlytics.streaming import aggregates, replies, sessions
from postlytics.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream_to_table,
)
from postlytics.streaming.table import StreamTable

TERMS_PER_MONTH = 20


def stream_tweet_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate incoming tweets and append them to a prepared table."""
    deduplicated_df = aggregates.deduplicate_posts(
        read_stream(spark, input_dir, "tweets", pace)
    )
    folder = output_folder(spark, output_dir) / "posts"
    return run_stream_to_table(
        StreamTable(folder, deduplicated_df.schema), deduplicated_df, pace
    )


def stream_hourly_volume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly counts of tweets, retweets, replies and publicly addressed tweets."""
    hourly_df = aggregates.hourly_volume(read_stream(spark, input_dir, "tweets", pace))
    folder = output_folder(spark, output_dir) / "hourly_volume"
    return run_stream_to_table(
        StreamTable(folder, hourly_df.schema, ["hour_start"]), hourly_df, pace
    )


def stream_account_counters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain per-handle counts of tweets, retweets, publicly addressed tweets, mentions and replies."""
    counters_df = aggregates.account_counters(
        read_stream(spark, input_dir, "tweets", pace)
    )
    folder = output_folder(spark, output_dir) / "account_counters"
    return run_stream_to_table(
        StreamTable(folder, counters_df.schema, ["screen_name"]), counters_df, pace
    )


def stream_monthly_top_terms(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the 20 most frequent terms for each calendar month."""
    folder = output_folder(spark, output_dir)
    table = StreamTable(
        folder / "monthly_top_terms", aggregates.RANKINGS_SCHEMA, ["month", "rank"]
    )
    counts_df = aggregates.monthly_word_counts(
        read_stream(spark, input_dir, "tweets", pace)
    )

    def rerank_terms(updated_counts_df: DataFrame, _batch_id: int) -> DataFrame:
        term_counts_df = without_stopwords(
            updated_counts_df, read_stopwords(spark, input_dir)
        )
        return aggregates.update_rankings(term_counts_df, table.read(), TERMS_PER_MONTH)

    return run_stream_to_table(table, counts_df, pace, rerank_terms)


def stream_weekly_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain mean sentiment over seven-day windows that slide by one day."""
    folder = output_folder(spark, output_dir)
    table = StreamTable(
        folder / "weekly_sentiment", aggregates.PERIOD_SUMS_SCHEMA, ["period_start"]
    )
    tweets_df = read_stream(spark, input_dir, "tweets", pace).select(
        "created_at", "text", "display_text_range"
    )

    def update_windows(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        return aggregates.update_period_sums(
            batch_df, read_lexicon(spark, input_dir), table.read()
        )

    return run_stream_to_table(table, tweets_df, pace, update_windows).drop("total")


def stream_latest_counters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each refetched tweet's latest engagement counts and retweet growth, regardless of arrival order."""
    counters_df = aggregates.latest_counters(
        read_stream(spark, input_dir, "tweet_updates", pace)
    )
    folder = output_folder(spark, output_dir) / "latest_counters"
    return run_stream_to_table(
        StreamTable(folder, counters_df.schema, ["id"]), counters_df, pace
    )


def stream_posting_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each author's tweets, starting a new session after more than 30 minutes of inactivity."""
    table = sessions.session_table(
        output_folder(spark, output_dir) / "posting_sessions"
    )
    tweets_df = read_stream(spark, input_dir, "tweets", pace).select(
        "user_id", "created_at"
    )
    return run_stream_to_table(
        table, tweets_df, pace, sessions.SessionTracker(table).changes
    )


def stream_reply_matches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join replies posted within a day to their parent tweets, appending each match once both have arrived."""
    matcher = replies.ReplyMatcher(output_folder(spark, output_dir) / "reply_matches")
    tweets_df = read_stream(spark, input_dir, "tweets", pace).select(
        *replies.POST_COLUMNS
    )
    return run_stream_to_table(matcher.matches, tweets_df, pace, matcher.changes)
