"""Jobs that measure posting volume and engagement. All times are UTC."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import activity, sketches, statistics
from postlytics.operators.ranking import with_global_rank, with_tiles
from postlytics.operators.tweets import prepare
from postlytics.sources.tables import read_stopwords, read_tweets


def date_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the date range covered by the posts."""
    return activity.date_range(read_tweets(spark, input_dir))


def posting_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the posts by hour of day, by month of year and by year."""
    return activity.posting_volume(read_tweets(spark, input_dir))


def posting_volume_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics, including quartiles, for hourly, monthly and yearly posting volume."""
    return activity.volume_statistics(posting_volume(spark, input_dir))


def time_histogram(spark: SparkSession, input_dir: str, bins: int = 10) -> DataFrame:
    """Build an equal-width histogram of post creation times, in epoch seconds."""
    return statistics.histogram(read_tweets(spark, input_dir), "created_at", bins)


def daily_volume_spikes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find days with more than three times the recent volume, and the top term for each."""
    return activity.volume_spikes(
        read_tweets(spark, input_dir), read_stopwords(spark, input_dir)
    )


def tweet_kinds_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down reposts, replies and other posts by year, with their hashtag, link and media usage."""
    return activity.tweet_kinds_by_year(read_tweets(spark, input_dir))


def frequent_entities(
    spark: SparkSession, input_dir: str, threshold: int = 10
) -> DataFrame:
    """Find hashtags, media, symbols and links that occur more than ``threshold`` times."""
    return activity.frequent_entities(read_tweets(spark, input_dir), threshold)


def describe_tweets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the working table's numeric columns."""
    return statistics.describe(prepare(read_tweets(spark, input_dir)))


def engagement_statistics(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str] = activity.ENGAGEMENT_COLUMNS,
) -> DataFrame:
    """Compute the exact count, mean, median, mode, min and max of reposts and likes."""
    return statistics.descriptive_stats(read_tweets(spark, input_dir), columns)


def quartile_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact upper bound of each quartile for reposts, likes and creation time."""
    columns = (*activity.ENGAGEMENT_COLUMNS, "created_at")
    return statistics.quartile_bounds(read_tweets(spark, input_dir), columns)


def retweet_quartile_buckets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign posts with a non-null repost count to four near-equal buckets, by ascending count."""
    retweet_counts = (
        read_tweets(spark, input_dir).select("id", "retweet_count").dropna()
    )
    return with_tiles(retweet_counts, ["retweet_count", "id"])


def most_retweeted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all posts by descending repost count."""
    posts = read_tweets(spark, input_dir).select(
        "id", "screen_name", "text", "retweet_count"
    )
    return with_global_rank(posts, "retweet_count", descending=True)


def account_engagement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each author's exact mean, median, mode, min and max of reposts per post."""
    return activity.account_engagement(read_tweets(spark, input_dir))


def top_tweets_per_account(
    spark: SparkSession, input_dir: str, top: int = 5
) -> DataFrame:
    """Return each author's ``top`` original posts by repost count."""
    return activity.top_tweets_per_account(read_tweets(spark, input_dir), top)


def approx_engagement_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each year's quartiles and 99th percentile of reposts and likes in a single pass."""
    return sketches.percentiles_by_year(
        read_tweets(spark, input_dir), activity.ENGAGEMENT_COLUMNS
    )


def approx_distinct_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct post, author and word counts per year and overall, for sizing other jobs."""
    return sketches.distinct_by_year(
        read_tweets(spark, input_dir), read_stopwords(spark, input_dir)
    )
