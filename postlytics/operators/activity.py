"""Posting volume over time, breakdowns by kind of post, and engagement metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions import dates, handles
from postlytics.operators import statistics
from postlytics.operators.joins import lookup_join
from postlytics.operators.ranking import top_per_group
from postlytics.operators.terms import token_counts
from postlytics.sources.workspace import materialize

ENGAGEMENT_COLUMNS = ("retweet_count", "favorite_count")


def date_range(tweets: DataFrame) -> DataFrame:
    """Return the timestamps of the earliest and latest posts."""
    return tweets.agg(
        dates.epoch_to_timestamp(F.min("created_at")).alias("start_date"),
        dates.epoch_to_timestamp(F.max("created_at")).alias("end_date"),
    )


def posting_volume(tweets: DataFrame) -> DataFrame:
    """Count rows per ``bucket`` for each ``grain``: hour of day, month of year and year, in UTC."""
    # Pre-aggregate by hour so date parts are computed for only a few thousand rows per year.
    hour_start = dates.period_number(F.col("created_at"), dates.HOUR) * dates.HOUR
    hourly_counts = tweets.groupBy(hour_start.alias("hour_start")).count()
    buckets = [
        part.alias(grain)
        for grain, part in dates.date_parts(F.col("hour_start")).items()
    ]
    return (
        hourly_counts.unpivot("count", buckets, "grain", "bucket")
        .groupBy("grain", "bucket")
        .agg(F.sum("count").alias("cnt"))
        .orderBy("grain", "bucket")
    )


def volume_statistics(volume: DataFrame) -> DataFrame:
    """Compute descriptive statistics and quartile bounds for each grain of :func:`posting_volume`."""
    quantile_positions = statistics.MEDIAN | statistics.QUARTILE_ENDS
    summary = statistics.summarize(volume, "cnt", ["grain"], quantile_positions)
    stats = (*statistics.STATS, *statistics.QUARTILE_ENDS)
    return statistics.unpivot_stats(summary, ["grain"], stats).filter(
        "value IS NOT NULL"
    )


def tweet_kinds_by_year(tweets: DataFrame) -> DataFrame:
    """Count posts per year and kind, with their share of the year and how many contain each entity type."""
    entity_paths = {
        "with_hashtags": "hashtags",
        "with_media": "media",
        "with_urls": "urls",
        "with_mentions": "user_mentions.id",
    }
    count_exprs = (
        F.expr(f"count_if(size(entities.{path}) > 0) AS {name}")
        for name, path in entity_paths.items()
    )
    counts = tweets.groupBy(
        dates.utc_year(F.col("created_at")).alias("year"),
        handles.tweet_kind(F.col("text")).alias("kind"),
    ).agg(F.count("*").alias("cnt"), *count_exprs)
    share = F.col("cnt") / F.sum("cnt").over(Window.partitionBy("year"))
    return counts.select("year", "kind", "cnt", share.alias("share"), *entity_paths)


def frequent_entities(tweets: DataFrame, threshold: int = 10) -> DataFrame:
    """Return the hashtags, media, symbols and URLs that occur more than ``threshold`` times."""
    kinds = ["hashtags", "media", "symbols", "urls"]
    entities = (
        tweets.select(*(f"entities.{kind}" for kind in kinds))
        .unpivot([], kinds, "kind", "values")
        .selectExpr("kind", "explode(values) AS value")
        .filter("value IS NOT NULL")
    )
    return statistics.counts_above(entities, ["kind", "value"], threshold)


def volume_spikes(
    tweets: DataFrame,
    stopwords: DataFrame,
    lookback_days: int = 28,
    factor: int = 3,
    threshold: int = 5,
) -> DataFrame:
    """Find days whose row count exceeds both ``threshold`` and ``factor`` times the trailing daily mean.

    The mean covers the preceding ``lookback_days`` days. Only posts from spike days are tokenised to find
    each day's ``top_term``.
    """
    with_day = tweets.withColumn("day", dates.utc_day(F.col("created_at")))
    spikes = materialize(
        with_day.groupBy("day")
        .count()
        .withColumn("age", F.expr(f"explode(sequence(0, {lookback_days}))"))
        .groupBy(F.expr("date_add(day, age) AS day"))
        .agg(
            F.expr("sum(if(age = 0, count, 0)) AS cnt"),
            F.expr("sum(if(age > 0, count, 0)) AS prior_cnt"),
        )
        .filter(f"cnt > {threshold} AND {lookback_days} * cnt > {factor} * prior_cnt")
    )
    spike_tweets = lookup_join(
        with_day, spikes.select("day"), "day", "left_semi", size=spikes.count()
    )
    top_terms = top_per_group(
        token_counts(spike_tweets, stopwords, ["day"]),
        ["day"],
        [F.desc("cnt"), "term"],
        1,
    )
    return spikes.join(top_terms.selectExpr("day", "term AS top_term"), "day", "left")


def account_engagement(tweets: DataFrame) -> DataFrame:
    """Compute the exact mean, upper median, mode, minimum and maximum of ``retweet_count`` per author."""
    return statistics.summarize(tweets, "retweet_count", ["user_id"]).selectExpr(
        "user_id",
        "row_count AS tweet_count",
        "count AS counted",
        *(
            f"{stat} AS {stat}_retweets"
            for stat in ("mean", "median", "mode", "min", "max")
        ),
    )


def top_tweets_per_account(tweets: DataFrame, n: int = 5) -> DataFrame:
    """Return each author's ``n`` most retweeted posts.

    Retweets are excluded because their counts belong to the original post.
    """
    posts = (
        tweets.filter(
            F.col("retweet_count").isNotNull() & ~handles.is_retweet(F.col("text"))
        )
        .groupBy("user_id", "id")
        .agg(F.max("retweet_count").alias("retweet_count"))
    )
    top_posts = top_per_group(posts, ["user_id"], [F.desc("retweet_count"), "id"], n)
    return top_posts.select("user_id", "rank", "id", "retweet_count")
