"""Sessionize posts by author, with support for arbitrarily late data.

Spark's session windows need a watermark, which drops late rows, and they sort each author's rows in
one task. Instead, posts are pre-aggregated into time buckets as wide as the session gap. A bucket cannot
span two sessions, and the number of buckets per author is bounded by the time range, regardless of volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions import dates
from postlytics.operators.joins import lookup_join
from postlytics.sources.locations import Location
from postlytics.sources.workspace import LoopState
from postlytics.streaming.table import DELETED, StreamTable

SESSIONS_SCHEMA = (
    "user_id bigint, session_start timestamp, session_end timestamp, tweet_count bigint"
)
SESSION_KEY = ("user_id", "session_start")
SESSION_GAP_SECONDS = 1_800


def sessionize(tweets: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Group each author's posts into sessions where consecutive posts are at most ``gap`` seconds apart."""
    buckets = tweets.groupBy(
        "user_id", dates.period_number(F.col("created_at"), gap)
    ).agg(
        dates.epoch_to_timestamp(F.min("created_at")).alias("session_start"),
        dates.epoch_to_timestamp(F.max("created_at")).alias("session_end"),
        F.count("*").alias("tweet_count"),
    )
    return merge_intervals(buckets, gap)


def merge_intervals(intervals: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge each author's intervals that overlap or are at most ``gap`` seconds apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = F.unix_seconds("session_start") - F.unix_seconds(prev_max_end)
    return (
        intervals.withColumn("_after_break", idle_seconds > gap)
        .withColumn("_session", F.count_if("_after_break").over(user_window))
        .groupBy("user_id", "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("tweet_count").alias("tweet_count"),
        )
        .drop("_session")
    )


def session_table(folder: Location) -> StreamTable:
    """Return the session table, clustered by start day. Sessions ending after the next day are never pruned."""
    first_day = _day(F.col("session_start"))
    last_day = _day(F.col("session_end"))
    return StreamTable(
        folder,
        SESSIONS_SCHEMA,
        SESSION_KEY,
        zone=F.when(last_day <= first_day + 1, first_day),
    )


class SessionTracker:
    """Computes the changes to a :func:`session_table` for each batch of posts."""

    def __init__(self, table: StreamTable, gap: int = SESSION_GAP_SECONDS) -> None:
        self._table, self._gap = table, gap
        self._arrived = LoopState()
        self._touched = LoopState()

    def changes(self, batch: DataFrame, _batch_id: int) -> DataFrame:
        """Return only upserts for new or updated sessions and tombstones for those merged into another."""
        if self._table.is_empty():
            return sessionize(batch, self._gap).withColumn(DELETED, F.lit(False))
        new_sessions = self._arrived.advance(sessionize(batch, self._gap))
        gap = F.expr(f"INTERVAL {self._gap} SECONDS")
        earliest = F.col("session_start") - gap
        latest = F.col("session_end") + gap
        merge_bounds = new_sessions.select(
            _author_days(earliest, latest),
            earliest.alias("earliest"),
            latest.alias("latest"),
        )

        def filter_affected(stored: DataFrame) -> DataFrame:
            by_day = stored.select(
                "*", _author_days(F.col("session_start"), F.col("session_end"))
            )
            candidates = lookup_join(
                by_day, merge_bounds, "author_day", size=merge_bounds.count()
            )
            overlapping = candidates.filter(
                "session_end >= earliest AND session_start <= latest"
            )
            return overlapping.select(*stored.columns).distinct()

        start_days = merge_bounds.selectExpr(
            "explode(array(author_day.day - 1, author_day.day))"
        )
        affected = self._touched.advance(self._table.read(filter_affected, start_days))
        merged = merge_intervals(new_sessions.unionByName(affected), self._gap)
        tombstones = affected.join(merged, list(SESSION_KEY), "left_anti").withColumn(
            DELETED, F.lit(True)
        )
        return merged.withColumn(DELETED, F.lit(False)).unionByName(tombstones)


def _day(timestamp: Column) -> Column:
    return dates.period_number(F.unix_seconds(timestamp), dates.DAY)


def _author_days(start: Column, end: Column) -> Column:
    days = F.sequence(_day(start), _day(end))
    return F.explode(
        F.transform(days, lambda day: F.struct("user_id", day.alias("day")))
    ).alias("author_day")
