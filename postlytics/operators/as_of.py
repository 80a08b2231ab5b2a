"""A skew-resistant as-of join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions import dates
from postlytics.operators.joins import lookup_join
from postlytics.sources.workspace import materialize


def as_of_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Match each left row to the latest right row with the same key, at or before its timestamp.

    Both inputs need ``key`` and ``created_at`` (epoch seconds). The match's ``created_at`` and ``value``
    are added as the ``offer`` struct, with ties broken by highest value. ``offer`` is null if there is no
    match or the key is null. ``left`` is scanned more than once.

    Rows are pre-aggregated per second and windowed per day, and a second window forward-fills across days.
    Window partition sizes are therefore bounded by the time range, regardless of key skew.
    """
    query_times = left.filter("key IS NOT NULL").select("key", "created_at")
    candidates = lookup_join(
        right, query_times.select("key").distinct(), "key", "left_semi"
    )
    events = candidates.selectExpr(
        "key", "created_at", "struct(created_at, value) AS offer"
    ).unionByName(
        query_times.withColumn("asked", F.lit(True)), allowMissingColumns=True
    )
    per_second = materialize(
        events.groupBy(
            "key", "created_at", dates.utc_day(F.col("created_at")).alias("day")
        ).agg(F.max("offer").alias("offer"), F.max("asked").alias("asked"))
    )
    prior_days_window = (
        Window.partitionBy("key")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_day = per_second.groupBy("key", "day").agg(F.max("offer").alias("offer"))
    prior_days = per_day.select(
        "key", "day", F.max("offer").over(prior_days_window).alias("carried")
    )
    same_day = F.max("offer").over(
        Window.partitionBy("key", "day").orderBy("created_at")
    )
    latest = per_second.join(prior_days, ["key", "day"]).withColumn(
        "offer", F.coalesce(same_day, "carried")
    )

    join_key = F.struct("key", "created_at").alias("_moment")
    matches = latest.filter("asked").select(join_key, "offer")
    return lookup_join(left.select("*", join_key), matches, "_moment", "left").drop(
        "_moment"
    )
