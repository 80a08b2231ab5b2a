"""Single-pass approximate aggregations that shuffle only fixed-size, mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions import dates
from postlytics.operators.terms import tokens
from postlytics.operators.value_counts import ValueCounts

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14

# Global sketches are first merged in this many groups, so that no single task receives them all.
_MERGE_GROUPS = 256


def distinct_by_year(tweets: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Estimate distinct post, author and token counts per year and overall (period ``all``)."""
    tweets_with_year = tweets.withColumn("year", dates.utc_year(F.col("created_at")))
    tweet_sketches = tweets_with_year.groupBy("year").agg(
        F.hll_sketch_agg("id", _REGISTER_BITS).alias("posts"),
        F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("authors"),
    )
    term_sketches = (
        tokens(tweets_with_year, stopwords, ["year"])
        .groupBy("year")
        .agg(F.hll_sketch_agg("term", _REGISTER_BITS).alias("terms"))
    )
    # Merge the yearly sketches to get the overall estimates without a second pass.
    period_sketches = tweet_sketches.unionByName(
        term_sketches, allowMissingColumns=True
    ).withColumn("period", F.expr("explode(array(format_string('%04d', year), 'all'))"))
    default_total_row = tweets.sparkSession.sql("SELECT 'all' AS period")
    estimates = (
        F.expr(f"hll_sketch_estimate(hll_union_agg({name}, true)) AS {name}")
        for name in ("posts", "authors", "terms")
    )
    return (
        period_sketches.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(*estimates)
    )


def percentiles_by_year(
    tweets: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75, 99),
) -> DataFrame:
    """Compute the percentiles and non-null count of each column per year.

    Counter columns have low cardinality, so value counts are as compact as a sketch and keep 64-bit precision.
    """
    values = (
        tweets.withColumn("year", dates.utc_year(F.col("created_at")))
        .unpivot("year", list(columns), "measure", "value")
        .filter("value IS NOT NULL")
    )
    rank_exprs = {
        f"p{percent}": f"greatest((total * {percent} + 99) div 100, 1)"
        for percent in percentiles
    }
    order_stats = ValueCounts.of(values, "value", ["year", "measure"]).summary(
        rank_exprs, "sum(n) AS cnt"
    )
    return order_stats.unpivot(
        ["year", "measure", "cnt"], list(rank_exprs), "place", "estimate"
    ).selectExpr(
        "year", "measure", "int(substr(place, 2)) AS percentile", "cnt", "estimate"
    )


def frequent_terms(
    tweets: DataFrame, stopwords: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Return every token with a relative frequency of at least ``min_support``, and none below half of it.

    The sketch's error is at most ``3.5 * total / num_counters``. It is sized to keep the relative error
    within a quarter of ``min_support``, so a threshold of ``0.75 * min_support`` separates the two cases.
    """
    num_counters = math.ceil(4 * 3.5 / min_support)
    max_candidates = math.ceil(2 / min_support)
    return (
        tokens(tweets, stopwords)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {num_counters}) AS sketch"),
            F.expr("count(*) AS total"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.expr("sum(total) AS total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_candidates})) AS (term, estimate)",
            "total",
        )
        .filter(F.col("estimate") >= F.col("total") * (0.75 * min_support))
    )


def mention_audience(tweets: DataFrame) -> DataFrame:
    """Compute the exact mention count and approximate distinct author count per mentioned handle."""
    return (
        tweets.selectExpr(
            "user_id", "explode(entities.user_mentions.screen_name) AS screen_name"
        )
        .filter("screen_name IS NOT NULL")
        .groupBy("screen_name")
        .agg(
            F.count("*").alias("mention_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _REGISTER_BITS)).alias(
                "authors"
            ),
        )
        .withColumn("authors", F.least("authors", "mention_count"))
    )
