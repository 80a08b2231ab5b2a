"""Tests for joins with skewed keys on both sides."""

from pyspark.sql import functions as F

from postlytics import limits
from postlytics.operators.joins import grid_join
from postlytics.operators.network import reply_delays
from postlytics.streaming.replies import POSTS_SCHEMA, reply_matches
from tests.compare import collect_sorted_rows


def make_keyed_df(spark, id_column, num_rows, key_expr):
    return spark.range(num_rows, numPartitions=8).selectExpr(
        f"{key_expr} AS key", f"id AS {id_column}"
    )


def test_grid_join_matches_standard_join(spark, at_any_size, full_shuffles):
    left = make_keyed_df(
        spark, "a", 90, "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN id END"
    )
    right = make_keyed_df(
        spark,
        "b",
        70,
        "CASE id % 5 WHEN 0 THEN 1 WHEN 1 THEN 6 WHEN 3 THEN NULL ELSE id END",
    )
    left = left.union(left.filter("a < 9"))
    assert collect_sorted_rows(grid_join(left, right, "key")) == collect_sorted_rows(
        left.join(right, "key")
    )
    assert grid_join(left, right.limit(0), "key").count() == 0


def test_hot_key_on_either_side_is_distributed_across_tasks(
    spark, monkeypatch, full_shuffles
):
    monkeypatch.setattr(limits, "ROWS_PER_KEY_SLICE", 100)
    for n_left, n_right in [(2, 800), (800, 2), (800, 800)]:
        joined = grid_join(
            make_keyed_df(spark, "a", n_left, "id * 0"),
            make_keyed_df(spark, "b", n_right, "id * 0"),
            "key",
        )
        rows_per_task = [
            count
            for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(rows_per_task) == n_left * n_right >= 2 * max(rows_per_task)


def test_replies_join_to_all_posts_sharing_a_hot_id(spark, as_if_huge, full_shuffles):
    parents = [(1, user, 10 * user, None) for user in range(20)]
    replies = [(100 + n, 50, 10 * n, 1) for n in range(20)]
    posts = spark.createDataFrame(parents + replies, POSTS_SCHEMA)
    assert sorted(reply_matches(posts, posts).collect()) == [
        (100 + n, 50, 1, user, 10 * (n - user))
        for n in range(20)
        for user in range(n + 1)
    ]
    assert sorted(reply_delays(posts).collect()) == [
        (user, 20 - user, 0, (20 - user) // 2 * 10, (19 - user) * 10)
        for user in range(20)
    ]
