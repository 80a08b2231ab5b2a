"""Compare the generic operators with NumPy, pandas and Spark's built-in single-task equivalents."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postlytics import limits
from postlytics.operators import statistics, value_counts
from postlytics.operators.joins import (
    find_hot_keys,
    lookup_join,
    salted_join,
    with_salt,
)
from postlytics.operators.ranking import with_global_rank, with_position, with_tiles
from postlytics.sources.tables import create_small_table
from tests.compare import collect_sorted_rows


def make_single_column_df(spark, values, data_type="bigint"):
    return create_small_table(spark, [(value,) for value in values], f"x {data_type}")


def test_descriptive_stats_truncates_mean_and_uses_upper_median(spark, at_any_size):
    values = [1, 2, 2, 5, 7, 10, None]
    df = make_single_column_df(spark, values).withColumn("minus", -F.col("x"))
    actual = {
        row[:2]: row.value
        for row in statistics.descriptive_stats(df, ["x", "minus"]).collect()
    }
    stats = ["COUNT", "MEAN", "MEDIAN", "MODE", "MIN", "MAX"]
    assert [actual["x", stat] for stat in stats] == [6, 4, 5, 2, 1, 10]
    assert [actual["minus", stat] for stat in stats] == [6, -4, -2, -2, -10, -1]


def test_summarize_treats_null_key_as_regular_group(spark, at_any_size):
    df = create_small_table(
        spark,
        [(None, 4), (None, 2**50), (None, -9), ("a", None)],
        "key string, x bigint",
    )
    summary_df = statistics.summarize(df, "x", ["key"]).select(
        "key", "row_count", "count", "median"
    )
    assert collect_sorted_rows(summary_df) == [("a", 1, 0, None), (None, 3, 3, 4)]


@pytest.mark.parametrize(
    ("n", "bounds"), [(10, [3, 6, 8, 10]), (3, [1, 2, 3]), (0, [])]
)
def test_quartile_bounds_returns_last_value_of_each_tile(spark, n, bounds):
    actual_df = statistics.quartile_bounds(
        make_single_column_df(spark, range(1, n + 1)), ["x"]
    ).orderBy("tile")
    assert [row.last_val for row in actual_df.collect()] == bounds


def test_describe_matches_pandas(spark, at_any_size):
    rng = random.Random(1)
    values = [
        (rng.choice([None, rng.randrange(9)]), rng.gauss(0, 1e6), "a")
        for _ in range(102)
    ]
    df = create_small_table(spark, values, "few bigint, wide double, label string")
    actual_pdf = (
        statistics.describe(df).toPandas().set_index("column_name").sort_index()
    )
    np.testing.assert_allclose(actual_pdf, df.toPandas().describe().T, rtol=1e-12)


@pytest.fixture
def stored_ranges(monkeypatch):
    """Record each DataFrame the order statistic search materializes, with windows limited to 100 values."""
    materialized_dfs = []
    original_materialize = value_counts.materialize

    def materialize_and_record(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(limits, "WINDOW_ROWS", 100)
    monkeypatch.setattr(value_counts, "materialize", materialize_and_record)
    return materialized_dfs


def test_range_search_refines_only_large_groups_and_shrinks_each_level(
    spark, stored_ranges
):
    large_group_df = spark.range(20_000).selectExpr(
        "-1L AS key", "if(id = 0, 1000000000000000L, id) AS x"
    )
    df = large_group_df.union(spark.range(20_000).selectExpr("id % 1000", "id"))
    medians = dict(
        statistics.summarize(df, "x", ["key"]).select("key", "median").collect()
    )
    assert medians == {-1: 10_001} | {key: 10_000 + key for key in range(1_000)}
    levels = [level_df.collect() for level_df in stored_ranges[1:]]
    assert [(row.group.key, row.size) for (row,) in levels] == [
        (-1, 20_000),
        (-1, 19_999),
        (-1, 2),
    ]


def test_describe_does_not_materialize_all_values(spark, stored_ranges):
    assert statistics.describe(spark.range(50_001)).first()[5:8] == (
        12_500,
        25_000,
        37_500,
    )
    assert sum(df.count() for df in stored_ranges) < 10


def test_double_ranges_support_infinite_and_nan_bounds(spark, as_if_huge):
    values = [-np.inf, -1e300, -1.5, 0.0, 5e-324, 0.3, 0.1 + 0.2, np.inf, np.nan]
    counts = value_counts.ValueCounts.of(
        make_single_column_df(spark, values, "double"), "x"
    )
    actual = counts.summary(
        {f"place{n}": str(n + 1) for n in range(len(values))}
    ).first()
    np.testing.assert_array_equal(actual, values)


@pytest.mark.parametrize(
    "values", [[n / 10 for n in range(-10, 11)], [3.0, 3.0], [0.0, 0.1, 1e9]]
)
@pytest.mark.parametrize("bins", [1, 10])
def test_histogram_matches_numpy(spark, values, bins):
    actual = statistics.histogram(
        make_single_column_df(spark, [*values, None], "double"), "x", bins
    ).collect()
    counts, edges = np.histogram(values, bins)
    assert actual == list(zip(range(bins), edges[:-1], edges[1:], counts, strict=True))


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        (
            "bigint",
            [
                None,
                -(2**63),
                -(2**21) - 1,
                -1,
                0,
                2**21 - 1,
                2**21,
                2**42,
                2**63 - 2,
                2**63 - 1,
            ],
        ),
        (
            "double",
            [
                None,
                -np.inf,
                -1e300,
                -1.5,
                -0.0,
                0.0,
                5e-324,
                0.3,
                0.1 + 0.2,
                np.inf,
                np.nan,
            ],
        ),
    ],
)
@pytest.mark.parametrize("descending", [False, True])
def test_global_rank_matches_unpartitioned_window(
    spark, at_any_size, data_type, values, descending
):
    df = make_single_column_df(
        spark, values + random.Random(2).choices(values, k=30), data_type
    )
    expected_df = df.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("x") if descending else "x"))
    )
    actual_df = with_global_rank(df, "x", descending=descending)
    assert collect_sorted_rows(
        actual_df.selectExpr("string(x)", "rank")
    ) == collect_sorted_rows(expected_df.selectExpr("string(x)", "rank"))


def test_tiles_match_ntile_with_duplicate_values(spark):
    df = make_single_column_df(spark, [1] + [5] * 20 + [9, 8])
    expected_df = df.withColumn("tile", F.ntile(5).over(Window.orderBy("x")))
    assert collect_sorted_rows(with_tiles(df, ["x"], tiles=5)) == collect_sorted_rows(
        expected_df
    )


def test_positions_are_consecutive_across_partitions(spark, full_shuffles):
    numbered_df, row_count = with_position(
        spark.range(1_000).selectExpr("id * 7 % 1000 AS x"), ["x"], "position"
    )
    assert row_count == 1_000 and len(numbered_df.inputFiles()) > 1
    assert numbered_df.where("position != x").isEmpty()


def test_global_rank_spreads_skewed_value_across_partitions(spark, full_shuffles):
    df = spark.range(8_000, numPartitions=8).selectExpr("if(id % 10 = 0, id, 0) AS x")
    assert max(map(len, with_global_rank(df, "x").rdd.glom().collect())) < 8_000 / 3


def test_union_distinct_matches_columns_by_name(spark):
    first_df = create_small_table(spark, [(1, 2), (1, 2)], "a int, b int")
    second_df = create_small_table(spark, [(2, 1), (1, 2)], "b int, a int")
    assert collect_sorted_rows(statistics.union_distinct(first_df, second_df)) == [
        (1, 2),
        (2, 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, at_any_size, how):
    df = spark.range(300, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 20, 1)) AS key", "id"
    )
    lookup_rows = [(7, "a"), (7, "b"), (2, "c"), (None, "d"), (99, "e")]
    lookup_df = create_small_table(spark, lookup_rows, "key bigint, entry string")
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salting_spreads_duplicate_rows_of_hot_key(spark):
    df = spark.range(1_200_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id % 100) AS key"
    )
    salted_key_counts = (
        with_salt(df, find_hot_keys(df, "key"), "key")
        .groupBy("key", "_salt")
        .count()
        .collect()
    )
    assert max(row["count"] for row in salted_key_counts) == 100_000
    assert len(salted_key_counts) == 100 + 4


def test_all_hot_keys_are_salted_regardless_of_key_count(spark, as_if_huge):
    df = spark.range(8_000, numPartitions=8).selectExpr("id % 1000 AS key")
    hot_keys_df = find_hot_keys(df, "key")
    assert hot_keys_df.count() <= limits.HOT_KEY_BUCKETS
    assert (
        with_salt(df, hot_keys_df, "key")
        .groupBy("key", "_salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 3
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), "id", "full")
