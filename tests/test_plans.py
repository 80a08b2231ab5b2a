"""Tests for the query plan properties that keep jobs efficient on large tables."""

import pickle
import re
from unittest import mock

import pytest
from postlytics.catalog import discover_jobs
from postlytics.operators import joins, ranking
from postlytics.operators.joins import repeated_join
from postlytics.operators.tweets import tweets_in_year
from postlytics.sources import tables
from tests.compare import (
    assert_matches_sql_definition,
    plan_of,
    collect_sorted_rows,
    shuffles_cached_rows,
)

JOBS = discover_jobs()


@pytest.fixture
def plan(spark, small_dir, monkeypatch):
    """Return a function that gets a job's query plan as if the input were large enough to use all cores."""
    monkeypatch.setattr(tables, "_SMALLEST_SPLIT_BYTES", 0)
    return lambda name: plan_of(JOBS[name](spark, small_dir))


@pytest.mark.parametrize(
    "name",
    [
        "prepare_tweets",
        "numbered_mentions",
        "normalize_ids",
        "score_sentiment",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Python|Arrow", plan(name))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("posting_volume", "created_at:bigint"),
        (
            "account_sentiment",
            "user_id:bigint,text:string,display_text_range:array<bigint>",
        ),
        (
            "mention_counts",
            "entities:struct<user_mentions:array<struct<name:string,screen_name:string>>>",
        ),
    ],
)
def test_scans_prune_unused_columns(plan, name, columns):
    assert f"ReadSchema: struct<{columns}>" in plan(name)


@pytest.mark.parametrize(
    "name", ["public_counts", "retweet_source_counts", "reply_handle_counts"]
)
def test_text_prefix_filters_are_pushed_down(plan, name):
    assert re.search(r"PushedFilters: \[[^]]*StringStartsWith\(text", plan(name))


def test_year_filter_is_pushed_down(spark, small_dir):
    plan = plan_of(tweets_in_year(tables.read_tweets(spark, small_dir), 2009))
    assert "GreaterThanOrEqual(created_at,1230768000)" in plan


@pytest.mark.parametrize(
    ("name", "costly"),
    [
        ("sentiment_toward_handles", "regexp_extract_all("),
        ("reply_handle_counts", "split("),
    ],
)
def test_text_is_tokenized_only_once(plan, name, costly):
    assert plan(name).count(costly) == 1


@pytest.mark.parametrize("name", ["top_tweets_per_account"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit .* Partial", plan(name))


def test_ranking_shuffles_posts_only_for_sorting(plan):
    plan_above_scan, _ = plan("most_retweeted").split("tweets.parquet")
    assert re.findall(r"Exchange (\w+)|(Window)", plan_above_scan) == [
        ("rangepartitioning", "")
    ]


def test_lookup_over_broadcast_limit_uses_salted_join(plan, as_if_huge):
    assert re.search(r"Join \[.*_salt", plan("most_retweeted"))


def test_repeated_join_does_not_reshuffle_large_side(spark, as_if_huge, full_shuffles):
    df = spark.range(100).selectExpr("id % 7 AS key", "id")
    with repeated_join(df, "key", size=7) as join:
        joined = join(spark.range(7).toDF("key"))
        assert not shuffles_cached_rows(joined)
        assert joined.count() == 100


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_join_shuffles_few_unmatched_rows(spark, as_if_huge, how):
    df = spark.range(5_000).selectExpr(
        "if(id % 1000 = 1, NULL, id) AS key", "'wide' AS text"
    )
    lookup = spark.range(0, 5_000, 20).selectExpr("id AS key", "-id AS value")
    with mock.patch.object(
        joins, "salted_join", wraps=joins.salted_join
    ) as salted_join_spy:
        assert collect_sorted_rows(
            joins.sparse_lookup_join(df, lookup, "key", how)
        ) == collect_sorted_rows(df.join(lookup, "key", how))
    assert 250 <= salted_join_spy.call_args.args[0].count() < 350


def test_mentions_are_numbered_without_shuffle_or_sort(spark, small_dir):
    with mock.patch.object(
        ranking, "materialize", wraps=ranking.materialize
    ) as materialize_spy:
        JOBS["entity_sql_views"](spark, small_dir)
    dfs = [
        materialize_spy.call_args.args[0],
        spark.table("name"),
        spark.table("screen_name"),
    ]
    assert materialize_spy.call_count == 1 and not re.search(
        "Exchange|Sort", "".join(map(plan_of, dfs))
    )


def test_preview_scores_only_displayed_rows(spark, small_dir):
    assert (
        spark.read.parquet(
            *JOBS["preview_scored_tweets"](spark, small_dir).inputFiles()
        ).count()
        == 5
    )


def test_registered_views_are_queryable_and_replaced_on_rerun(
    spark, small_dir, awkward_dir
):
    for input_dir in (small_dir, awkward_dir):
        for name in (
            "prepare_tweets",
            "account_profile",
            "stored_account_ranking",
            "entity_sql_views",
        ):
            JOBS[name](spark, input_dir)
    count_views = (
        "retweet_source_counts",
        "public_counts",
        "mention_counts",
        "replies_received",
    )
    for view in (*count_views, "tweets_per_user", "account_profile"):
        assert_matches_sql_definition(
            spark.sql(f"SELECT * FROM {view}"), awkward_dir, view
        )
    assert_matches_sql_definition(
        spark.table("prepared_tweets"), awkward_dir, "prepare_tweets"
    )
    assert (
        spark.table("raw_tweets").count()
        == tables.read_tweets(spark, awkward_dir).count()
    )
    assert (
        spark.table("stored_accounts").count()
        == tables.read_profiles(spark, awkward_dir).count()
    )
    assert_matches_sql_definition(
        spark.table("entities"), awkward_dir, "flatten_entities"
    )
    assert_matches_sql_definition(
        spark.table("user_mentions"), awkward_dir, "mention_arrays"
    )
    mention_count = JOBS["numbered_mentions"](spark, awkward_dir).count()
    for view in ("name", "screen_name"):
        assert sorted(row.number for row in spark.table(view).collect()) == list(
            range(1, mention_count + 1)
        )
