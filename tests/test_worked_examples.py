"""Test jobs on small synthetic archives with hand-calculated expected results."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from postlytics.catalog import discover_jobs
from postlytics.operators.regression import fit_fixed_effects
from tests.archives import (
    DAY,
    START_OF_2009,
    YEAR,
    make_mention_entities,
    make_tweet,
    write_archive,
)
from tests.compare import collect_sorted_rows

MICROSECONDS_PER_SECOND = 1_000_000


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs the named job on the given tweets and collects its sorted rows."""
    return lambda job_name, tweets, **tables: collect_sorted_rows(
        discover_jobs()[job_name](
            spark, write_archive(tmp_path, tweets=tweets, **tables)
        )
    )


def later(offset_seconds):
    return {"created_at": START_OF_2009 + offset_seconds}


# Ann and Bob have tweets. Zed has none, and his public reply (".@zed") count is one below the required minimum.
PROFILE_TWEETS = [
    *[make_tweet(1, "RT @zed: hello")] * 6,
    *[make_tweet(2, ".@zed hello")] * 5,
    *[make_tweet(3, ".@bob hello")] * 6,
    make_tweet(
        4,
        user_id=2,
        screen_name="bob",
        in_reply_to_screen_name="zed",
        entities=make_mention_entities("ann", "zed", "zed"),
    ),
    make_tweet(5, user_id=2, screen_name="bobby", in_reply_to_screen_name="null"),
]


def test_account_without_tweets_produces_profiles_with_null_handle(result):
    assert set(result("account_profile", PROFILE_TWEETS)) == {
        ("ann", "Name ann", 17, None, None, 1, None),
        ("bob", None, 2, None, 6, None, None),
        (None, None, None, 6, None, None, None),
        (None, "Name zed", None, None, None, 2, None),
        (None, None, None, None, None, None, 1),
    }


def test_merged_profiles_keep_every_handle(result):
    assert result("account_profile_merged", PROFILE_TWEETS) == [
        ("ann", "Name ann", 17, None, None, 1, None),
        ("bob", None, 1, None, 6, None, None),
        ("bobby", None, 1, None, None, None, None),
        ("zed", "Name zed", None, 6, None, 2, 1),
    ]


def test_spike_detection_uses_28_day_lookback(result):
    tweets = (
        [make_tweet(1, "vote tax")] * 56
        + [make_tweet(2, "farm", **later(28 * DAY))] * 6
        + [make_tweet(3, "the", **later(29 * DAY))] * 6
    )
    assert result("daily_volume_spikes", tweets) == [
        (date(2009, 1, 1), 56, 0, "tax"),
        (date(2009, 1, 30), 6, 6, None),
    ]


def test_monthly_trend_fills_gaps_and_weights_rows_equally(result):
    tweets = [
        make_tweet(1, "good"),
        make_tweet(2, "good"),
        make_tweet(3, None),
        make_tweet(4, "bad", **later(60 * DAY)),
    ]
    assert result("monthly_sentiment_trend", tweets) == [
        ("2009-01", 3, 2, 0.6, 0.6),
        ("2009-02", 0, 0, None, 0.6),
        ("2009-03", 1, 1, -0.6, pytest.approx(0.2)),
    ]


def test_engagement_by_sentiment_excludes_reposts_and_uses_upper_median(result):
    tweets = [
        make_tweet(1, "good", retweet_count=1, favorite_count=3),
        make_tweet(2, "fine", retweet_count=4, favorite_count=None),
    ]
    tweets += [
        make_tweet(3, "RT @bob: good", retweet_count=99),
        make_tweet(4, "bad", retweet_count=None),
        make_tweet(5, None),
    ]
    assert result("sentiment_and_engagement", tweets) == [
        (2009, "negative", 1, None, 0.0, None),
        (2009, "positive", 2, 2.5, 3.0, 4),
    ]


def test_tweets_are_classified_by_exact_prefix(result):
    tweets = [
        make_tweet(1, "RT @x", entities={"hashtags": [None], "urls": []}),
        make_tweet(2, "rt @x"),
        make_tweet(3, None),
    ]
    tweets.append(make_tweet(4, "@x", entities=make_mention_entities("x")))
    assert result("tweet_kinds_by_year", tweets) == [
        (2009, "other", 2, 0.5, 0, 0, 0, 0),
        (2009, "reply", 1, 0.25, 0, 0, 0, 1),
        (2009, "retweet", 1, 0.25, 1, 0, 0, 0),
    ]


def test_handle_history_shows_renames_and_shared_handles(result):
    tweets = [
        make_tweet(1, created_at=1),
        make_tweet(2, created_at=5),
        make_tweet(3, screen_name="Ann", created_at=7),
    ]
    tweets.append(make_tweet(4, user_id=2, created_at=9))
    assert result("handle_history", tweets) == [
        (1, "Ann", 1, 7 * MICROSECONDS_PER_SECOND, 7 * MICROSECONDS_PER_SECOND, 2, 1),
        (1, "ann", 2, 1 * MICROSECONDS_PER_SECOND, 5 * MICROSECONDS_PER_SECOND, 2, 2),
        (2, "ann", 1, 9 * MICROSECONDS_PER_SECOND, 9 * MICROSECONDS_PER_SECOND, 1, 2),
    ]


def test_interaction_edges_include_empty_targets_and_self_loops(result):
    tweets = [
        make_tweet(
            1,
            "RT @bob: x",
            created_at=1,
            entities=make_mention_entities("bob", "bob", "null"),
        )
    ]
    tweets.append(
        make_tweet(
            2,
            ".@ x",
            created_at=2,
            in_reply_to_screen_name="ann",
            entities=make_mention_entities("bob"),
        )
    )
    assert result("interaction_edges", tweets) == [
        (
            "ann",
            "",
            "public",
            1,
            2 * MICROSECONDS_PER_SECOND,
            2 * MICROSECONDS_PER_SECOND,
        ),
        (
            "ann",
            "ann",
            "reply",
            1,
            2 * MICROSECONDS_PER_SECOND,
            2 * MICROSECONDS_PER_SECOND,
        ),
        (
            "ann",
            "bob",
            "mention",
            3,
            1 * MICROSECONDS_PER_SECOND,
            2 * MICROSECONDS_PER_SECOND,
        ),
        (
            "ann",
            "bob",
            "retweet",
            1,
            1 * MICROSECONDS_PER_SECOND,
            1 * MICROSECONDS_PER_SECOND,
        ),
    ]


def test_reply_delays_exclude_duplicates_self_replies_and_negative_delays(result):
    replies = [
        (2, 2, 10),
        (2, 2, 10),
        (3, 3, 0),
        (4, 2, 70),
        (5, 3, 30),
        (6, 1, 5),
        (7, 2, -1),
    ]
    tweets = [
        make_tweet(tweet_id, user_id=user_id, in_reply_to_status_id=1, **later(delay))
        for tweet_id, user_id, delay in replies
    ]
    assert result("reply_delays", [make_tweet(1), *tweets]) == [(1, 4, 0, 30, 70)]


def test_repost_resolves_to_latest_matching_original_as_of_repost_time(
    result, at_any_size
):
    originals = [
        make_tweet(1, "tax plan"),
        make_tweet(2, "tax plan"),
        make_tweet(3, "tax plan", **later(3 * DAY)),
    ]
    originals += [
        make_tweet(4, "@cy tax cut", display_text_range=[4, 11]),
        make_tweet(5, "tax plans", **later(60)),
    ]
    bodies = [
        "ann: tax plan",
        "ann tax cut",
        "ann: tax p…",
        "ann: tax c…",
        "ann: …",
        "bob: tax plan",
        "ann: t…",
    ]
    reposts = [
        make_tweet(10 + n, f"RT @{body}", **later(2 * DAY))
        for n, body in enumerate(bodies)
    ]
    assert result(
        "repost_origins",
        [*originals, *reposts, make_tweet(17, "RT @ann: tax plan", **later(3 * DAY))],
    ) == [
        (10, "ann", 2, 2 * DAY),
        (11, "ann", 4, 2 * DAY),
        (12, "ann", 5, 2 * DAY - 60),
        (13, "ann", None, None),
        (14, "ann", None, None),
        (15, "bob", None, None),
        (16, "ann", 5, 2 * DAY - 60),
        (17, "ann", 3, 0),
    ]


def test_lexicon_agreement_computes_cohens_kappa_against_ratings(result):
    tweets = [
        make_tweet(1, "good"),
        make_tweet(2, "good"),
        make_tweet(2, "bad"),
        make_tweet(3, "bad"),
        make_tweet(4, "tax"),
        make_tweet(5, None),
    ]
    labels = ["positive", "positive", "negative", "neutral", "neutral"]
    ratings = [
        {"tweet_id": tweet_id, "rater": "r1", "label": label}
        for tweet_id, label in enumerate(labels, 1)
    ]
    kappa = pytest.approx((3 / 4 - 5 / 16) / (1 - 5 / 16))
    assert [
        row
        for row in result("lexicon_agreement", tweets, tweet_ratings=ratings)
        if row[2]
    ] == [
        ("negative", "negative", 1, 1.0, kappa),
        ("neutral", "neutral", 1, 1.0, kappa),
        ("positive", "negative", 1, 0.5, kappa),
        ("positive", "positive", 1, 0.5, kappa),
    ]


def test_conversion_replaces_sentinel_strings_with_nulls(result):
    tweets = [
        make_tweet(1, quoted_status_id_str="nan", display_text_range=[2]),
        make_tweet(2, "null", quoted_status_id_str="7"),
    ]
    profile = {row[0]: row[1:] for row in result("converted_column_profile", tweets)}
    assert len(profile) == 19
    assert [
        profile[column]
        for column in ("quoted_status_id_str", "created_at", "text", "text_stop")
    ] == [
        ("string", 1, "string", 2, 2),
        ("timestamp", 2, "bigint", 2, 2),
        ("string", 2, "string", 2, 2),
        ("bigint", 1, None, None, 2),
    ]


def test_collinear_features_split_effect_equally(result):
    hashtag_and_url = {"entities": {"hashtags": ["x"], "urls": [None]}}
    tweets = [
        make_tweet(1),
        make_tweet(2, retweet_count=3, **hashtag_and_url),
        make_tweet(3, "RT @x", retweet_count=9),
    ]
    tweets += [
        make_tweet(4, "good", user_id=2, retweet_count=9),
        make_tweet(5, "good", user_id=2, retweet_count=39, **hashtag_and_url),
    ]
    actual = result("engagement_drivers", tweets)
    assert len(actual) == 9
    assert [row for row in actual if row[1]] == [
        (feature, pytest.approx(math.log(2)), 4) for feature in ("hashtags", "urls")
    ]
    assert result("engagement_drivers", [make_tweet(1, None)]) == []


def test_fixed_effects_fit_matches_least_squares_on_demeaned_data(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(0, 9, (300, 5)), columns=["author", "a", "b", "c", "y"]
    )
    demeaned_pdf = pdf - pdf.groupby("author").transform("mean")
    coefficients, row_count = fit_fixed_effects(
        spark.createDataFrame(pdf), "y", ["a", "b", "c"], "author"
    )
    assert row_count == 300
    np.testing.assert_allclose(
        coefficients,
        np.linalg.lstsq(demeaned_pdf[["a", "b", "c"]], demeaned_pdf["y"])[0],
    )


def test_prepare_tweets_filters_by_year(spark, tmp_path):
    tweets = [
        make_tweet(1, **later(-1)),
        make_tweet(2),
        make_tweet(3, **later(YEAR - 1)),
        make_tweet(4, **later(YEAR)),
    ]
    prepared_df = discover_jobs()["prepare_tweets"](
        spark, write_archive(tmp_path, tweets=tweets), year=2009
    )
    assert [row.id for row in prepared_df.collect()] == [2, 3]
