"""Tests for sentiment lexicon extension. All ratings are synthetic."""

from postlytics.operators.sentiment import with_sentiment
from postlytics.plans.sentiment import extend_lexicon
from postlytics.sources.schemas import LEXICON
from postlytics.sources.stored import StoredTable
from tests.archives import make_dataframe, make_tweet, write_archive


def write_rated_archive(folder, *groups):
    """Write an archive with ``count`` posts per ``(count, text, label)`` group, duplicating each post."""
    posts = [(text, label) for count, text, label in groups for _ in range(count)]
    tweets = [make_tweet(tweet_id, text) for tweet_id, (text, _) in enumerate(posts)]
    ratings = [
        {"tweet_id": tweet_id, "rater": "r1", "label": label}
        for tweet_id, (_, label) in enumerate(posts)
    ]
    orphan_rating = {"tweet_id": -1, "rater": "r1", "label": "positive"}
    return write_archive(
        folder, tweets=tweets * 2, tweet_ratings=[*ratings, orphan_rating]
    )


def added(result):
    return {
        row.word: (row.polarity, row.intensity, row.posts)
        for row in result.collect()
        if row.added
    }


def test_evidence_threshold_and_rounding_are_exact(spark, tmp_path):
    # The overall mean is 0. "edge" has an evidence score of exactly 9; "half" and "flat" average 5/8 and -5/8.
    input_dir = write_rated_archive(
        tmp_path,
        (9, "edge Superb! good the never isn't", "positive"),
        (1, "superb superb! good the never isn't", "positive"),
        (10, None, "negative"),
        (15, "half", "positive"),
        (15, "flat", "negative"),
        (9, "half flat", "neutral"),
    )
    result = extend_lexicon(spark, input_dir)
    assert added(result) == {
        "superb": (1, 1, 10),
        "half": (0.63, 1, 24),
        "flat": (-0.63, 1, 24),
    }
    assert {("good", 0.6, 1, 10, False), ("very", 0, 1.5, 0, False)} < set(
        result.collect()
    )


def test_saved_lexicon_overwrites_previous_version_and_scores_posts(
    spark, tmp_path, folder
):
    for word in ("grim", "dire"):
        input_dir = write_rated_archive(
            tmp_path / word, (5, word, "negative"), (45, "", "positive")
        )
        assert added(extend_lexicon(spark, input_dir, folder.path)) == {
            word: (-1, 1, 5)
        }
    lexicon = StoredTable(folder / "extended_lexicon").read()
    assert lexicon.schema.simpleString() == LEXICON.simpleString()
    scored = with_sentiment(
        make_dataframe(
            spark, "tweets", [make_tweet(1, "not dire"), make_tweet(2, "grim")]
        ),
        lexicon,
    )
    assert dict(scored.select("id", "sentiment").collect()) == {1: 0.5, 2: 0}
