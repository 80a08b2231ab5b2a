import random
from collections import Counter

import pytest

from postlytics.operators import classifier
from postlytics.plans.sentiment import sentiment_classifier
from postlytics.sources.stored import StoredTable
from tests.archives import LEXICON, make_dataframe, make_tweet, write_archive
from tests.compare import collect_sorted_rows, run_sql

# Synthetic indicator words that predict a sentiment label but are not in the lexicon.
INDICATOR_WORDS = {"negative": "dreary", "neutral": "agenda", "positive": "cheery"}


def make_rated_posts():
    rng = random.Random(5)
    labels = {id: rng.choice(classifier.LABELS) for id in range(600)}
    posts = [
        make_tweet(id, f"tax {INDICATOR_WORDS[label]} vote")
        for id, label in labels.items()
    ]
    return posts, [
        {"tweet_id": id, "rater": "r1", "label": label} for id, label in labels.items()
    ]


def test_held_out_accuracy_is_reported_and_beats_majority_baseline(
    spark, samples, folder
):
    result = sentiment_classifier(spark, str(samples / "sf0.1"), folder.path)
    held_out = result.filter("held_out").collect()
    accuracy = sum(row.label == row.predicted for row in held_out) / len(held_out)
    baseline = max(Counter(row.label for row in held_out).values()) / len(held_out)
    assert accuracy >= baseline + 0.2
    assert collect_sorted_rows(StoredTable(folder / "tone_accuracy").read()) == [
        (len(held_out), accuracy, baseline)
    ]


def test_every_post_gets_consensus_label_and_prediction(
    spark, awkward_dir, at_any_size
):
    consensus_sql = """
        SELECT id, label, label IS NOT NULL AND id % 5 = 0 AS held_out
        FROM (SELECT DISTINCT id FROM tweets)
        LEFT JOIN (
            SELECT tweet_id AS id, first(label ORDER BY votes DESC, label) AS label
            FROM (SELECT tweet_id, label, count(*) AS votes FROM tweet_ratings GROUP BY ALL)
            WHERE label IN ('negative', 'neutral', 'positive') GROUP BY id
        ) USING (id) ORDER BY id
    """
    result = sentiment_classifier(spark, awkward_dir).orderBy("id").toArrow()
    assert (
        result.drop("predicted").to_pylist()
        == run_sql(awkward_dir, consensus_sql).to_pylist()
    )
    assert set(result["predicted"].to_pylist()) <= set(classifier.LABELS)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    posts, ratings = make_rated_posts()
    altered = [
        row | {"label": "negative"} if row["tweet_id"] % 5 == 0 else row
        for row in ratings
    ]

    def get_predictions(name, rating_rows):
        input_dir = write_archive(
            tmp_path / name, tweets=posts, tweet_ratings=rating_rows
        )
        return collect_sorted_rows(
            sentiment_classifier(spark, input_dir).select("id", "predicted")
        )

    first = get_predictions("original", ratings)
    second = get_predictions("altered", altered)
    assert first == second
    assert dict(first) == {rating["tweet_id"]: rating["label"] for rating in ratings}


def test_saved_model_classifies_new_posts(spark, tmp_path, folder):
    posts, ratings = make_rated_posts()
    input_dir = write_archive(tmp_path / "input", tweets=posts, tweet_ratings=ratings)
    sentiment_classifier(spark, input_dir, folder.path)
    new_posts = make_dataframe(
        spark,
        "tweets",
        [make_tweet(1, "So CHEERY today"), make_tweet(2, "dreary, dreary")],
    )
    model = StoredTable(folder / "tone_model").read()
    predicted = classifier.predict(
        new_posts, make_dataframe(spark, "sentiment_lexicon", LEXICON), model
    )
    assert collect_sorted_rows(predicted) == [(1, "positive"), (2, "negative")]


@pytest.mark.parametrize(
    "ratings", [[], [{"tweet_id": 1, "rater": "r1", "label": "positive"}]]
)
def test_classifies_every_post_with_insufficient_ratings(spark, tmp_path, ratings):
    input_dir = write_archive(
        tmp_path,
        tweets=[make_tweet(1, "good"), make_tweet(2, None)],
        tweet_ratings=ratings,
    )
    result = sentiment_classifier(spark, input_dir).collect()
    assert len(result) == 2 and all(
        row.predicted in classifier.LABELS for row in result
    )


def test_single_occurrence_word_gets_small_nonzero_weight(spark, tmp_path, folder):
    posts, ratings = make_rated_posts()
    posts.append(make_tweet(601, "singular"))
    ratings.append({"tweet_id": 601, "rater": "r1", "label": "positive"})
    sentiment_classifier(
        spark,
        write_archive(tmp_path / "input", tweets=posts, tweet_ratings=ratings),
        folder.path,
    )
    weights = dict(
        StoredTable(folder / "tone_model")
        .read()
        .select("feature", "positive")
        .collect()
    )
    assert 0 < weights["singular"] < weights["cheery"] / 10
