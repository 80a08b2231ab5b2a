"""Sentiment scoring and reporting jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.dates import epoch_to_timestamp
from postlytics.functions.text import display_text
from postlytics.operators import classifier, regression, sentiment
from postlytics.operators.lexicon import extended_lexicon
from postlytics.operators.tweets import as_posts, preview
from postlytics.sources.stored import StoredTable
from postlytics.sources.tables import (
    read_lexicon,
    read_ratings,
    read_stopwords,
    read_tweets,
    read_tweets_repartitioned,
)
from postlytics.sources.workspace import materialize, output_folder

_log = logging.getLogger(__name__)


def score_sentiment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each tweet's polarity from -1 to 1, accounting for intensifiers and negation."""
    return _read_scored_tweets(spark, input_dir).select("id", "sentiment")


def preview_scored_tweets(
    spark: SparkSession, input_dir: str, rows: int = 5
) -> DataFrame:
    """Return the first ``rows`` tweets with their scores, to spot-check the lexicon on real text."""
    texts_df = read_tweets(spark, input_dir).select(
        "id", "screen_name", "created_at", display_text().alias("just_text")
    )
    preview_df = as_posts(materialize(preview(texts_df, rows)))
    scored_df = sentiment.with_sentiment(preview_df, read_lexicon(spark, input_dir))
    created_at_col = epoch_to_timestamp("created_at").alias("created_at")
    text_col = F.col("text").alias("just_text")
    return preview(
        scored_df.select("id", "screen_name", created_at_col, text_col, "sentiment"),
        rows,
    )


def nonnegative_tweets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank positive and neutral tweets, most positive first."""
    return sentiment.nonnegative_tweets(_read_scored_tweets(spark, input_dir))


def negative_tweets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank negative tweets, most negative first."""
    return sentiment.negative_tweets(_read_scored_tweets(spark, input_dir))


def sentiment_histogram(
    spark: SparkSession, input_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a histogram of all sentiment scores with ``bins`` equal-width bins."""
    return sentiment.sentiment_histogram(_read_scored_tweets(spark, input_dir), bins)


def sentiment_histogram_by_year(
    spark: SparkSession, input_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a sentiment histogram per year, with ``bins`` bins spanning that year's score range."""
    return sentiment.sentiment_histogram_by_year(
        _read_scored_tweets(spark, input_dir), bins
    )


def account_sentiment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate tweet sentiment by author."""
    return sentiment.account_sentiment(_read_scored_tweets(spark, input_dir))


def sentiment_toward_handles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate tweet sentiment by mentioned account."""
    return sentiment.sentiment_toward_handles(_read_scored_tweets(spark, input_dir))


def monthly_sentiment_trend(
    spark: SparkSession, input_dir: str, months: int = 12
) -> DataFrame:
    """Compute monthly volume and mean sentiment, with a trailing mean over ``months`` months."""
    return sentiment.monthly_trend(_read_scored_tweets(spark, input_dir), months)


def sentiment_and_engagement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare retweets and likes across negative, neutral and positive tweets for each year."""
    return sentiment.engagement_by_sentiment(_read_scored_tweets(spark, input_dir))


def engagement_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regress retweets on sentiment, tweet type, entities and year, controlling for author reach."""
    return regression.engagement_drivers(_read_scored_tweets(spark, input_dir))


def lexicon_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate lexicon-based sentiment against the manual ratings."""
    labels_df = classifier.consensus_labels(read_ratings(spark, input_dir))
    return classifier.lexicon_agreement(
        read_tweets(spark, input_dir), read_lexicon(spark, input_dir), labels_df
    )


def extend_lexicon(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_evidence: int = 9,
) -> DataFrame:
    """Extend the lexicon with words whose tweets are rated clearly more positive or negative than others.

    Writes the result to ``extended_lexicon`` with the same columns as ``sentiment_lexicon``, so it is a
    drop-in replacement for that table in the sentiment jobs.
    """
    lexicon_df = read_lexicon(spark, input_dir)
    labels_df = classifier.consensus_labels(read_ratings(spark, input_dir))
    tweets_df = read_tweets(spark, input_dir)
    stopwords_df = read_stopwords(spark, input_dir)
    extended_df = materialize(
        extended_lexicon(tweets_df, labels_df, lexicon_df, stopwords_df, min_evidence)
    )
    StoredTable(output_folder(spark, output_dir) / "extended_lexicon").replace(
        extended_df.select(*lexicon_df.columns)
    )
    return extended_df.withColumns(
        {name: F.col(name).cast("double") for name in ("polarity", "intensity")}
    )


def sentiment_classifier(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on the manual ratings and predict a label for every tweet.

    Writes the ``tone_model``, ``tone_predictions`` and ``tone_accuracy`` tables. Accuracy is measured
    on the rated tweets held out from training.
    """
    folder = output_folder(spark, output_dir)
    tweets_df = read_tweets_repartitioned(spark, input_dir)
    lexicon_df = read_lexicon(spark, input_dir)
    labels_df = materialize(classifier.consensus_labels(read_ratings(spark, input_dir)))
    trained_df = classifier.train(
        tweets_df, lexicon_df, labels_df.filter("NOT held_out")
    )
    model_df = StoredTable(folder / "tone_model").replace(trained_df)
    labelled_df = classifier.with_labels(
        classifier.predict(tweets_df, lexicon_df, model_df), labels_df
    )
    predictions_df = StoredTable(folder / "tone_predictions").replace(labelled_df)
    accuracy_df = StoredTable(folder / "tone_accuracy").replace(
        classifier.held_out_accuracy(predictions_df)
    )
    _log.info("Tone classifier on held-out posts: %s", accuracy_df.first().asDict())
    return predictions_df


def _read_scored_tweets(spark: SparkSession, input_dir: str) -> DataFrame:
    tweets_df = read_tweets_repartitioned(spark, input_dir)
    return sentiment.with_sentiment(tweets_df, read_lexicon(spark, input_dir))
