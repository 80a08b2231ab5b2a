"""Run the full core analysis as a single resumable job."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import activity, sentiment, terms
from postlytics.plans.accounts import account_profile, stored_account_ranking
from postlytics.plans.activity import posting_volume
from postlytics.plans.topics import topic_top_terms
from postlytics.plans.tweets import prepare_tweets
from postlytics.sources import tables
from postlytics.sources.stored import StoredTable
from postlytics.sources.workspace import materialize, output_folder

_INPUTS = ("tweets", "tweet_user", "stopwords", "sentiment_lexicon")

# Builders for results that share an intermediate table, keyed by result name.
_Branch = dict[str, Callable[[], DataFrame]]


def full_analysis_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the core analyses, write each result under its job name, and return the row counts.

    Results completed by an earlier run on the same input are reused. Independent analyses are
    submitted concurrently so that short stages do not leave the cluster idle.
    """
    folder = output_folder(spark, output_dir)
    fingerprint = tables.input_fingerprint(spark, input_dir, *_INPUTS)

    def run_branch(branch: _Branch) -> list[tuple[str, int]]:
        return [
            (name, StoredTable(folder / name).read_or_build(fingerprint, build).count())
            for name, build in branch.items()
        ]

    branches = _branches(spark, input_dir, folder.path)
    with ThreadPoolExecutor(len(branches)) as pool:
        # Wrap each branch separately so every thread gets its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_branch), branch)
            for branch in branches
        ]
    row_counts = [entry for future in futures for entry in future.result()]
    return tables.create_small_table(
        spark, row_counts, "result_name string, row_count bigint"
    )


def _branches(spark: SparkSession, input_dir: str, output_dir: str) -> list[_Branch]:
    """Return all result builders by branch. Intermediate tables are built lazily, at most once."""

    @cache
    def get_volume() -> DataFrame:
        return materialize(posting_volume(spark, input_dir))

    @cache
    def get_yearly_counts() -> DataFrame:
        return materialize(
            terms.yearly_token_counts(*tables.read_corpus(spark, input_dir))
        )

    @cache
    def get_sentiment_scores() -> DataFrame:
        tweets = tables.read_tweets_repartitioned(spark, input_dir)
        scores = sentiment.with_sentiment(tweets, tables.read_lexicon(spark, input_dir))
        return materialize(scores.select("id", "created_at", "sentiment"))

    return [
        {"topic_top_terms": lambda: topic_top_terms(spark, input_dir, output_dir)},
        {"prepare_tweets": lambda: prepare_tweets(spark, input_dir)},
        {"account_profile": lambda: account_profile(spark, input_dir)},
        {"stored_account_ranking": lambda: stored_account_ranking(spark, input_dir)},
        {
            "posting_volume": get_volume,
            "posting_volume_statistics": lambda: activity.volume_statistics(
                get_volume()
            ),
        },
        {
            "top_terms": lambda: terms.top_terms(
                terms.sum_token_counts(get_yearly_counts())
            ),
            "word_cloud_terms_by_year": lambda: terms.word_cloud_terms(
                get_yearly_counts()
            ),
        },
        {
            "score_sentiment": lambda: get_sentiment_scores().drop("created_at"),
            "sentiment_histogram": lambda: sentiment.sentiment_histogram(
                get_sentiment_scores()
            ),
            "sentiment_histogram_by_year": lambda: sentiment.sentiment_histogram_by_year(
                get_sentiment_scores()
            ),
        },
    ]
