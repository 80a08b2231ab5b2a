"""Jobs that count, profile and rank accounts."""

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import accounts, sketches, typed_handles
from postlytics.operators.ranking import with_global_rank
from postlytics.operators.statistics import describe
from postlytics.sources.tables import register_temp_views, read_profiles, read_tweets
from postlytics.sources.workspace import materialize


def mention_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count mentions per account, in descending order."""
    return accounts.mention_counts(read_tweets(spark, input_dir))


def replies_received(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count replies received per account, in descending order."""
    return accounts.replies_received(read_tweets(spark, input_dir))


def tweets_per_user(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count posts per author, in descending order."""
    return accounts.tweets_per_user(read_tweets(spark, input_dir))


def public_counts(spark: SparkSession, input_dir: str, threshold: int = 5) -> DataFrame:
    """Find accounts that are publicly addressed more than ``threshold`` times."""
    return accounts.public_counts(read_tweets(spark, input_dir), threshold)


def reply_handle_counts(
    spark: SparkSession, input_dir: str, threshold: int = 5
) -> DataFrame:
    """Find handles that appear in reply text more than ``threshold`` times."""
    return accounts.reply_handle_counts(read_tweets(spark, input_dir), threshold)


def retweet_source_counts(
    spark: SparkSession, input_dir: str, threshold: int = 5
) -> DataFrame:
    """Find accounts that are reposted more than ``threshold`` times."""
    return accounts.retweet_source_counts(read_tweets(spark, input_dir), threshold)


def account_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Combine each author's post count with the reposts, public addresses, mentions and replies received.

    Registers the profile and its five count tables as temporary views, each named after its job.
    """
    tweets = read_tweets(spark, input_dir)
    profile = accounts.account_profile(tweets)
    register_temp_views(
        tweets_per_user=accounts.tweets_per_user(tweets),
        retweet_source_counts=accounts.retweet_source_counts(tweets),
        public_counts=accounts.public_counts(tweets),
        mention_counts=accounts.mention_counts(tweets),
        replies_received=accounts.replies_received(tweets),
        account_profile=profile,
    )
    return profile


def account_profile_merged(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one profile per handle, including accounts that are referenced but never post."""
    return accounts.merged_profile(read_tweets(spark, input_dir))


def profiles_by_replies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank profiles by replies received in ascending order, starting with those that have none."""
    profile = materialize(accounts.account_profile(read_tweets(spark, input_dir)))
    return with_global_rank(profile, "replies_received")


def describe_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the five profile counts."""
    return describe(
        materialize(accounts.account_profile(read_tweets(spark, input_dir)))
    )


def stored_account_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank stored accounts that have a handle by descending repost count.

    Registers the unfiltered table as the temporary view ``stored_accounts``.
    """
    stored_profiles = read_profiles(spark, input_dir)
    register_temp_views(stored_accounts=stored_profiles)
    return with_global_rank(
        accounts.filter_profiles_with_handle(stored_profiles),
        "retweet_count",
        descending=True,
    )


def handle_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track renamed accounts and shared handles, which split or duplicate a profile's counts."""
    return accounts.handle_history(read_tweets(spark, input_dir))


def resolve_typed_handles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each handle in a post's text to its owner at posting time and that account's current handle."""
    return typed_handles.resolve_typed_handles(read_tweets(spark, input_dir))


def approx_mention_audience(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct authors mentioning each account, to separate broad reach from repeat mentions."""
    return sketches.mention_audience(read_tweets(spark, input_dir))
