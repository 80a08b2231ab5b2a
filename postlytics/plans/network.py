"""Graph analysis jobs for the mention and reply networks."""

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import accounts, diffusion, network, reposts
from postlytics.sources.tables import read_tweets


def interaction_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the weighted edge list of mentions, replies, reposts and public addresses between accounts."""
    return accounts.interaction_edges(read_tweets(spark, input_dir))


def mention_influence(
    spark: SparkSession, input_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score accounts by PageRank, giving more weight to mentions from influential accounts."""
    return network.mention_influence(read_tweets(spark, input_dir), iterations, damping)


def mutual_mention_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected components of authors in the mutual mention graph."""
    return network.mutual_mention_groups(read_tweets(spark, input_dir))


def mention_communities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly mention each other, even within a connected component."""
    return network.mention_communities(read_tweets(spark, input_dir))


def reply_threads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct reply threads, returning each post's root, depth and thread size."""
    return network.reply_threads(read_tweets(spark, input_dir))


def reply_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the delay between each author's posts and replies from other accounts."""
    return network.reply_delays(read_tweets(spark, input_dir))


def repost_origins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each repost, even if truncated, to its original in the dataset and measure the delay."""
    return reposts.repost_origins(read_tweets(spark, input_dir))


def hashtag_spread(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace hashtag cascades through mentions to identify who originates and who propagates each one."""
    tweets = read_tweets(spark, input_dir)
    return diffusion.cascades(
        diffusion.get_first_adoptions(tweets), diffusion.get_first_contacts(tweets)
    )
