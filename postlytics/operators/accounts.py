"""Account-level counts of posts, mentions, replies, retweets and public addresses.

Handles are matched exactly and rows are not deduplicated. If a handle is mentioned under
several display names, the first in code point order is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions import dates, handles
from postlytics.operators import tweets as views
from postlytics.operators.joins import lookup_join, with_group_size
from postlytics.operators.statistics import counts_above
from postlytics.sources.workspace import materialize

# Handles parsed from free text are noisy, so they are reported only above this count.
TYPED_HANDLE_THRESHOLD = 5

# Maps each profile count column to the kind of handle occurrence it counts.
COUNTED_KINDS = {
    "tweet_count": "post",
    "retweet_count": "retweet",
    "public_count": "public",
    "mention_count": "mention",
    "replies_received": "reply",
}
RECEIVED_COUNTS = ("retweet_count", "public_count", "mention_count", "replies_received")


def mention_counts(tweets: DataFrame) -> DataFrame:
    """Count mentions per handle, in descending order. Mentions without a handle are grouped into one row."""
    # Pre-aggregate by name so the large aggregation has no string buffers and can use hash aggregation.
    per_name = views.numbered_mentions(tweets).groupBy("screen_name", "name").count()
    return (
        per_name.groupBy("screen_name")
        .agg(F.min("name").alias("name"), F.sum("count").alias("mention_count"))
        .select("name", "screen_name", "mention_count")
        .orderBy(F.desc("mention_count"), "screen_name")
    )


def replies_received(tweets: DataFrame) -> DataFrame:
    """Count replies per handle using ``in_reply_to_screen_name``, in descending order."""
    handle = F.col("in_reply_to_screen_name")
    reply_targets = tweets.filter(handles.is_valid_handle(handle)).select(
        handle.alias("screen_name")
    )
    return _count_by_frequency(reply_targets, "replies_received", threshold=0)


def tweets_per_user(tweets: DataFrame) -> DataFrame:
    """Count rows per author, in descending order, labelled with the handle on the author's first post."""
    return _aggregate_authors(tweets).orderBy(F.desc("tweet_count"), "user_id")


def public_counts(
    tweets: DataFrame, threshold: int = TYPED_HANDLE_THRESHOLD
) -> DataFrame:
    """Return handles publicly addressed more than ``threshold`` times, by descending count."""
    targets = views.public_tweets(tweets).selectExpr("target AS screen_name")
    return _count_by_frequency(targets, "public_count", threshold)


def retweet_source_counts(
    tweets: DataFrame, threshold: int = TYPED_HANDLE_THRESHOLD
) -> DataFrame:
    """Return handles retweeted more than ``threshold`` times, by descending count."""
    sources = views.retweets(tweets).selectExpr("source AS screen_name")
    return _count_by_frequency(sources, "retweet_count", threshold)


def reply_handle_counts(
    tweets: DataFrame, threshold: int = TYPED_HANDLE_THRESHOLD
) -> DataFrame:
    """Return ``@`` tokens that occur in reply text more than ``threshold`` times, by descending count."""
    text = F.col("text")
    reply_handles = tweets.filter(handles.is_reply(text)).select(
        F.explode(handles.typed_handles(text)).alias("who")
    )
    return _count_by_frequency(reply_handles, "cnt", threshold)


def extract_handle_occurrences(tweets: DataFrame) -> DataFrame:
    """Return one row per occurrence of a ``handle`` in a post, with the ``kind`` of occurrence.

    ``source`` is the post's author, and ``name`` is set for mentions. Only mentions can have a null
    handle. All kinds are extracted in a single scan, and the input may be a streaming DataFrame.
    """
    text = F.col("text")
    replied_to = F.col("in_reply_to_screen_name")
    handle_by_kind = {
        "post": F.col("screen_name"),
        "retweet": handles.retweet_source(text),
        "public": handles.public_target(text),
        "reply": F.when(handles.is_valid_handle(replied_to), replied_to),
    }
    mentioned_handles = F.expr("coalesce(entities.user_mentions.screen_name, array())")
    when_clauses = " ".join(
        f"WHEN {pos} THEN '{kind}'" for pos, kind in enumerate(handle_by_kind)
    )
    return (
        tweets.select(
            F.expr("screen_name AS source"),
            "created_at",
            F.expr("entities.user_mentions.name AS names"),
            F.concat(F.array(*handle_by_kind.values()), mentioned_handles).alias(
                "handles"
            ),
        )
        .selectExpr(
            "source",
            "created_at",
            "names",
            "posexplode_outer(handles) AS (pos, handle)",
        )
        .filter(f"handle IS NOT NULL OR pos >= {len(handle_by_kind)}")
        .selectExpr(
            "source",
            "created_at",
            "handle",
            f"CASE pos {when_clauses} ELSE 'mention' END AS kind",
            f"get(names, pos - {len(handle_by_kind)}) AS name",
        )
    )


def count_handle_occurrences(
    occurrences: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate :func:`extract_handle_occurrences` into the five profile counts per group, 0 if absent."""
    count_exprs = (
        f"count_if(kind = '{kind}') AS {name}" for name, kind in COUNTED_KINDS.items()
    )
    return occurrences.groupBy(*group_cols).agg(*map(F.expr, count_exprs))


def account_profile(
    tweets: DataFrame, threshold: int = TYPED_HANDLE_THRESHOLD
) -> DataFrame:
    """Return one row per author with counts of the interactions that the author's handle received.

    Each count whose handle matches no author gets its own row with a null handle, as if
    each count table had been full outer joined to the authors. :func:`merged_profile` keeps
    those handles instead. Missing counts are null.
    """
    authors = materialize(_aggregate_authors(tweets).drop("user_id"))
    # Add one marker row per author to flag the handles that belong to an author.
    author_markers = authors.selectExpr("screen_name AS handle", "'post' AS kind")
    events = (
        extract_handle_occurrences(tweets)
        .filter("kind != 'post'")
        .unionByName(author_markers, allowMissingColumns=True)
    )
    received = materialize(_counts_per_handle(events, threshold)).withColumnRenamed(
        "tweet_count", "owners"
    )
    author_counts = lookup_join(
        authors, received.filter("owners > 0"), "screen_name", size=authors.count()
    )
    unmatched_counts = received.filter("owners IS NULL")
    profile = author_counts.unionByName(
        _unpivot_counts(unmatched_counts), allowMissingColumns=True
    )
    return profile.select("screen_name", "name", *COUNTED_KINDS)


def merged_profile(
    tweets: DataFrame, threshold: int = TYPED_HANDLE_THRESHOLD
) -> DataFrame:
    """Return one row per handle, including handles that are only referenced. Missing counts are null."""
    valid_occurrences = extract_handle_occurrences(tweets).filter(
        handles.is_valid_handle(F.col("handle"))
    )
    return _counts_per_handle(valid_occurrences, threshold)


def filter_profiles_with_handle(profiles: DataFrame) -> DataFrame:
    """Return the profile rows that have a valid handle."""
    return profiles.filter(handles.is_valid_handle(F.col("screen_name")))


def interaction_edges(tweets: DataFrame) -> DataFrame:
    """Count interactions per author, target handle and kind, with the first and last timestamps."""
    return (
        extract_handle_occurrences(tweets)
        .filter((F.col("kind") != "post") & handles.is_valid_handle(F.col("handle")))
        .groupBy("source", F.col("handle").alias("target"), "kind")
        .agg(F.count("*").alias("cnt"), *_first_and_last_timestamps())
    )


def handle_history(tweets: DataFrame) -> DataFrame:
    """Return every author-handle pair, with the number of handles per author and authors per handle."""
    pairs = tweets.groupBy("user_id", "screen_name").agg(
        F.count("*").alias("tweet_count"), *_first_and_last_timestamps()
    )
    history = with_group_size(materialize(pairs), "user_id", "handles_of_user")
    history = with_group_size(history, "screen_name", "users_of_handle")
    return history.select(*pairs.columns, "handles_of_user", "users_of_handle")


def _count_by_frequency(df: DataFrame, count_col: str, threshold: int) -> DataFrame:
    counts = counts_above(df, df.columns, threshold, count_col)
    return counts.orderBy(F.desc(count_col), *df.columns)


def _aggregate_authors(tweets: DataFrame) -> DataFrame:
    per_handle = tweets.groupBy("user_id", "screen_name").agg(
        F.expr("min(id) AS first_id"), F.expr("count(*) AS n")
    )
    return per_handle.groupBy("user_id").agg(
        F.expr("min(struct(first_id, screen_name)).screen_name AS screen_name"),
        F.expr("sum(n) AS tweet_count"),
    )


def _counts_per_handle(occurrences: DataFrame, threshold: int) -> DataFrame:
    cutoffs = dict.fromkeys(COUNTED_KINDS, 0) | {
        "retweet_count": threshold,
        "public_count": threshold,
    }
    count_exprs = (
        f"if(sum({name}) > {cutoff}, sum({name}), NULL) AS {name}"
        for name, cutoff in cutoffs.items()
    )
    return (
        count_handle_occurrences(occurrences, ["handle", "name"])
        .groupBy(F.expr("handle AS screen_name"))
        .agg(F.expr("min(name) AS name"), *map(F.expr, count_exprs))
        .dropna(how="all", subset=list(COUNTED_KINDS))
    )


def _unpivot_counts(received: DataFrame) -> DataFrame:
    """Explode each row into one row per non-null count. ``name`` is kept only on the mention count row."""
    columns = ("name", *RECEIVED_COUNTS)
    column_groups = (
        ["retweet_count"],
        ["public_count"],
        ["name", "mention_count"],
        ["replies_received"],
    )
    struct_fields = (
        ", ".join(name if name in group else f"NULL AS {name}" for name in columns)
        for group in column_groups
    )
    exploded = received.select(
        F.inline(F.array(*(F.expr(f"struct({fields})") for fields in struct_fields)))
    )
    return exploded.dropna(how="all", subset=RECEIVED_COUNTS)


def _first_and_last_timestamps() -> tuple[Column, Column]:
    return (
        dates.epoch_to_timestamp(F.min("created_at")).alias("first_at"),
        dates.epoch_to_timestamp(F.max("created_at")).alias("last_at"),
    )
