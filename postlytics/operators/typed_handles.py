"""Resolve handles in post text to accounts, allowing for account renames and handle reassignment.

An *observation* links a handle to an account at the time of a post. Each post provides one for its
author and one for each mention in its entities.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions.values import prevent_inlining
from postlytics.operators.as_of import as_of_join
from postlytics.operators.joins import lookup_join
from postlytics.sources.workspace import materialize

# Match a valid handle character, and an @ that starts a handle (excluding the @ in email addresses).
_HANDLE_CHAR_PATTERN = "[A-Za-z0-9_]"
_HANDLE_START_PATTERN = f"@(?<!{_HANDLE_CHAR_PATTERN}@)(?={_HANDLE_CHAR_PATTERN})"


def extract_typed_handles(tweets: DataFrame) -> DataFrame:
    """Extract each handle in a row's full text as ``typed``, with the row's ``id`` and ``created_at``.

    ``pos`` is the zero-based offset of the handle's ``@``, in code points.
    """
    # Every segment after the first starts with a handle, one character past the end of the previous segment.
    end_offsets_sql = """aggregate(pieces, array(-1),
        (ends, piece) -> array_append(ends, element_at(ends, -1) + 1 + length(piece)))"""
    handles_sql = f"""transform(sequence(1, size(pieces) - 1),
        i -> struct(ends[i] AS pos, regexp_extract(pieces[i], '^{_HANDLE_CHAR_PATTERN}+', 0) AS typed))"""
    return (
        tweets.filter(F.col("text").contains("@"))
        .select(
            "id",
            "created_at",
            prevent_inlining(F.split("text", _HANDLE_START_PATTERN)).alias("pieces"),
        )
        .filter("size(pieces) > 1")
        .selectExpr("*", f"{end_offsets_sql} AS ends")
        .selectExpr("id", "created_at", f"inline({handles_sql})")
    )


def handle_observations(tweets: DataFrame) -> DataFrame:
    """Return the ``created_at``, ``handle`` and ``account_id`` of every observation."""
    authors = tweets.select("created_at", "screen_name", "user_id")
    mentions = tweets.select("created_at", F.inline("entities.user_mentions"))
    observations = authors.union(
        mentions.select("created_at", "screen_name", "id").dropna()
    )
    return observations.toDF("created_at", "handle", "account_id")


def resolve_typed_handles(tweets: DataFrame) -> DataFrame:
    """Resolve each handle from :func:`extract_typed_handles` to an ``account_id`` and its ``current_handle``.

    The account comes from the handle's latest observation at or before the post, falling back to its
    earliest observation; ties go to the smallest account id. Matching ignores ASCII case. The current
    handle comes from the account's latest observation, with ties broken in code point order. Both
    columns are null for a handle that was never observed.
    """
    observations = materialize(handle_observations(tweets).distinct()).withColumn(
        "key", _normalize_handle("handle")
    )
    owners = observations.groupBy("key").agg(
        F.expr("min(struct(created_at, account_id)).account_id AS first_owner"),
        F.expr("min(account_id) != max(account_id) AS changed_hands"),
    )
    handles = lookup_join(
        extract_typed_handles(tweets).withColumn("key", _normalize_handle("typed")),
        owners,
        "key",
        "left",
    )
    # Most handles only ever belonged to one account, so null their join key to skip the as-of lookup.
    handles = materialize(
        handles.withColumn("key", F.expr("if(changed_hands, key, NULL)"))
    )
    # Bitwise NOT reverses the sort order of 64-bit integers and, unlike negation, never overflows.
    as_of_matches = as_of_join(
        handles, observations.selectExpr("key", "created_at", "~account_id AS value")
    )
    resolved = as_of_matches.selectExpr(
        "id", "pos", "typed", "coalesce(~offer.value, first_owner) AS account_id"
    )

    last_seen = observations.groupBy("account_id", "handle").agg(
        F.expr("~max(created_at) AS age")
    )
    current_handles = last_seen.groupBy("account_id").agg(
        F.expr("min(struct(age, handle)).handle AS current_handle")
    )
    return lookup_join(resolved, current_handles, "account_id", "left").select(
        *resolved.columns, "current_handle"
    )


def _normalize_handle(column: str) -> Column:
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)
