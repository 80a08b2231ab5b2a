"""Match reposts to their originals with an as-of join that tolerates skew in authors and texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions import handles
from postlytics.functions.text import display_text
from postlytics.operators.as_of import as_of_join
from postlytics.operators.joins import lookup_join
from postlytics.sources.workspace import materialize

# Suffix that marks a truncated repost.
ELLIPSIS = "…"


def repost_origins(tweets: DataFrame) -> DataFrame:
    """Join each repost row to the latest matching post by its ``source`` handle as of the repost time.

    A post matches if the repost body equals its text, its display text, or a text prefix plus an ellipsis.
    Ties are broken by highest id. ``origin_id`` and ``delay_seconds`` are null for unmatched reposts.
    """
    text, body = F.col("text"), F.col("body")
    reposts = materialize(
        tweets.filter(handles.is_retweet(text))
        .select(
            "id",
            "created_at",
            handles.retweet_source(text).alias("source"),
            handles.retweet_body(text).alias("body"),
        )
        .withColumn(
            "key", F.when(~body.isin("", ELLIPSIS), _match_key(F.col("source"), body))
        )
        .withColumn(
            "cut_at",
            F.when(body.endswith(ELLIPSIS) & (body != ELLIPSIS), F.length(body) - 1),
        )
        .withColumn(
            "opening",
            F.expr(
                "xxhash64(source, left(body, shiftleft(1, length(bin(cut_at)) - 1)))"
            ),
        )
        .drop("body")
    )
    candidates = _candidate_match_keys(
        tweets.filter(text.isNotNull() & ~handles.is_retweet(text)), reposts
    )
    return as_of_join(reposts, candidates.withColumnRenamed("id", "value")).selectExpr(
        "id",
        "source",
        "offer.value AS origin_id",
        "created_at - offer.created_at AS delay_seconds",
    )


def _candidate_match_keys(originals: DataFrame, reposts: DataFrame) -> DataFrame:
    """Generate a join ``key`` for each full or truncated repost body that could match an original post.

    A post is truncated only at lengths seen in reposts with the same prefix hash (``opening``). The prefix
    length is the truncation length rounded down to a power of two, so each post has only a few prefixes.
    """
    truncation_lengths = (
        reposts.filter("cut_at IS NOT NULL").select("opening", "cut_at").distinct()
    )
    exponents_sql = "sequence(0, length(bin(length(text))) - 1)"
    prefix_hashes_sql = f"explode(transform({exponents_sql}, n -> xxhash64(screen_name, left(text, shiftleft(1, n)))))"
    posts = originals.select(
        "id", "created_at", "screen_name", "text", display_text().alias("shown")
    )
    full_texts = posts.withColumn(
        "body",
        F.explode(F.array_distinct(F.array("text", F.coalesce("shown", "text")))),
    )
    truncated_texts = lookup_join(
        posts.withColumn("opening", F.expr(prefix_hashes_sql)),
        truncation_lengths,
        "opening",
    ).select(*posts.columns, F.concat(F.left("text", "cut_at"), F.lit(ELLIPSIS)))
    return full_texts.union(truncated_texts).select(
        _match_key(F.col("screen_name"), F.col("body")).alias("key"), "created_at", "id"
    )


def _match_key(handle: Column, body: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws(":", F.length(handle), handle, body), 256))
