"""Trace hashtag diffusion through the mention graph.

An author *adopts* a tag on first use. The adoption is attributed to the most recent prior adopter among
the accounts the author had mentioned by then. These attributions form a forest of cascades for each tag.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.dates import epoch_to_timestamp
from postlytics.operators.graph import descendant_counts, forest_roots
from postlytics.operators.joins import lookup_join
from postlytics.sources.workspace import leaves_only_its_result, materialize


def get_first_adoptions(tweets: DataFrame) -> DataFrame:
    """Return when each ``user_id`` first used each lower-cased ``tag``, as ``adopted_at`` (epoch seconds)."""
    uses = tweets.select(
        "user_id", "created_at", F.explode("entities.hashtags").alias("tag")
    ).dropna()
    return uses.groupBy(F.lower("tag").alias("tag"), "user_id").agg(
        F.min("created_at").alias("adopted_at")
    )


def get_first_contacts(tweets: DataFrame) -> DataFrame:
    """Return when each ``user_id`` first mentioned each ``other`` account, as ``known_since``."""
    mentions = tweets.select(
        "user_id", "created_at", F.explode("entities.user_mentions.id").alias("other")
    )
    pairs = mentions.filter("other != user_id").groupBy("user_id", "other")
    return pairs.agg(F.min("created_at").alias("known_since"))


@leaves_only_its_result
def cascades(adopted: DataFrame, known: DataFrame) -> DataFrame:
    """Build cascades from the results of :func:`get_first_adoptions` and :func:`get_first_contacts`.

    Returns one row per adoption. ``source_user_id`` is null if no contact adopted earlier; ties go to the
    smallest id. ``origin_user_id`` is the cascade's root, ``depth`` is the distance to it, and ``reached``
    is the number of descendants. The iteration count is logarithmic in cascade depth.
    """
    adopted = materialize(
        adopted.selectExpr("struct(tag, user_id) AS node", "adopted_at")
    )
    parents = materialize(_find_adoption_sources(adopted, known))
    # The join key is unique on every side, so there is no skew and the adoptions are shuffled only once.
    for node_attributes in (parents, forest_roots(parents), descendant_counts(parents)):
        adopted = adopted.join(node_attributes, "node", "left")
    return adopted.select(
        "node.*",
        epoch_to_timestamp("adopted_at").alias("adopted_at"),
        F.col("parent.user_id").alias("source_user_id"),
        F.coalesce("root.user_id", "node.user_id").alias("origin_user_id"),
        F.expr("coalesce(depth, 0) AS depth"),
        F.expr("coalesce(descendants, 0) AS reached"),
    )


def get_candidate_tags(adopted: DataFrame, known: DataFrame) -> DataFrame:
    """Join each contact edge between two adopters to the adoptions of the endpoint with fewer tags.

    This is a superset of their shared tags. Enumerating the smaller side avoids a join explosion for
    authors with both many tags and many contacts (Chiba and Nishizeki, 1985).
    """
    tag_counts = materialize(adopted.groupBy("node.user_id").count())
    author_count = tag_counts.count()
    for side in ("user_id", "other"):
        known = lookup_join(
            known, tag_counts.toDF(side, f"{side}_tags"), side, size=author_count
        )
    smaller_side_sql = "if(user_id_tags <= other_tags, user_id, other) AS listed"
    edges = materialize(
        known.selectExpr("user_id", "other", "known_since", smaller_side_sql)
    )
    tags = adopted.selectExpr("node.user_id AS listed", "node.tag", "adopted_at")
    return lookup_join(edges, tags, "listed")


def _build_adoption_probes(adopted: DataFrame, known: DataFrame) -> DataFrame:
    """Build probe rows that look up a contact's adoption (``node``) of each ``listed`` author's tags.

    If the listed author made the mention (``follows``), the contact's adoption must precede ``listed_at``,
    and tags the author adopted before the first mention are dropped. Otherwise, it must come after
    ``listed_at`` and no earlier than ``late_mention``, if set.
    """
    candidates = get_candidate_tags(adopted, known).withColumn(
        "follows", F.expr("listed = user_id")
    )
    return candidates.filter(
        "if(follows, known_since <= adopted_at, known_since IS NOT NULL)"
    ).selectExpr(
        "struct(tag, if(follows, other, user_id) AS user_id) AS node",
        "listed",
        "follows",
        "adopted_at AS listed_at",
        "if(known_since > adopted_at, known_since, NULL) AS late_mention",
    )


def _find_adoption_sources(adopted: DataFrame, known: DataFrame) -> DataFrame:
    """Return the ``parent`` adoption of each ``node`` that can be attributed to a source."""
    return (
        lookup_join(_build_adoption_probes(adopted, known), adopted, "node")
        .filter("if(follows, adopted_at < listed_at, adopted_at > listed_at)")
        .filter("late_mention IS NULL OR late_mention <= adopted_at")
        .selectExpr(
            "node.tag",
            "if(follows, listed, node.user_id) AS user_id",
            "if(follows, node.user_id, listed) AS other",
            "if(follows, adopted_at, listed_at) AS other_at",
        )
        .groupBy("tag", "user_id")
        .agg(F.expr("min(struct(~other_at, other)).other AS source"))
        .selectExpr(
            "struct(tag, user_id) AS node", "struct(tag, source AS user_id) AS parent"
        )
    )
