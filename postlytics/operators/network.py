"""Graph analytics on the mention graph between accounts and the reply graph between posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.operators.communities import louvain
from postlytics.operators.graph import connected_components, forest_roots, pagerank
from postlytics.operators.joins import grid_join, lookup_join, salted_join
from postlytics.operators.ranking import with_position
from postlytics.operators.statistics import summarize
from postlytics.sources.workspace import materialize


def mention_edges(tweets: DataFrame) -> DataFrame:
    """Build ``source`` to ``target`` edges with the mention count as ``weight``, excluding self-mentions."""
    return (
        tweets.selectExpr(
            "screen_name AS source",
            "explode(entities.user_mentions.screen_name) AS target",
        )
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.expr("count(*) AS weight"))
    )


def mention_influence(
    tweets: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of every author and mentioned handle."""
    edges = materialize(mention_edges(tweets))
    nodes = tweets.selectExpr("screen_name AS node").union(edges.select("target"))
    return pagerank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "screen_name"
    )


def mutual_mention_groups(tweets: DataFrame) -> DataFrame:
    """Assign each author to a connected component of mutual mentions, labelled by its smallest handle."""
    mutual_edges = (
        mention_edges(tweets)
        .groupBy(
            F.expr("least(source, target) AS source"),
            F.expr("greatest(source, target) AS target"),
        )
        .count()
        .filter("count = 2")
    )
    non_root_nodes = connected_components(mutual_edges).withColumnRenamed(
        "component", "root"
    )
    authors = tweets.selectExpr("screen_name AS node").distinct()
    return _with_roots(authors, non_root_nodes).selectExpr(
        "node AS screen_name", "root AS group_handle", "size AS group_size"
    )


def mention_communities(tweets: DataFrame) -> DataFrame:
    """Assign each handle in the mention graph to a Louvain community.

    Each ``community`` is labelled by its member with the highest weighted degree. ``mentions`` counts a
    handle's incoming and outgoing mentions, and ``inside_share`` is the fraction within its community.
    """
    edges = materialize(mention_edges(tweets))
    handles = edges.selectExpr("explode(array(source, target)) AS handle").distinct()
    node_ids, num_nodes = with_position(handles, ["handle"], "node")
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges, node_ids.toDF(endpoint, f"{endpoint}_node"), endpoint, size=num_nodes
        )
    edges = materialize(edges)
    membership = louvain(
        edges.selectExpr("source_node AS source", "target_node AS target", "weight")
    )
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges,
            membership.toDF(f"{endpoint}_node", f"{endpoint}_bloc"),
            f"{endpoint}_node",
            size=num_nodes,
        )
    handle_stats = materialize(
        edges.selectExpr(
            "stack(2, source, source_bloc, target, target_bloc) AS (screen_name, bloc)",
            "weight",
            "if(source_bloc = target_bloc, weight, 0) AS inside",
        )
        .groupBy("screen_name", "bloc")
        .agg(
            F.expr("sum(weight) AS mentions"),
            F.expr("sum(inside) / sum(weight) AS inside_share"),
        )
    )
    communities = handle_stats.groupBy("bloc").agg(
        F.expr("min(struct(-mentions, screen_name)).screen_name AS community"),
        F.expr("count(*) AS community_size"),
    )
    return lookup_join(handle_stats, communities, "bloc", size=num_nodes).select(
        "screen_name", "community", "community_size", "mentions", "inside_share"
    )


def reply_threads(tweets: DataFrame) -> DataFrame:
    """Compute the ``root_id``, ``depth`` and ``thread_size`` of every post.

    A post's parent is the lowest id it replies to among the earlier posts present in the dataset.
    """
    posts = materialize(tweets.selectExpr("id AS node").distinct())
    reply_edges = tweets.selectExpr(
        "id AS node", "in_reply_to_status_id AS parent"
    ).filter("parent < node")
    parents = (
        salted_join(reply_edges, posts.toDF("parent"), "parent", "left_semi")
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    return _with_roots(posts, forest_roots(parents)).selectExpr(
        "node AS id",
        "root AS root_id",
        "coalesce(depth, 0) AS depth",
        "size AS thread_size",
    )


def reply_delays(tweets: DataFrame) -> DataFrame:
    """Count the replies each author received from other users and summarize their delays in seconds."""
    posts = tweets.select(
        "id", "user_id", "created_at", "in_reply_to_status_id"
    ).distinct()
    replies = posts.filter("in_reply_to_status_id IS NOT NULL").selectExpr(
        "in_reply_to_status_id AS id", "user_id AS replier", "created_at AS replied_at"
    )
    delays = (
        grid_join(replies, posts, "id")
        .filter("replier != user_id AND replied_at >= created_at")
        .selectExpr("user_id", "replied_at - created_at AS delay")
    )
    return summarize(delays, "delay", ["user_id"]).selectExpr(
        "user_id",
        "count AS replies",
        "min AS min_delay",
        "median AS median_delay",
        "max AS max_delay",
    )


def _with_roots(nodes: DataFrame, non_root_nodes: DataFrame) -> DataFrame:
    """Return each node's ``root`` and tree ``size``. Nodes not in ``non_root_nodes`` are their own root."""
    tree_sizes = materialize(
        non_root_nodes.groupBy("root").agg(F.expr("count(*) + 1 AS size"))
    )
    roots = (
        nodes.join(non_root_nodes, "node", "left_anti")
        .join(tree_sizes.withColumnRenamed("root", "node"), "node", "left")
        .selectExpr("node", "node AS root", "coalesce(size, 1) AS size")
    )
    non_roots_with_size = lookup_join(
        non_root_nodes, tree_sizes, "root", size=tree_sizes.count()
    )
    return non_roots_with_size.unionByName(roots, allowMissingColumns=True)
