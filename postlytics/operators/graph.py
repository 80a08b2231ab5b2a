"""Graph algorithms as iterative joins. A hub's edges are never collected into one task or one list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics import limits
from postlytics.operators.joins import lookup_join, repeated_join
from postlytics.sources.tables import create_small_table
from postlytics.sources.workspace import LoopState, leaves_only_its_result, materialize

_CHECKPOINT_INTERVAL = 5

# Synthetic states of the PageRank Markov chain. Nodes with outgoing edges are indexed from 0, and
# dangling nodes are indexed below _DANGLING_STATE.
_TELEPORT_STATE = -1
_DANGLING_STATE = -2


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over the edges ``(source, target, weight)``.

    Rank that is redistributed uniformly, from damping and dangling nodes, goes to a synthetic teleport
    state whose transitions are the average over all nodes. Each iteration is then a single join with no
    global aggregate, so several run as one query. Dangling nodes behave identically and are collapsed
    into one state until the final iteration.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration.")
    indexed = _index_nodes(nodes, edges)
    node_count, source_count = indexed.selectExpr("count(*)", "count(sent)").first()
    if node_count == 0:
        return indexed.selectExpr("node", "0D AS score")
    transitions = materialize(_build_transitions(indexed, edges, node_count, damping))
    collapsed = transitions.groupBy(
        "source", F.expr(f"greatest(target, {_DANGLING_STATE}) AS target")
    )

    def sum_contributions(joined: DataFrame) -> DataFrame:
        return joined.groupBy(F.expr("target AS source")).agg(
            F.expr("sum(amount * share) AS amount")
        )

    ranks = create_small_table(
        nodes.sparkSession, [(_TELEPORT_STATE, 1.0)], "source bigint, amount double"
    )
    loop_state = LoopState()
    state_count = source_count + 2
    with repeated_join(
        materialize(collapsed.agg(F.expr("sum(share) AS share"))), "source", state_count
    ) as join:
        for step in range(1, iterations):
            ranks = sum_contributions(join(ranks))
            if step % _CHECKPOINT_INTERVAL == 0:
                ranks = loop_state.advance(ranks)
        ranks = loop_state.advance(
            sum_contributions(
                lookup_join(transitions, ranks, "source", size=state_count)
            )
        )

    teleport_rank = (
        ranks.filter(f"source = {_TELEPORT_STATE}").first().amount / node_count
    )
    score = F.coalesce("amount", F.lit(0.0)) + teleport_rank
    return indexed.join(ranks, F.expr("number = source"), "left").select(
        "node", score.alias("score")
    )


def _index_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` with its index (``number``) and outgoing weight (``sent``), if any."""
    return materialize(
        edges.selectExpr("source AS node", "weight")
        .unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.expr("sum(weight) AS sent"))
        .withColumn("number", F.monotonically_increasing_id())
        .withColumn(
            "number",
            F.expr(f"if(sent IS NULL, {_DANGLING_STATE - 1} - number, number)"),
        )
    )


def _build_transitions(
    indexed: DataFrame, edges: DataFrame, size: int, damping: float
) -> DataFrame:
    """Build the transition matrix: the probability (``share``) of moving from ``source`` to ``target``."""
    sources = indexed.selectExpr("node AS source", "number AS sender", "sent")
    targets = indexed.selectExpr("node AS target", "number AS receiver")
    edges = lookup_join(
        lookup_join(edges, sources, "source", size=size), targets, "target", size=size
    )
    edge_transitions = edges.selectExpr(
        "sender", "receiver", f"{damping}D * weight / sent"
    )
    to_teleport = indexed.selectExpr(
        "number", str(_TELEPORT_STATE), f"if(sent IS NULL, 1, 1 - {damping}D)"
    )
    from_nodes = edge_transitions.union(to_teleport).toDF("source", "target", "share")
    from_teleport = from_nodes.groupBy(
        F.lit(_TELEPORT_STATE).cast("bigint"), "target"
    ).agg(F.sum("share") / size)
    from_dangling = create_small_table(
        edges.sparkSession, [(_DANGLING_STATE, _TELEPORT_STATE, 1.0)], from_nodes.schema
    )
    return from_nodes.filter("source >= 0").union(from_teleport).union(from_dangling)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, omitting that smallest node itself.

    ``edges`` has the columns ``source`` and ``target`` and is treated as undirected. The large-star and
    small-star steps of Kiveris et al. (SoCC 2014) converge in few iterations, even on long paths.
    """
    loop_state = LoopState()
    links = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    links = loop_state.advance(links.filter("high != low").distinct())
    link_count = links.count()

    def get_min_neighbours(key: str) -> DataFrame:
        return links.groupBy(F.col("high").alias(key)).agg(
            F.expr("min(low) AS smallest")
        )

    while not _is_star_forest(links):
        large_star = lookup_join(
            links, get_min_neighbours("low"), "low", "left", link_count
        )
        links = loop_state.advance(
            large_star.selectExpr("high", "coalesce(smallest, low) AS low")
        )
        small_star = lookup_join(
            links, get_min_neighbours("high"), "high", size=link_count
        )
        links = loop_state.advance(
            small_star.selectExpr(
                "if(low = smallest, high, low) AS high", "smallest AS low"
            ).distinct()
        )
    return links.selectExpr("high AS node", "low AS component")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node linked to a smaller node has degree 1."""
    endpoints = links.selectExpr("posexplode(array(high, low)) AS (side, node)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("min(side) = 0 AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


@leaves_only_its_result
def forest_roots(parents: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` in a forest, given its ``parent``.

    Uses pointer jumping: each iteration halves the remaining distance to the root, so a chain of a million
    nodes takes twenty iterations. Nodes leave the active set once they reach their root.
    """
    current = materialize(
        parents.selectExpr("node", "parent AS root", "1 AS depth", "false AS done")
    )
    resolved = current.limit(0)
    while active_count := (active := current.filter("NOT done")).count():
        ancestors = resolved.union(current).selectExpr(
            "node AS root", "struct(root, depth, done) AS onward"
        )
        if active_count <= limits.BROADCAST_ROWS:
            ancestors = ancestors.join(
                F.broadcast(active.select("root")), "root", "left_semi"
            )
        resolved = resolved.union(current.filter("done"))
        current = materialize(
            lookup_join(active, ancestors, "root", "left", active_count).selectExpr(
                "node",
                "coalesce(onward.root, root) AS root",
                "depth + coalesce(onward.depth, 0) AS depth",
                "coalesce(onward.done, true) AS done",
            )
        )
    return resolved.union(current).drop("done")


@leaves_only_its_result
def descendant_counts(parents: DataFrame) -> DataFrame:
    """Count the ``descendants`` of each non-leaf ``node`` in a forest, given each node's ``parent``.

    Uses pointer jumping: in iteration k, each node holds the size of the top 2**k levels of its subtree
    and adds it to its ancestor 2**k levels up. Nodes with no ancestor at that distance leave the active
    set.
    """
    active = parents.selectExpr("node", "parent AS ancestor", "1L AS known")
    partial_counts = parents.selectExpr("node", "0L AS received").limit(0)
    while active_count := active.count():
        increments = materialize(
            active.groupBy(F.expr("ancestor AS node")).agg(
                F.expr("sum(known) AS received")
            )
        )
        partial_counts = partial_counts.union(increments)
        ancestors = active.selectExpr("node AS ancestor", "ancestor AS onward")
        remaining = lookup_join(active, ancestors, "ancestor", size=active_count)
        active = materialize(
            lookup_join(remaining, increments, "node", "left", active_count).selectExpr(
                "node", "onward AS ancestor", "known + coalesce(received, 0) AS known"
            )
        )
    return partial_counts.groupBy("node").agg(F.expr("sum(received) AS descendants"))
