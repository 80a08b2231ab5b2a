"""Louvain community detection (Blondel et al., 2008) with synchronous node updates.

Unlike label propagation, it weighs a community's size against its edges, so hubs do not collapse the
whole graph into one community.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics import limits
from postlytics.operators.joins import lookup_join, repeated_join, salted_join
from postlytics.sources.workspace import LoopState, leaves_only_its_result, materialize

# Each sweep skips one in this many nodes, to stop neighbours from oscillating between communities.
_SKIP_NODE_MODULUS = 3

# Simultaneous moves can cancel out, so assume convergence only after this many sweeps without improvement.
_MAX_IDLE_SWEEPS = 2

# Labels would be rebroadcast on every sweep, so each node counts as this many rows for the broadcast limit.
_ROWS_PER_NODE = 10


@leaves_only_its_result
def louvain(edges: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Assign a ``community`` to each ``node`` of the undirected edges ``(source, target, weight)``.

    Nodes move between communities until the modularity gain falls below ``tolerance``; then each
    community is contracted into one node of a coarser graph. This repeats until a whole pass gains less
    than ``tolerance``. Node ids may have any type, but integers are fastest.
    """
    # Add a zero-weight self-loop so that each node's current community is always a candidate.
    symmetric_edges_sql = """
        stack(4, source, target, weight, target, source, weight, source, source, 0L, target, target, 0L)
        AS (source, target, weight)"""
    graph = _Graph(edges.selectExpr(symmetric_edges_sql))
    loop_state = LoopState()
    members = graph.nodes.selectExpr("source AS node", "source AS community")
    sweep_numbers, improvement = count(), tolerance
    while graph.size and improvement >= tolerance:
        labels = graph.move_nodes(sweep_numbers, tolerance)
        coarsened = _Graph(graph.relabel(graph.edges, labels, "source", "target"))
        improvement = coarsened.modularity - graph.modularity
        if improvement > 0:
            members = loop_state.advance(graph.relabel(members, labels, "community"))
            graph = coarsened
    return members.select("node", "community")


class _Graph:
    """Materialized symmetric ``edges`` and their ``modularity`` under singleton communities."""

    def __init__(self, edges: DataFrame) -> None:
        self.edges = materialize(
            edges.groupBy("source", "target").agg(F.expr("sum(weight) AS weight"))
        )
        self.nodes = materialize(
            self.edges.groupBy("source").agg(
                F.expr("double(sum(weight)) AS degree"),
                F.expr("sum(if(source = target, weight, 0)) AS inside"),
            )
        )
        modularity_sql = (
            "sum(inside) / sum(degree) - sum(pow(degree, 2)) / pow(sum(degree), 2)"
        )
        stats = self.nodes.selectExpr("count(*)", "sum(degree)", modularity_sql).first()
        self.size, self.total_weight, self.modularity = stats
        self._lookup_rows = self.size * _ROWS_PER_NODE

    def move_nodes(self, sweep_numbers: Iterator[int], tolerance: float) -> DataFrame:
        """Move each node to the neighbouring community (``label``) with the highest modularity gain."""
        degrees = self.nodes.select("source", "degree")
        loop_state = LoopState()
        labels = degrees.withColumn("label", F.col("source"))
        edges_with_degree = materialize(self._join(self.edges, degrees, "source"))
        best, idle_sweeps = float("-inf"), 0
        with repeated_join(
            edges_with_degree, "target", self._lookup_rows
        ) as join_edges:
            while idle_sweeps < _MAX_IDLE_SWEEPS:
                volumes = labels.groupBy("label").agg(F.expr("sum(degree) AS volume"))
                members = labels.selectExpr("source AS target", "label")
                neighbours = join_edges(self._join(members, volumes, "label"))
                labels = loop_state.advance(
                    self._sweep(neighbours, next(sweep_numbers))
                )
                # The score is the modularity before this sweep, up to an additive constant.
                score, max_gain = labels.selectExpr(
                    "sum(present)", "2 * sum(possible - present)"
                ).first()
                if max_gain < tolerance:
                    break
                best, idle_sweeps = max(best, score), (
                    0 if score >= best + tolerance else idle_sweeps + 1
                )
        return labels

    def relabel(self, df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
        """Replace the node ids in ``columns`` with their community labels."""
        for column in columns:
            lookup = labels.select(F.col("source").alias(column), "label")
            labelled = self._join(df, lookup, column)
            df = labelled.drop(column).withColumnRenamed("label", column)
        return df

    def _join(self, df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        if self._lookup_rows <= limits.BROADCAST_ROWS:
            return lookup_join(df, lookup, key, size=self.size)
        return salted_join(df, lookup, key, may_broadcast=False)

    def _sweep(self, neighbours: DataFrame, sweep_number: int) -> DataFrame:
        """Compute each node's next ``label`` and its ``present`` and best ``possible`` modularity terms."""
        total_weight = f"{self.total_weight}D"
        gain = f"(linked - degree * (volume - if(own, degree, 0)) / {total_weight}) / {total_weight}"
        is_skipped = (
            f"own AND pmod(xxhash64(source, {sweep_number}), {_SKIP_NODE_MODULUS}) = 0"
        )
        return (
            neighbours.groupBy("source", "degree", "label", "volume")
            .agg(
                F.expr("sum(if(source = target, 0, weight)) AS linked"),
                F.expr("max(source = target) AS own"),
            )
            .groupBy("source", "degree")
            .agg(
                F.expr(f"max(struct({is_skipped}, {gain}, own, label)).label AS label"),
                F.expr(f"max(if(own, {gain}, NULL)) AS present"),
                F.expr(f"max({gain}) AS possible"),
            )
        )
