"""A single-layer Vamana proximity graph over one shard of unit vectors (Subramanya et al., 2019).

A graph is stored as a matrix with one adjacency list per row, padded with -1. All routines are
vectorized over batches of queries, so the inner loops run in NumPy.
"""

from dataclasses import dataclass

import numpy as np

from postlytics.llm.vectors import normalize_rows

_BATCH_SIZE = 256
_ENTRY_POINTS = 8
_ROWS_IN_CACHE = 32

# The flag in a beam entry's lowest bit, and a sentinel entry that sorts last and is never expanded.
_EXPANDED = 1
_NO_ENTRY = np.int64(2**63 - 1)


@dataclass(frozen=True)
class GraphSearch:
    """Finds vectors with cosine similarity >= ``threshold``. An ``alpha`` above 1 keeps some long edges."""

    threshold: float
    degree: int = 24
    beam: int = 24
    alpha: float = 1.2

    @property
    def reach(self) -> float:
        """The minimum similarity of two vectors with a common match: the cosine of twice the threshold angle."""
        return 2 * self.threshold**2 - 1 - 1e-5

    def centres(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return up to ``count`` spherical k-means centroids, spaced to avoid splitting duplicate clusters."""
        centroids = self._apart(vectors, count)
        for _ in range(5):
            assignments = nearest_centres(vectors, centroids, 1) == np.arange(
                len(centroids)
            )
            centroids = normalize_rows(
                assignments.T @ vectors + centroids * 1e-3
            ).astype(np.float32)
        return self._apart(centroids, count)

    def medoids(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nodes nearest to a few centroids. Every search uses all of them as entry points."""
        return np.unique(
            nearest_centres(self.centres(vectors, _ENTRY_POINTS), vectors, 1)
        )

    def build(self, vectors: np.ndarray) -> np.ndarray:
        """Build the graph in growing batches: search for each node, prune its visited set, add reverse edges."""
        graph = np.full((len(vectors), self.degree), -1)
        medoids = self.medoids(vectors)
        num_inserted = 0
        while num_inserted < len(vectors):
            nodes = np.arange(
                num_inserted,
                min(
                    num_inserted + np.clip(num_inserted, self.degree, _BATCH_SIZE),
                    len(vectors),
                ),
            )
            visited = self._greedy_search(
                vectors, graph, vectors[nodes], np.tile(medoids, (len(nodes), 1))
            )
            graph[nodes] = self._robust_prune(
                vectors, nodes, np.hstack([graph[nodes], visited])
            )
            targets, sources = _top_incoming_edges(nodes, graph[nodes], self.degree)
            graph[targets] = self._robust_prune(
                vectors, targets, np.hstack([graph[targets], sources])
            )
            num_inserted += len(nodes)
        return graph

    def range_search(
        self, vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a boolean matrix of the nodes that may be in range of each query (by default, each node).

        A greedy search from the medoids locates the query's neighbourhood. A breadth-first search then
        follows edges in both directions from every node within ``reach``, with no limit on the node count.
        """
        is_self_search = queries is None
        queries = vectors if is_self_search else queries
        medoids = self.medoids(vectors)
        in_range = np.zeros((len(queries), len(vectors)), bool)
        adjacency, (sources, slots) = np.zeros(
            (len(vectors), len(vectors)), np.float32
        ), np.nonzero(graph >= 0)
        adjacency[sources, graph[sources, slots]] = adjacency[
            graph[sources, slots], sources
        ] = 1
        for start in range(0, len(queries), _BATCH_SIZE):
            rows = np.arange(start, min(start + _BATCH_SIZE, len(queries)))
            entry_points = np.tile(medoids, (len(rows), 1))
            entry_points = (
                np.column_stack([entry_points, rows])
                if is_self_search
                else entry_points
            )
            seen = np.zeros((len(rows), len(vectors) + 1), bool)
            visited = self._greedy_search(vectors, graph, queries[rows], entry_points)
            seen[np.arange(len(rows))[:, None], visited] = True
            unscored = seen = seen[:, :-1]
            while len(rows):
                query_indices, node_indices = nonzero_indices(unscored)
                cosines = paired_dot_products(
                    queries, rows[query_indices], vectors, node_indices
                )
                in_range[rows[query_indices], node_indices] = (
                    cosines >= self.threshold - 1e-4
                )
                frontier = np.zeros(unscored.shape, np.float32)
                frontier[query_indices, node_indices] = cosines >= self.reach
                is_active = frontier.any(axis=1)
                in_frontier = frontier.any(axis=0)
                rows, seen = rows[is_active], seen[is_active]
                unscored = (
                    frontier[np.ix_(is_active, in_frontier)] @ adjacency[in_frontier]
                    > 0
                ) & ~seen
                seen = seen | unscored
        return in_range

    def _greedy_search(
        self,
        vectors: np.ndarray,
        graph: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
    ) -> np.ndarray:
        """Run a beam search for each query and return the expanded nodes, padded with -1."""
        # Each query has one flag per node, plus a leading flag for the -1 padding that is always marked seen.
        stride = len(vectors) + 1
        seen = np.zeros(len(queries) * stride, bool)
        seen[::stride] = True
        active_rows = np.arange(len(queries))
        candidates = entry_points
        visited = []
        beams = np.empty((len(queries), 0), np.int64)
        while len(active_rows):
            flat_indices = (active_rows * stride + 1)[:, None] + candidates
            entries = _pack_beam_entries(
                candidates,
                _cosines(vectors, candidates, queries.take(active_rows, axis=0)),
            )
            entries |= seen.take(flat_indices) * _NO_ENTRY
            seen[flat_indices] = True
            beams = np.concatenate([beams, entries], axis=1)
            beams.sort()
            beams = beams[:, : self.beam]
            best_indices = np.arange(len(active_rows)), (beams & _EXPANDED).argmin(
                axis=1
            )
            best_entries = beams[best_indices]
            beams[best_indices] = best_entries | _EXPANDED
            if not (is_active := best_entries & _EXPANDED == 0).all():
                active_rows = active_rows[is_active]
                beams = beams[is_active]
                best_entries = best_entries[is_active]
            nodes = (best_entries & 0xFFFFFFFF) >> 1
            visited.append(np.full(len(queries), -1))
            visited[-1][active_rows] = nodes
            candidates = graph.take(nodes, axis=0)
        return np.column_stack(visited)

    def _robust_prune(
        self, vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Repeatedly select each node's nearest candidate and prune those ``alpha`` times closer to that one.

        Near-duplicates are capped at half of a node's edges, or a large cluster would have no outgoing edges.
        """
        if len(nodes) > _BATCH_SIZE:
            # Batch nodes with similar candidate counts to minimize padding.
            order = np.argsort((candidates >= 0).sum(axis=1), kind="stable")
            batches = (
                order[start : start + _BATCH_SIZE]
                for start in range(0, len(nodes), _BATCH_SIZE)
            )
            pruned = [
                self._robust_prune(vectors, nodes[batch], candidates[batch])
                for batch in batches
            ]
            return np.vstack(pruned)[np.argsort(order)]
        candidates = np.sort(candidates)[
            :, -(candidates >= 0).sum(axis=1).max(initial=1) :
        ].copy()
        rows = np.arange(len(nodes))
        candidate_vectors = vectors.take(candidates, axis=0)
        # For unit vectors, cosine distance equals half the squared Euclidean distance.
        distances = 1 - (candidate_vectors @ vectors[nodes, :, None])[..., 0]
        pairwise_cosines = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
        ).reshape(-1, candidates.shape[1])
        occlusion_thresholds = 1 - distances / self.alpha**2
        is_invalid = (np.diff(candidates, prepend=-1) == 0) | (
            candidates == nodes[:, None]
        )
        # Scores are positive while a candidate is eligible, and highest for the nearest.
        scores = (3 - distances) * ~is_invalid
        neighbours = np.full((len(nodes), self.degree), -1)
        for slot in range(self.degree):
            if slot == self.degree // 2:
                scores *= distances > 1 - self.reach
            best_indices = rows * candidates.shape[1] + scores.argmax(axis=1)
            neighbours[:, slot] = np.where(
                scores.take(best_indices) > 0, candidates.take(best_indices), -1
            )
            scores *= (
                pairwise_cosines.take(best_indices, axis=0) <= occlusion_thresholds
            )
            scores.put(best_indices, 0)
        return neighbours

    def _apart(self, vectors: np.ndarray, count: int) -> np.ndarray:
        selected = []
        eligible = np.ones(len(vectors), bool)
        while len(selected) < count and eligible.any():
            selected.append(eligible.argmax())
            eligible &= vectors @ vectors[selected[-1]] < self.reach
            eligible[selected[-1]] = False
        return vectors[selected]


def nearest_centres(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest centroids, or of all if there are fewer."""
    count = min(count, len(centroids))
    blocks = (
        vectors[start : start + 2048] @ centroids.T
        for start in range(0, len(vectors), 2048)
    )
    return np.vstack(
        [np.argpartition(-block, count - 1, axis=1)[:, :count] for block in blocks]
    )


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each given pair of rows, in batches to bound memory use."""
    batches = (
        slice(start, start + 4096) for start in range(0, max(len(left_rows), 1), 4096)
    )
    return np.concatenate(
        [
            np.einsum(
                "ij,ij->i",
                left.take(left_rows[batch], 0),
                right.take(right_rows[batch], 0),
            )
            for batch in batches
        ]
    )


def nonzero_indices(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of true entries. Scanning the flattened matrix is much faster."""
    return np.divmod(np.flatnonzero(matrix), matrix.shape[1])


def padded_rows(rows: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    """Scatter ``values`` into a matrix of ``num_rows`` rows, padded with -1. ``rows`` must be sorted."""
    columns = np.arange(len(rows)) - np.searchsorted(rows, rows)
    matrix = np.full((num_rows, columns.max(initial=0) + 1), -1)
    matrix[rows, columns] = values
    return matrix


def _cosines(vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute each query's cosine similarity to its row of nodes, in batches that fit in the CPU cache."""
    cosines = np.empty((*nodes.shape, 1), np.float32)
    for start in range(0, len(nodes), _ROWS_IN_CACHE):
        batch = slice(start, start + _ROWS_IN_CACHE)
        np.matmul(
            vectors.take(nodes[batch], axis=0),
            queries[batch, :, None],
            out=cosines[batch],
        )
    return cosines[..., 0]


def _pack_beam_entries(nodes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Pack each node's distance, index and an unset ``_EXPANDED`` flag into an int64, high bits first.

    Non-negative floats sort in the same order as their bit patterns, so one integer sort orders a beam.
    """
    return (
        np.abs(1 - cosines).view(np.int32).astype(np.int64) << 32
        | np.maximum(nodes, 0) << 1
    )


def _top_incoming_edges(
    nodes: np.ndarray, neighbours: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the targets of new edges and, for each, up to ``limit`` sources that rank it highest."""
    ranks, source_indices = np.nonzero(neighbours.T >= 0)
    targets, rows = np.unique(neighbours[source_indices, ranks], return_inverse=True)
    order = np.argsort(rows, kind="stable")
    return (
        targets,
        padded_rows(rows[order], nodes[source_indices[order]], len(targets))[:, :limit],
    )
