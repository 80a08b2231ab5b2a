"""P-stable LSH (Datar et al., SoCG 2004) with query-directed probing (Lv et al., VLDB 2007).

Each hash function projects a vector onto a Gaussian direction and quantizes it into equal-width slots. A
table's bucket combines one slot from each of its functions. Near neighbours outside a query's bucket mostly
lie just across the slot boundaries closest to the query, so those buckets are probed next.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, product

import numpy as np

from postlytics.llm.vectors import normalize_rows

# Number of buckets ranked per query and table. If this is too few, tuning selects larger buckets.
RANKED_PROBES = 256

# Tuning grid: hash functions per table, and slot widths as multiples of the p90 neighbour distance.
_HASH_FUNCTION_COUNTS = (2, 4, 6, 8, 10, 12, 16, 20, 24, 32)
_BUCKET_WIDTHS = (1.5, 3.0)

# Looking up a bucket takes about as long as scoring this many candidates.
_CANDIDATES_PER_PROBE = 20


def transform_index_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map vectors with norm at most ``max_norm`` onto a unit sphere (Neyshabur and Srebro, ICML 2015).

    This reduces maximum inner product search to nearest neighbour search.
    """
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def transform_query_vectors(queries: np.ndarray) -> np.ndarray:
    """Map queries onto the same unit sphere as :func:`transform_index_vectors`."""
    return np.column_stack([normalize_rows(queries), np.zeros(len(queries))])


@dataclass(frozen=True)
class LshConfig:
    """Multi-probe LSH parameters. ``functions`` and ``probes`` are counts per hash table."""

    tables: int
    functions: int
    width: float
    probes: int
    seed: int = 0

    def buckets(self, points: np.ndarray, table: int) -> np.ndarray:
        """Return each point's bucket key in the given hash table."""
        projections, weights = self._project(points, table)
        return np.floor(projections).astype(np.int64) @ weights

    def probe_sequences(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each table's bucket keys per point: its own, then those most likely to contain neighbours.

        A neighbour's projection is normally distributed around the point's, so a bucket's log-probability
        decreases with the sum of the squared distances to the slot boundaries crossed to reach it.
        """
        perturbations = _build_perturbation_matrix(self.functions)
        for table in range(self.tables):
            projections, weights = self._project(points, table)
            slots = np.floor(projections)
            boundary_dists = np.hstack([projections - slots, 1 - (projections - slots)])
            nearest = np.argsort(np.minimum(*np.hsplit(boundary_dists, 2)), axis=1)
            nearest += self.functions * (
                np.take_along_axis(boundary_dists, nearest, 1) > 0.5
            )
            boundaries = np.hstack(
                [
                    nearest,
                    (nearest[:, ::-1] + self.functions) % max(2 * self.functions, 1),
                ]
            )
            costs = (
                np.take_along_axis(boundary_dists, boundaries, 1) ** 2 @ perturbations.T
            )
            probe_order = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            # A key is linear in its slots, so crossing a boundary adds or subtracts that function's weight.
            key_deltas = (
                np.concatenate([-weights, weights])[boundaries] @ perturbations.T
            )
            yield (slots.astype(np.int64) @ weights)[:, None] + np.take_along_axis(
                key_deltas, probe_order, 1
            )

    def _project(self, points: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the projections in units of slot width, and the weights that combine slots into a key."""
        rng = np.random.default_rng([self.seed, table])
        directions = rng.standard_normal((points.shape[1], self.functions))
        projections = points @ directions / self.width + rng.random(self.functions)
        return projections, rng.integers(-(2**63), 2**63 - 1, self.functions) | 1


# With no hash functions, all points share one bucket, so the search is exact.
EXHAUSTIVE = LshConfig(tables=1, functions=0, width=1.0, probes=1)


def cheapest_hashing(
    queries: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
    index_size: int,
    tables: int,
    recall: float,
    always_found: np.ndarray | bool = False,
) -> LshConfig:
    """Return the lowest-cost LSH config that reaches the target ``recall`` on the known neighbours.

    ``neighbours`` holds one matrix of points per query. Cost is estimated from a ``sample`` of the
    ``index_size`` indexed points. Falls back to ``EXHAUSTIVE`` if no config reaches the target.
    ``always_found`` marks the neighbours that are retrieved regardless of which buckets are probed.
    """
    distances = np.linalg.norm(neighbours - queries[:, None], axis=2)
    always_found = np.broadcast_to(always_found, distances.shape)
    radius = max(
        0 if always_found.all() else np.quantile(distances[~always_found], 0.9), 1e-6
    )
    config_costs = {EXHAUSTIVE: np.inf}
    for width, n_functions in product(_BUCKET_WIDTHS, _HASH_FUNCTION_COUNTS):
        config = LshConfig(tables, n_functions, float(width * radius), RANKED_PROBES)
        sequences = list(config.probe_sequences(queries))
        min_probes = np.where(always_found, 1, np.inf)
        for table, keys in enumerate(sequences):
            neighbour_keys = config.buckets(np.vstack(neighbours), table).reshape(
                min_probes.shape
            )
            hits = neighbour_keys[:, :, None] == keys[:, None, :]
            min_probes = np.minimum(
                min_probes, np.where(hits.any(axis=2), hits.argmax(axis=2) + 1, np.inf)
            )
        if np.isfinite(n_probes := np.quantile(min_probes, recall, method="higher")):
            n_candidates = sum(
                _count_key_matches(
                    keys[:, : int(n_probes)], config.buckets(sample, table)
                )
                for table, keys in enumerate(sequences)
            )
            cost = (
                n_candidates / len(queries) * index_size / len(sample)
                + _CANDIDATES_PER_PROBE * tables * n_probes
            )
            config_costs[
                LshConfig(tables, n_functions, config.width, int(n_probes))
            ] = cost
    return min(config_costs, key=config_costs.get)


def _count_key_matches(probe_keys: np.ndarray, keys: np.ndarray) -> int:
    keys = np.sort(keys)
    return int(
        (
            np.searchsorted(keys, probe_keys, "right")
            - np.searchsorted(keys, probe_keys)
        ).sum()
    )


def _build_perturbation_matrix(n_functions: int) -> np.ndarray:
    """Build a 0/1 matrix of the lowest-cost perturbation sets (rows) by slot boundary, nearest first."""
    perturbation_sets = list(
        islice(_generate_perturbation_sets(n_functions), RANKED_PROBES)
    )
    matrix = np.zeros((len(perturbation_sets), 2 * n_functions), np.int64)
    for row, boundaries in zip(matrix, perturbation_sets, strict=True):
        row[list(boundaries)] = 1
    return matrix


def _generate_perturbation_sets(n_functions: int) -> Iterator[tuple[int, ...]]:
    """Yield all perturbation sets with at most one boundary per function, using a shift-and-expand heap."""
    rank = np.arange(1, n_functions + 1)
    near_costs = rank * (rank + 1) / (4 * (n_functions + 1) * (n_functions + 2))
    expected_costs = [*near_costs, *(1 - rank / (n_functions + 1) + near_costs)[::-1]]
    yield ()
    heap = [(expected_costs[0], (0,))] if n_functions else []
    while heap:
        cost, boundaries = heapq.heappop(heap)
        if not any(
            len(expected_costs) - 1 - boundary in boundaries for boundary in boundaries
        ):
            yield boundaries
        if (next_boundary := boundaries[-1] + 1) < len(expected_costs):
            expanded_cost = cost + expected_costs[next_boundary]
            heapq.heappush(heap, (expanded_cost, (*boundaries, next_boundary)))
            heapq.heappush(
                heap,
                (
                    expanded_cost - expected_costs[boundaries[-1]],
                    (*boundaries[:-1], next_boundary),
                ),
            )
