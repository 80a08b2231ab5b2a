"""Maintain the exact top-k matches for a batch of queries as candidates are added bucket by bucket."""

import numpy as np
import pyarrow as pa

from postlytics.llm.vectors import as_matrix

# Limits both the size of a score matrix and the number of pairs buffered before ranking.
_PAIRS_AT_ONCE = 2**20


class TopKReranker:
    """Finds the ``k`` rows of ``candidates`` with the largest inner product for each row of ``queries``.

    Both tables have ``vec_id`` and ``embedding`` columns. Matrix multiplication shortlists pairs, but its
    rounding error depends on the matrix shapes, so shortlisted pairs are rescored by summing their terms
    from left to right. This gives a pair the same score in every task and makes equal vectors tie exactly.
    """

    def __init__(
        self, queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
    ) -> None:
        self._query_ids = queries["vec_id"].to_numpy()
        self._queries = as_matrix(queries["embedding"])
        self._member_ids = candidates["vec_id"].to_numpy()
        self._members = as_matrix(candidates["embedding"])
        self._k = k
        # Keep k + 1 scores because a query may match itself. The first column holds the lowest score.
        self._leading = np.full((len(queries), k + 1), -np.inf)
        score_bounds = (
            np.linalg.norm(self._queries, axis=1)
            * np.linalg.norm(self._members, axis=1).max()
        )
        self._rounding = 4 * self._queries.shape[1] * np.finfo(float).eps * score_bounds
        self._waiting = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        self._offered = 0

    def offer(self, query_rows: np.ndarray, candidate_slice: slice) -> None:
        """Score the queries at ``query_rows``, which must be distinct, against a slice of the candidates."""
        bucket = self._members[candidate_slice].T
        batch_size = max(_PAIRS_AT_ONCE // bucket.shape[1], 1)
        for rows in (
            query_rows[start : start + batch_size]
            for start in range(0, len(query_rows), batch_size)
        ):
            scores = self._queries[rows] @ bucket
            merged = np.hstack([scores, self._leading[rows]])
            merged.partition(scores.shape[1], axis=1)
            self._leading[rows] = merged[:, scores.shape[1] :]
            flat_indices = np.flatnonzero(scores >= self._bar(rows)[:, None])
            row, column = np.divmod(flat_indices, scores.shape[1])
            self._waiting.append(
                (rows[row], candidate_slice.start + column, scores.take(flat_indices))
            )
            self._offered += len(flat_indices)
            if self._offered > _PAIRS_AT_ONCE:
                self._waiting, self._offered = [self._ranked()], 0

    def matches(self) -> pa.Table:
        """Return the current top k as ``query_id``, ``vec_id`` and ``score``. Ties go to the smaller id."""
        query_rows, candidate_rows, scores = self._ranked()
        return pa.table(
            {
                "query_id": self._query_ids[query_rows],
                "vec_id": self._member_ids[candidate_rows],
                "score": scores,
            }
        )

    def _bar(self, query_rows: np.ndarray) -> np.ndarray:
        return self._leading[query_rows, 0] - self._rounding[query_rows]

    def _ranked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_rows, candidate_rows, approx_scores = map(
            np.concatenate, zip(*self._waiting, strict=True)
        )
        mask = (approx_scores >= self._bar(query_rows)) & (
            self._query_ids[query_rows] != self._member_ids[candidate_rows]
        )
        query_rows = query_rows[mask]
        candidate_rows = candidate_rows[mask]
        scores = np.zeros(len(query_rows))
        for query_coords, candidate_coords in zip(
            self._queries.T.copy(), self._members.T.copy(), strict=True
        ):
            scores += query_coords.take(query_rows) * candidate_coords.take(
                candidate_rows
            )
        order = np.lexsort([self._member_ids[candidate_rows], -scores, query_rows])
        top_k = order[
            np.arange(len(order))
            - np.searchsorted(query_rows[order], query_rows[order])
            < self._k
        ]
        return query_rows[top_k], candidate_rows[top_k], scores[top_k]
