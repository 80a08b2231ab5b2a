"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

Each vector is hashed to one bucket per hash table (see :mod:`.stable_hashing`). Buckets are partitioned into
cells, and a query is replicated once to each cell in which it probes a bucket. It is scored against the
probed buckets only, and its local top k is merged with those from the other cells and tables. A skewed cell
with too many vectors or queries, e.g. from a cluster of near-duplicates, is split into tiles of bounded size.

Vectors are scaled by the maximum norm before hashing, so a single outlier would collapse all others into
one bucket. The few norm outliers therefore go into a dedicated bucket that every query probes.

Ground truth is computed by brute force for a bounded sample of the queries. Half of the sample is used to
tune the hash functions and the number of probes, and the other half is held out to measure recall.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.arrays import list_array, splitmix64
from postlytics.llm.reranking import TopKReranker
from postlytics.llm.stable_hashing import (
    EXHAUSTIVE,
    LshConfig,
    cheapest_hashing,
    transform_index_vectors,
    transform_query_vectors,
)
from postlytics.llm.vectors import as_matrix, most_common_dimension, row_slices
from postlytics.operators.joins import lookup_join
from postlytics.operators.ranking import top_per_group
from postlytics.sources.tables import create_small_table
from postlytics.sources.workspace import leaves_only_its_result, materialize

logger = logging.getLogger(__name__)

# Number of vector components on each side of a tile, e.g. 16,384 vectors of 64 dimensions.
TILE_VALUES = 2**20

# Number of vectors sampled to estimate bucket sizes during tuning.
_SAMPLE_VECTORS = 2_048

# Norm outliers are capped at this count and at 1% of vectors, and must exceed the next norm by this factor.
_MAX_NORM_OUTLIERS = 1_024
_NORM_OUTLIER_FACTOR = 1.1
_NORM_OUTLIER_CELL = "-1L AS cell"

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_SCHEMA = (
    "query_id bigint, rank int, vec_id bigint, score double, audited_recall double"
)


@leaves_only_its_result
def nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 20,
    tables: int = 3,
    min_recall: float = 0.93,
    audit_size: int = 512,
) -> DataFrame:
    """Return each query's approximate top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact ``score`` in double precision. Ties go to the smaller id, and a query never
    matches its own id. ``audited_recall`` is the recall on the half of the ``audit_size`` sampled queries
    that was held out from tuning. The search is retried with wider settings until that recall reaches
    ``min_recall``.

    Rows are dropped if the id is null, or if the vector is null, is zero, differs from the candidates' most
    common dimension, or has a null or non-finite component. Rows are deduplicated by id, keeping the
    vector that sorts last. Other columns are ignored.
    """
    if min(k, tables, audit_size) < 1 or not 0 <= min_recall <= 1:
        raise ValueError(
            "A search needs a neighbour, a table and an audit, and a recall from 0 to 1."
        )
    spark = candidates.sparkSession
    dimensions = most_common_dimension(_filter_valid_vectors(candidates))
    index = _Index.of(_deduplicate_by_id(candidates, dimensions), dimensions, k)
    queries = materialize(_deduplicate_by_id(queries, dimensions).drop("squares"))
    audit_queries = _sample_vectors(queries, audit_size)
    if not len(audit_queries) or not len(
        ground_truth := index.brute_force(audit_queries)
    ):
        return create_small_table(spark, [], _RESULT_SCHEMA)

    tuning_ids = audit_queries["vec_id"][: len(audit_queries) // 2].combine_chunks()
    is_tuning = pc.is_in(ground_truth["query_id"], tuning_ids)
    tuning_set, holdout_set = (
        ground_truth.filter(mask) or ground_truth
        for mask in (is_tuning, pc.invert(is_tuning))
    )
    expected_df = F.broadcast(
        spark.createDataFrame(holdout_set.select(["query_id", "vec_id"]))
    )
    for lsh_config in index.widening_settings(
        audit_queries, tuning_set, tables, min_recall
    ):
        matches_df = index.search(queries, lsh_config)
        recall = matches_df.join(expected_df, ["query_id", "vec_id"]).count() / len(
            holdout_set
        )
        logger.info("Recall %.4f with %s.", recall, lsh_config)
        if recall >= min_recall:
            break
    return matches_df.select(
        "query_id", "rank", "vec_id", "score", F.lit(recall).alias("audited_recall")
    )


@dataclass(frozen=True)
class _Index:
    """A materialized index of the ``size`` vectors that can appear in a query's top ``k``.

    Vectors whose norm exceeds ``longest`` are flagged as outliers in the ``overlong`` column.
    """

    vectors: DataFrame
    size: int
    dimensions: int
    longest: float
    has_overlong: bool
    k: int

    @classmethod
    def of(cls, candidates: DataFrame, dimensions: int, k: int) -> "_Index":
        # Identical vectors tie, so keep only their k smallest ids, plus one in case a self-match is excluded.
        ranked_df = top_per_group(
            candidates, ["squares", "embedding"], ["vec_id"], k + 1
        )
        vectors_df = materialize(ranked_df.drop("rank"))
        size = vectors_df.count()
        sq_norms_df = vectors_df.select("squares").orderBy(F.desc("squares"))
        top_sq_norms = [
            row.squares
            for row in sq_norms_df.take(min(size // 100, _MAX_NORM_OUTLIERS) + 1)
        ] or [0.0]
        max_sq_norm = min(top_sq_norms[0], top_sq_norms[-1] * _NORM_OUTLIER_FACTOR**2)
        flagged_df = vectors_df.select(
            "vec_id", "embedding", (F.col("squares") > max_sq_norm).alias("overlong")
        )
        return cls(
            flagged_df,
            size,
            dimensions,
            math.sqrt(max_sq_norm),
            max_sq_norm < top_sq_norms[0],
            k,
        )

    @property
    def hashed(self) -> DataFrame:
        """The vectors to hash, excluding norm outliers."""
        return self.vectors.filter("NOT overlong").drop("overlong")

    def brute_force(self, queries: pa.Table) -> pa.Table:
        """Return the exact top ``k`` for a small set of queries, with each match's ``embedding``."""
        broadcast_queries = self.vectors.sparkSession.sparkContext.broadcast(queries)
        k = self.k

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                reranker = TopKReranker(broadcast_queries.value, batch, k)
                reranker.offer(
                    np.arange(len(broadcast_queries.value)), slice(0, len(batch))
                )
                yield from reranker.matches().to_batches()

        top_k_df = _merge_top_k(
            self.vectors.mapInArrow(score_batches, _MATCH_SCHEMA), k
        )
        return (
            self.vectors.join(F.broadcast(top_k_df), "vec_id")
            .toArrow()
            .sort_by("query_id")
        )

    def widening_settings(
        self, queries: pa.Table, ground_truth: pa.Table, tables: int, min_recall: float
    ) -> Iterator[LshConfig]:
        """Yield LSH configs tuned for increasing recall on ``ground_truth``, ending with exhaustive search."""
        query_embeddings = queries["embedding"].take(
            pc.index_in(ground_truth["query_id"], queries["vec_id"].combine_chunks())
        )
        # Match counts can only differ between queries in a tiny index; there, treat each match separately.
        group_size = self.k if self.size > self.k else 1
        query_points = transform_query_vectors(as_matrix(query_embeddings))[
            ::group_size
        ]
        is_outlier = ground_truth["overlong"].to_numpy()
        neighbours = transform_index_vectors(
            as_matrix(ground_truth["embedding"]) * ~is_outlier[:, None], self.longest
        )
        neighbours = neighbours.reshape(len(query_points), group_size, -1)
        always_probed = is_outlier.reshape(len(query_points), group_size)
        sample = transform_index_vectors(
            as_matrix(_sample_vectors(self.hashed, _SAMPLE_VECTORS)["embedding"]),
            self.longest,
        )
        for miss_budget_fraction in (0.5, 0.1):
            target_recall = 1 - miss_budget_fraction * (1 - min_recall)
            yield cheapest_hashing(
                query_points,
                neighbours,
                sample,
                self.size,
                tables,
                target_recall,
                always_probed,
            )
        yield EXHAUSTIVE

    def search(self, queries: DataFrame, lsh_config: LshConfig) -> DataFrame:
        """Return ranked matches, falling back to exhaustive search for queries with fewer than ``k``."""
        matches_df = materialize(self._probe(queries, lsh_config))
        complete_ids_df = matches_df.filter(F.col("rank") == self.k).selectExpr(
            "query_id AS vec_id"
        )
        if lsh_config == EXHAUSTIVE or complete_ids_df.count() == queries.count():
            return matches_df
        fallback_df = self._probe(
            materialize(queries.join(complete_ids_df, "vec_id", "left_anti")),
            EXHAUSTIVE,
        )
        return materialize(
            _merge_top_k(matches_df.union(fallback_df).drop("rank"), self.k)
        )

    def _probe(self, queries: DataFrame, lsh_config: LshConfig) -> DataFrame:
        tile_rows = max(TILE_VALUES // self.dimensions, 1)
        k = self.k
        cells_for_parallelism = (
            2 * queries.sparkSession.sparkContext.defaultParallelism / lsh_config.tables
        )
        partitioner = _BucketPartitioner(
            lsh_config,
            self.longest,
            math.ceil(max(1.25 * self.size / tile_rows, cells_for_parallelism)),
        )

        def assign_cells(
            rows: DataFrame, partition_func, extra_schema: str
        ) -> DataFrame:
            return rows.mapInArrow(
                partition_func,
                f"vec_id bigint, embedding {dict(rows.dtypes)['embedding']}, {extra_schema}",
            )

        vectors_df = assign_cells(
            self.hashed, partitioner.place_vectors, "cell bigint, bucket bigint"
        )
        probes_df = assign_cells(
            queries, partitioner.send_queries, "cell bigint, buckets array<bigint>"
        )
        if self.has_overlong:
            outliers_df = self.vectors.filter("overlong")
            vectors_df = vectors_df.union(
                outliers_df.selectExpr("vec_id", "embedding", _NORM_OUTLIER_CELL, "0L")
            )
            probes_df = probes_df.union(
                queries.selectExpr(
                    "vec_id", "embedding", _NORM_OUTLIER_CELL, "array(0L)"
                )
            )
        assignments_df = vectors_df.selectExpr("cell", "true AS is_member").union(
            probes_df.selectExpr("cell", "false")
        )
        tile_counts_df = assignments_df.groupBy("cell").agg(
            F.expr(f"ceil(count_if(is_member) / {tile_rows}) AS columns"),
            F.expr(f"ceil(count_if(NOT is_member) / {tile_rows}) AS lines"),
        )
        tile_counts_df = materialize(tile_counts_df.filter("columns > 0 AND lines > 0"))

        def assign_tiles(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
            return (
                lookup_join(
                    rows,
                    tile_counts_df,
                    "cell",
                    size=lsh_config.tables * partitioner.cells + 1,
                )
                .withColumn(salt_col, F.expr(f"pmod(xxhash64(vec_id), {salt_col}s)"))
                .withColumn(
                    replica_col, F.expr(f"explode(sequence(0L, {replica_col}s - 1))")
                )
                .drop("columns", "lines")
            )

        tile_keys = ["cell", "line", "column"]
        matches_df = (
            assign_tiles(probes_df, "line", "column")
            .groupBy(*tile_keys)
            .cogroup(assign_tiles(vectors_df, "column", "line").groupBy(*tile_keys))
            .applyInArrow(
                lambda tile_queries, tile_vectors: _search_tile(
                    tile_queries, tile_vectors, k
                ),
                _MATCH_SCHEMA,
            )
        )
        return _merge_top_k(matches_df, k)


@dataclass(frozen=True)
class _BucketPartitioner:
    """Hash-partitions the buckets of each LSH table into ``cells`` cells."""

    hashing: LshConfig
    longest: float
    cells: int

    def place_vectors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each vector once per hash table, with its cell and bucket."""
        for batch in row_slices(batches):
            points = transform_index_vectors(
                as_matrix(batch["embedding"]), self.longest
            )
            for table in range(self.hashing.tables):
                keys = self.hashing.buckets(points, table)
                yield batch.append_column(
                    "cell", pa.array(self._cell(keys, table))
                ).append_column("bucket", pa.array(keys))

    def send_queries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query once per probed cell, with the buckets to probe in that cell."""
        for batch in row_slices(batches, 512):
            sequences = self.hashing.probe_sequences(
                transform_query_vectors(as_matrix(batch["embedding"]))
            )
            for table, keys in enumerate(sequences):
                keys = np.take_along_axis(
                    keys, self._cell(keys, table).argsort(axis=1, kind="stable"), 1
                )
                cells = self._cell(keys, table)
                offsets = np.flatnonzero(np.diff(cells, axis=1, prepend=-1))
                buckets = list_array(np.diff(offsets, append=keys.size), keys.ravel())
                probes = pa.record_batch(
                    [offsets // keys.shape[1], cells.take(offsets), buckets],
                    list("qcb"),
                )
                for query_indices, cell_ids, probe_keys in (
                    chunk.columns for chunk in row_slices([probes])
                ):
                    yield batch.take(query_indices).append_column(
                        "cell", cell_ids
                    ).append_column("buckets", probe_keys)

    def _cell(self, keys: np.ndarray, table: int) -> np.ndarray:
        return table * self.cells + (
            splitmix64(keys.view(np.uint64)) % np.uint64(self.cells)
        ).astype(np.int64)


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Score each bucket in a tile against the queries that probe it, and return their top matches."""
    if not len(queries) or not len(vectors):
        return pa.table(
            {"query_id": np.int64([]), "vec_id": np.int64([]), "score": np.float64([])}
        )
    vectors = vectors.sort_by("bucket")
    probes = queries["buckets"].combine_chunks()
    order = pc.sort_indices(probes.flatten())
    probe_keys, query_indices = (
        values.take(order).to_numpy()
        for values in (probes.flatten(), probes.value_parent_indices())
    )
    vector_keys = vectors["bucket"].to_numpy()
    reranker = TopKReranker(queries, vectors, k)
    common_keys = np.intersect1d(vector_keys, probe_keys)
    bounds = (
        np.searchsorted(keys, common_keys, side)
        for keys in (probe_keys, vector_keys)
        for side in ("left", "right")
    )
    for probe_start, probe_end, vector_start, vector_end in zip(*bounds, strict=True):
        reranker.offer(
            query_indices[probe_start:probe_end], slice(vector_start, vector_end)
        )
    return reranker.matches()


def _merge_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct matches, ranked. Spark limits each task before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    sq_norm_sql = (
        "aggregate(embedding, 0D, (total, x) -> total + double(x) * x) AS squares"
    )
    with_norms_df = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", sq_norm_sql
    )
    return with_norms_df.filter(
        "vec_id IS NOT NULL AND squares > 0 AND squares < double('inf')"
    )


def _deduplicate_by_id(rows: DataFrame, dimensions: int) -> DataFrame:
    valid_df = _filter_valid_vectors(rows).filter(F.size("embedding") == dimensions)
    return top_per_group(valid_df, ["vec_id"], [F.desc("embedding")], 1).drop("rank")


def _sample_vectors(rows: DataFrame, size: int) -> pa.Table:
    return rows.orderBy(F.xxhash64("vec_id")).limit(size).toArrow()
