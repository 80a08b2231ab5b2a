"""Partition vectors into overlapping clusters, each small enough for a single task."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.arrays import list_array
from postlytics.llm.proximity_graph import GraphSearch, nearest_centres
from postlytics.llm.vectors import as_matrix, normalize_rows
from postlytics.operators.joins import lookup_join
from postlytics.sources.workspace import materialize

# Maximum number of centres per cluster split, and the approximate sample size used to fit them.
MAX_CENTRES = 512
SAMPLE_VECTORS = 16_384


def normalized_embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert an ``embedding`` column of equal-length lists to a matrix with L2-normalised rows."""
    return normalize_rows(as_matrix(batch["embedding"]))


def overlapping_shards(
    points: DataFrame, search: GraphSearch, shard_size: int, overlap: int
) -> DataFrame:
    """Return one row per point and assigned ``shard``, with its ``slice`` and the number of ``slices``.

    Each ``family`` of comparable points starts as one cluster. A cluster larger than ``shard_size`` is split
    by assigning each point to the nearest new centre. Points near a boundary are also replicated, to at most
    ``overlap`` centres in total. Replicas are not replicated again, so their number grows additively rather
    than multiplicatively with split depth. A cluster that barely shrinks when split, such as a large group
    of near-duplicates, is hash-partitioned into slices.
    """
    initial_columns = {
        "shard": F.col("family"),
        "parent_size": F.lit(None).cast("bigint"),
        "is_copy": F.lit(False),
    }
    pending = points.withColumns(initial_columns)
    should_split = F.expr(
        f"size > {shard_size} AND coalesce(size < 0.75 * parent_size, true)"
    )
    leaf_clusters = []
    while True:
        with_sizes = lookup_join(
            pending, pending.groupBy("shard").agg(F.count("*").alias("size")), "shard"
        )
        leaf_clusters.append(with_sizes.filter(~should_split))
        if (oversized := with_sizes.filter(should_split).drop("parent_size")).isEmpty():
            break
        pending = materialize(
            _split_clusters(oversized, search, shard_size, overlap).withColumnRenamed(
                "size", "parent_size"
            )
        )
    members = assign_slices(reduce(DataFrame.unionByName, leaf_clusters), shard_size)
    return members.select(*points.columns, "shard", "slices", "slice")


def assign_slices(members: DataFrame, shard_size: int) -> DataFrame:
    """Add ``slices``, the slice count for the row's cluster ``size``, and the row's ``slice`` index.

    Slices are ranges of the ``node`` hash, so adjacent rows in one cluster stay co-located in another
    cluster with a different slice count.
    """
    with_slices = members.withColumn("slices", F.ceil(F.col("size") / shard_size))
    return with_slices.withColumn(
        "slice", F.shiftright((F.shiftright("node", 32) + 2**31) * F.col("slices"), 32)
    )


def _split_clusters(
    clusters: DataFrame, search: GraphSearch, shard_size: int, overlap: int
) -> DataFrame:
    def fit_centres(sample: pa.Table) -> pa.Table:
        num_centres = min(
            2 * overlap * sample["size"][0].as_py() // shard_size + 1, MAX_CENTRES
        )
        centres = search.centres(
            normalized_embedding_matrix(sample.sort_by("node")).astype(np.float32),
            num_centres,
        )
        return sample.select(["shard", "size"])[:1].append_column(
            "centres", list_array([centres.size], centres.ravel())
        )

    def assign_to_centres(members: pa.Table, fitted_centres: pa.Table) -> pa.Table:
        vectors = normalized_embedding_matrix(members).astype(np.float32)
        centres = (
            fitted_centres["centres"][0].values.to_numpy().reshape(-1, vectors.shape[1])
        )
        candidates, is_assigned = _find_candidate_centres(
            vectors, centres, search.threshold, overlap
        )
        is_assigned[members["is_copy"].to_numpy(), 1:] = False
        return members.append_column(
            "chosen", list_array(is_assigned.sum(axis=1), candidates[is_assigned])
        )

    # Assign large clusters in parts, replicating the centres to each part. Part 0 is the training sample.
    num_parts_sql = f"ceil(size / {SAMPLE_VECTORS})"
    members = clusters.withColumn(
        "part", F.expr(f"pmod(xxhash64(node, shard), {num_parts_sql})")
    )
    fitted_centres = (
        members.filter("part = 0")
        .groupBy("shard")
        .applyInArrow(fit_centres, "shard bigint, size bigint, centres array<float>")
    )
    replicated_centres = materialize(fitted_centres).selectExpr(
        "shard", f"explode(sequence(0L, {num_parts_sql} - 1)) AS part", "centres"
    )
    return (
        members.groupBy("shard", "part")
        .cogroup(replicated_centres.groupBy("shard", "part"))
        .applyInArrow(
            assign_to_centres,
            members.withColumn("chosen", F.lit(None).cast("array<bigint>")).schema,
        )
        .select("*", F.posexplode("chosen"))
        .withColumns(
            {
                "shard": F.xxhash64("shard", "col"),
                "is_copy": F.expr("is_copy OR pos > 0"),
            }
        )
        .drop("part", "chosen", "pos", "col")
    )


def _find_candidate_centres(
    vectors: np.ndarray, centres: np.ndarray, threshold: float, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centres in order, and a mask of those whose cluster may hold a neighbour.

    Along any one direction, a neighbour is offset by roughly the distance threshold divided by the square
    root of the dimension. When a pair straddles a cluster boundary, only the vector closer to the boundary
    needs to be replicated.
    """
    candidates = nearest_centres(vectors, centres, overlap)
    cosines = np.column_stack(
        [np.einsum("ij,ij->i", vectors, centres[column]) for column in candidates.T]
    )
    order = np.argsort(-cosines, axis=1)
    candidates, cosines = (
        np.take_along_axis(values, order, 1) for values in (candidates, cosines)
    )
    centre_distances = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[
        candidates[:, :1], candidates
    ]
    margin = 1.5 * (overlap - 1) * np.sqrt((2 - 2 * threshold) / vectors.shape[1])
    return candidates, cosines[:, :1] - cosines <= margin * centre_distances
