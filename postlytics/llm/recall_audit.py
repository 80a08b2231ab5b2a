"""Estimate the recall of an embedding similarity search, at a cost linear in the table size.

A bounded sample is compared with all vectors by brute force. When near-duplicates are rare the sample
contains none, so some sampled vectors also get a *probe*: a synthetic neighbour just inside the threshold,
which is searched for like any other vector but does not correspond to an input row.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.vector_shards import normalized_embedding_matrix
from postlytics.llm.vectors import row_slices, normalize_rows
from postlytics.sources.workspace import materialize

# Caps the broadcast sample at 64 MB regardless of the embedding dimension.
_MAX_SAMPLED_VALUES = 2**23


@dataclass(frozen=True)
class RecallAudit:
    """Synthetic ``probes``, and the nonzero ``expected`` neighbour counts of probes and sampled points."""

    probes: DataFrame
    expected: DataFrame

    @classmethod
    def of(
        cls, points: DataFrame, threshold: float, sample_size: int, probe_count: int
    ) -> Self:
        """Sample by hash, generate probes, and count the neighbours of both in one pass over the points."""
        max_dim = points.selectExpr("coalesce(max(size(embedding)), 1)").first()[0]
        sample_size = min(sample_size, _MAX_SAMPLED_VALUES // max_dim + 1)
        sample_df = materialize(points.orderBy("node").limit(sample_size))

        def perturb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                perturbed = [
                    row | {"embedding": _perturb_vector(row, threshold)}
                    for row in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(perturbed, batch.schema)

        source_df = (
            sample_df.where("size(embedding) > 1").orderBy("node").limit(probe_count)
        )
        node = F.xxhash64("node")
        probe_cols = {
            "point": F.col("point").withField("node", node),
            "node": node,
            "copies": F.expr("0L"),
        }
        probes_df = materialize(
            source_df.mapInArrow(perturb, source_df.schema).withColumns(probe_cols)
        )
        return cls(
            probes_df,
            materialize(
                _partners(points, sample_df.unionByName(probes_df).toArrow(), threshold)
            ),
        )

    def judge(
        self, totals_df: DataFrame, min_recall: float
    ) -> tuple[float | None, float | None, list[int]]:
        """Return the mean recall of sampled points, the mean recall of probes, and the failing families.

        If either overall mean is below ``min_recall``, each ``family`` with a mean below it is listed.
        """
        found_df = totals_df.join(F.broadcast(self.expected.select("point")), "point")
        recall_df = self.expected.join(found_df, "point", "left").selectExpr(
            "family", "is_probe", "least(coalesce(partners, 0) / expected, 1) AS share"
        )
        recall_df = recall_df.toArrow().to_pandas()
        means, by_family = (
            recall_df.groupby(keys).share.mean()
            for keys in ("is_probe", ["family", "is_probe"])
        )
        failing = {
            int(family) for (family, _), mean in by_family.items() if mean < min_recall
        }
        return *map(means.to_dict().get, (False, True)), (
            sorted(failing) if means.min() < min_recall else []
        )


def _perturb_vector(point: dict, threshold: float) -> list[float]:
    """Rotate the point's normalized embedding in a random direction by 90% of the threshold angle."""
    (vector,) = normalize_rows(np.array([point["embedding"]], float))
    orthogonal = np.random.default_rng(point["node"] % 2**64).standard_normal(
        len(vector)
    )
    orthogonal -= orthogonal @ vector * vector
    angle = 0.9 * np.arccos(threshold)
    return (
        np.cos(angle) * vector + np.sin(angle) * orthogonal / np.linalg.norm(orthogonal)
    ).tolist()


def _partners(points: DataFrame, audited: pa.Table, threshold: float) -> DataFrame:
    sample_bc = points.sparkSession.sparkContext.broadcast(audited)

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            for family in np.intersect1d(batch["family"], sample_bc.value["family"]):
                sampled, candidates = (
                    rows.filter(pc.equal(rows["family"], family))
                    for rows in (sample_bc.value, batch)
                )
                for queries in row_slices(sampled.to_batches()):
                    is_match = (
                        normalized_embedding_matrix(queries)
                        @ normalized_embedding_matrix(candidates).T
                        >= threshold
                    )
                    is_match &= np.not_equal.outer(
                        queries["node"].to_numpy(), candidates["node"].to_numpy()
                    )
                    counts = queries.select(["point", "family", "copies"])
                    yield counts.append_column(
                        "n", pa.array(is_match.sum(axis=1))
                    ).filter(is_match.any(axis=1))

    schema = (
        f"point {dict(points.dtypes)['point']}, family bigint, copies bigint, n bigint"
    )
    counts_df = points.mapInArrow(count_neighbours, schema).withColumn(
        "is_probe", F.expr("copies = 0")
    )
    return counts_df.groupBy("point", "family", "is_probe").agg(
        F.sum("n").alias("expected")
    )
