"""Group near-duplicate embeddings by cosine similarity, using a sharded proximity graph.

Identical vectors are deduplicated, then assigned to overlapping cluster shards. Each shard builds a
robustly pruned graph, and a vector's adjacency lists are merged across its shards. Every vector then
queries that graph within each of its shards, and the candidates are verified in double precision.
Tasks return a spanning forest and match counts instead of pairs. Only matches that another shard may also
find are emitted, as bitmasks that are ORed to deduplicate them. Finally, :mod:`.recall_audit` estimates
recall. If it is too low, the search is retried with more overlap and a wider beam, and labels that fail
the last attempt fall back to a tiled exact comparison.
"""

import logging
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.values import ZERO_TOLERANCE
from postlytics.llm.arrays import list_array, spanning_forest_edges
from postlytics.llm.proximity_graph import (
    GraphSearch,
    padded_rows,
    paired_dot_products,
    nonzero_indices,
)
from postlytics.llm.recall_audit import RecallAudit
from postlytics.llm.vector_shards import (
    overlapping_shards,
    assign_slices,
    normalized_embedding_matrix,
)
from postlytics.llm.vectors import IS_FINITE
from postlytics.operators.graph import connected_components
from postlytics.operators.joins import lookup_join, with_group_size
from postlytics.sources.workspace import leaves_only_its_result, materialize

logger = logging.getLogger(__name__)

# (max shards per vector per split, beam width) for each search attempt.
ATTEMPTS = ((2, 24), (3, 64), (4, 192))


@leaves_only_its_result
def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    shard_size: int = 2048,
    min_recall: float = 0.95,
    audit_size: int = 2000,
    probes: int = 500,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and two recall metrics for each row.

    Rows are linked if their ``embedding`` vectors have a cosine similarity of at least ``threshold``, and they
    share the same dimension and ``within`` column value. No pair below the threshold is ever linked.
    ``component_id`` is the smallest id in the connected component, and that vector is kept. ``n_links`` counts
    each match once across all shards. ``audited_recall`` is the mean recall over ``audit_size`` sampled
    vectors, or null if none has a true match. ``probe_recall`` is the same metric over ``probes`` synthetic
    probe vectors. Both are at least ``min_recall``.

    A row is kept without links if its id or label is null, or if its vector is null, empty, zero, or has
    a null or non-finite element. There is one output row per input row. Duplicate rows count as links
    to each other, and rows that share an id share a component. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("The cosine threshold must lie between 0 and 1.")
    is_valid = f"vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0) AND {IS_FINITE}"
    label = F.col(within) if within else F.lit(0)
    fingerprint = (
        "struct(xxhash64(label, embedding) AS node, hash(label, embedding) AS check)"
    )
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"), label.alias("label"), "embedding"
    )
    if dict(rows.dtypes)["embedding"] != "array<float>":
        rows = rows.withColumn("embedding", F.col("embedding").cast("array<double>"))
    rows = rows.withColumn("point", F.expr(f"if({is_valid}, {fingerprint}, NULL)"))
    points = materialize(
        rows.filter(is_valid)
        .groupBy(
            "point", F.expr("xxhash64(label, size(embedding)) AS family"), "embedding"
        )
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("node", F.col("point.node"))
    )

    audit = RecallAudit.of(points, threshold, audit_size, probes)
    all_points = points.unionByName(audit.probes)
    for overlap, beam_width in ATTEMPTS:
        search = GraphSearch(threshold, beam=beam_width)
        matches = materialize(
            _search_shard_graphs(
                overlapping_shards(all_points, search, shard_size, overlap), search
            )
        )
        *recalls, failed_families = audit.judge(
            match_counts := materialize(_aggregate_match_counts(matches)), min_recall
        )
        logger.info(
            "Recalls %s with an overlap of %d and a beam of %d.",
            recalls,
            overlap,
            beam_width,
        )
        if not failed_families:
            break
    else:
        needs_fallback = F.col("family").isin(failed_families)
        exact_matches = _compare_exactly(
            all_points.filter(needs_fallback), threshold, shard_size
        )
        matches = materialize(matches.filter(~needs_fallback).union(exact_matches))
        *recalls, _ = audit.judge(
            match_counts := materialize(_aggregate_match_counts(matches)), min_recall
        )

    linked_points = (
        points.join(match_counts, "point", "left")
        .selectExpr(
            "point", "vec_id AS original", "copies - 1 + coalesce(`rows`, 0) AS n_links"
        )
        .filter("n_links > 0")
    )
    rows = materialize(
        lookup_join(
            rows.select("vec_id", "point"), linked_points, "point", "left"
        ).drop("point")
    )
    edges = matches.select("source", "target").union(rows.select("vec_id", "original"))
    components = connected_components(edges).withColumnRenamed("node", "vec_id")
    return lookup_join(rows, components, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.isnull("component").alias("kept"),
        F.round(F.lit(recalls[0]).cast("double"), 6).alias("audited_recall"),
        F.round(F.lit(recalls[1]).cast("double"), 6).alias("probe_recall"),
    )


def _search_shard_graphs(sharded_points: DataFrame, search: GraphSearch) -> DataFrame:
    """Build, merge and search the per-shard graphs. See :func:`_verify_tile_matches` for the output.

    A point's row index in its first shard determines its bitmask position (``word`` and ``bit``) in all
    shards. A point's matches mostly share that shard, so they fit in a few words.
    """

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        graph = search.build(normalized_embedding_matrix(shard).astype(np.float32))
        neighbours = list_array(
            (graph >= 0).sum(axis=1), shard["node"].to_numpy()[graph[graph >= 0]]
        )
        indexed = shard.select(["point", "shard", "slice"]).append_column(
            "row", [np.arange(len(shard))]
        )
        return indexed.append_column("neighbours", neighbours)

    point_field = f"point {dict(sharded_points.dtypes)['point']}"
    merged_graph = (
        sharded_points.groupBy("shard", "slice")
        .applyInArrow(
            build_shard_graph,
            f"{point_field}, shard bigint, slice bigint, row bigint, neighbours array<bigint>",
        )
        .groupBy("point")
        .agg(
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(neighbours)))) AS neighbours"
            ),
            F.expr("count(*) > 1 AS in_overlap"),
            F.expr("min_by(xxhash64(shard, slice, row div 64), shard) AS word"),
            F.expr("min_by(tinyint(row % 64), shard) AS bit"),
        )
    )
    # Points with different copy counts get different words, so that all bits in a word have the same weight.
    graph_points = sharded_points.join(merged_graph, "point").withColumn(
        "word", F.xxhash64("word", "copies")
    )
    return _search_tiles(graph_points, partial(_search_tile, search), search.threshold)


def _search_tile(search: GraphSearch, tile: pa.Table, exact: np.ndarray) -> np.ndarray:
    vectors = exact.astype(np.float32)
    slices = tile["slice"].to_numpy()
    candidates, (low, high) = (
        np.zeros((len(tile), len(tile)), bool),
        tile["tile"][0].as_py(),
    )
    for index_slice, query_slice in {(low, high), (high, low)}:
        nodes = np.flatnonzero(slices == index_slice)
        queries = np.flatnonzero(slices == query_slice)
        if len(nodes):
            external_queries = None if index_slice == query_slice else vectors[queries]
            candidates[np.ix_(queries, nodes)] = search.range_search(
                vectors[nodes], _build_local_graph(tile.take(nodes)), external_queries
            )
    return candidates


def _compare_exactly(points: DataFrame, threshold: float, shard_size: int) -> DataFrame:
    """Run the brute-force fallback: treat each family as one shard and compare all pairs, tile by tile."""

    def compare_all_pairs(tile: pa.Table, exact: np.ndarray) -> np.ndarray:
        slices, (low, high) = tile["slice"].to_numpy(), tile["tile"][0].as_py()
        in_this_tile = np.not_equal.outer(slices, slices) | (low == high)
        return (exact @ exact.T >= threshold - ZERO_TOLERANCE) & in_this_tile

    sliced = assign_slices(with_group_size(points, "family", "size"), shard_size)
    sharded_points = sliced.selectExpr(
        "*", "family AS shard", "false AS in_overlap", "0L AS word", "0Y AS bit"
    )
    return _search_tiles(sharded_points, compare_all_pairs, threshold)


def _search_tiles(
    sharded_points: DataFrame,
    find_candidates: Callable[[pa.Table, np.ndarray], np.ndarray],
    threshold: float,
) -> DataFrame:
    """Build one tile per pair of slices in a shard, then find and verify its candidate pairs."""

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        vectors = normalized_embedding_matrix(tile)
        return _verify_tile_matches(
            tile, vectors, find_candidates(tile, vectors), threshold
        )

    tiles = "explode(transform(sequence(0L, slices - 1), other -> sort_array(array(slice, other))))"
    schema = f"""point {dict(sharded_points.dtypes)['point']}, family bigint, source bigint, target bigint,
        partners bigint, rows bigint, masks array<struct<word: bigint, copies: bigint, bits: bigint>>"""
    return (
        sharded_points.withColumn("tile", F.expr(tiles))
        .groupBy("shard", "tile")
        .applyInArrow(process_tile, schema)
    )


def _verify_tile_matches(
    tile: pa.Table, exact: np.ndarray, candidates: np.ndarray, threshold: float
) -> pa.Table:
    """Verify candidates, and return each linked ``point`` with a spanning forest edge and its tile matches.

    Matches unique to this tile are counted in ``partners``, and their input rows in ``rows``. The rest are
    encoded as bits in ``masks``. Probes can find matches but never count as a match for another point.
    """
    left, right = nonzero_indices(np.triu(candidates | candidates.T, 1))
    verified = paired_dot_products(exact, left, exact, right) >= threshold
    left = left[verified]
    right = right[verified]
    copies = tile["copies"].to_numpy()
    is_match = np.zeros(candidates.shape, bool)
    is_match[left, right], is_match[right, left] = copies[right] > 0, copies[left] > 0

    non_probe = (copies[left] > 0) & (copies[right] > 0)
    root_by_row, (nodes, roots) = np.arange(len(tile)), spanning_forest_edges(
        left[non_probe], right[non_probe]
    )
    root_by_row[nodes] = roots
    in_overlap = tile["in_overlap"].to_numpy()
    both_in_overlap = np.outer(in_overlap, in_overlap)
    sources, targets = nonzero_indices(is_match & ~both_in_overlap)
    columns = {
        "point": tile["point"],
        "family": tile["family"],
        "source": tile["vec_id"],
        "target": tile["vec_id"].take(root_by_row),
        "partners": np.bincount(sources, minlength=len(tile)),
        "rows": np.bincount(sources, copies[targets], len(tile)).astype(np.int64),
        "masks": _build_match_bitmasks(tile, is_match & both_in_overlap),
    }
    return pa.table(columns).filter(is_match.any(axis=1))


def _build_match_bitmasks(tile: pa.Table, is_match: np.ndarray) -> pa.ListArray:
    """Encode each tile row's matches as a list of bitmask words, with one bit set in ``bits`` per match."""
    words, bits, copies = (tile[name].to_numpy() for name in ("word", "bit", "copies"))
    matched_indices = np.flatnonzero(is_match.any(axis=0))
    matched_indices = matched_indices[np.argsort(words[matched_indices])]
    sources, columns = nonzero_indices(is_match.take(matched_indices, axis=1))
    targets = matched_indices[columns]
    is_mask_start = np.ones(len(sources), bool)
    is_mask_start[1:] = (np.diff(sources) != 0) | (np.diff(words[targets]) != 0)
    starts = np.flatnonzero(is_mask_start)
    merged_bits = np.bitwise_or.reduceat(np.int64(1) << bits[targets], starts)
    masks = pa.StructArray.from_arrays(
        [words[targets[starts]], copies[targets[starts]], merged_bits],
        ["word", "copies", "bits"],
    )
    return list_array(np.bincount(sources[starts], minlength=len(tile)), masks)


def _aggregate_match_counts(matches: DataFrame) -> DataFrame:
    """Sum ``partners`` and ``rows`` per point, deduplicating matches found in multiple shards."""
    mask_counts = (
        matches.select("point", F.inline("masks"))
        .groupBy("point", "word", "copies")
        .agg(F.expr("bigint(bit_count(bit_or(bits))) AS partners"))
        .selectExpr("point", "partners", "partners * copies")
    )
    counts = matches.select("point", "partners", "rows").union(mask_counts)
    return counts.groupBy("point").agg(
        F.sum("partners").alias("partners"), F.sum("rows").alias("rows")
    )


def _build_local_graph(points: pa.Table) -> np.ndarray:
    """Restrict the merged adjacency lists to ``points``, as row indices. Input must be sorted by ``node``."""
    nodes = points["node"].to_numpy()
    adjacency = points["neighbours"].combine_chunks()
    targets = adjacency.flatten().to_numpy()
    sources = adjacency.value_parent_indices().to_numpy()
    target_indices = np.searchsorted(nodes, targets) % len(nodes)
    is_local = nodes[target_indices] == targets
    return padded_rows(sources[is_local], target_indices[is_local], len(nodes))
