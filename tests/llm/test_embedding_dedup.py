import math
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from postlytics.llm import embedding_dedup, jobs, recall_audit
from postlytics.llm.embedding_dedup import embedding_groups
from postlytics.llm.proximity_graph import GraphSearch
from postlytics.llm.vector_shards import assign_slices
from postlytics.llm.vectors import normalize_rows
from tests.llm.corpora import collect_by_id, documents, reference_connected_components

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_clustered_vectors(cluster_sizes, dimensions=32, seed=0):
    """Generate shuffled clusters of noisy duplicates with cosine similarities both above and below 0.98."""
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        normalize_rows(rng.normal(size=(len(cluster_sizes), dimensions))),
        cluster_sizes,
        axis=0,
    )
    noise = rng.normal(size=centroids.shape) * rng.uniform(
        0.03, 0.15, (len(centroids), 1)
    )
    return rng.permutation(
        normalize_rows(centroids + noise / math.sqrt(dimensions))
    ).astype(np.float32)


def exact_adjacency_matrix(vectors):
    return (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & ~np.eye(
        len(vectors), dtype=bool
    )


@pytest.mark.parametrize("dimensions", [3, 64])
def test_graph_search_has_high_recall_with_skewed_cluster_sizes(dimensions):
    vectors = make_clustered_vectors([500, 40, *[2] * 200, *[1] * 600], dimensions)
    search = GraphSearch(0.98)
    graph = search.build(vectors)
    assert graph.shape == (len(vectors), search.degree)
    actual = search.range_search(vectors, graph)
    expected = exact_adjacency_matrix(vectors)
    has_links = expected.any(axis=1)
    recalls = ((actual | actual.T) & expected)[has_links].sum(axis=1) / expected[
        has_links
    ].sum(axis=1)
    assert recalls.mean() > 0.99


def test_batched_search_expands_same_nodes_as_sequential_search():
    vectors = make_clustered_vectors([1] * 300)
    search = GraphSearch(0.98, degree=6, beam=5)
    graph = search.build(vectors)
    queries = make_clustered_vectors([1] * 40, seed=1)
    batched = search._greedy_search(
        vectors, graph, queries, np.zeros((len(queries), 1), int)
    )
    for query, visited in zip(queries, batched, strict=True):
        seen, expanded, distances = {0}, [], 1 - vectors @ query
        while frontier := [
            n
            for n in sorted(seen, key=distances.item)[: search.beam]
            if n not in expanded
        ]:
            expanded.append(frontier[0])
            seen |= set(graph[frontier[0]].tolist()) - {-1}
        assert visited[visited >= 0].tolist() == expanded


@pytest.mark.parametrize("size", [1, 2, 400])
def test_graph_has_no_duplicate_edges_self_loops_or_occluded_edges(size):
    vectors = make_clustered_vectors([1] * size, dimensions=8)
    search = GraphSearch(0.98)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    for node, row in enumerate(search.build(vectors)):
        neighbours = row[row >= 0].tolist()
        assert len({node, *neighbours}) == len(neighbours) + 1
        for nearer, farther in combinations(neighbours, 2):
            assert (
                search.alpha * distances[nearer, farther]
                >= distances[node, farther] - 1e-4
            )


@pytest.fixture
def graph_alone(monkeypatch):
    monkeypatch.setattr(
        embedding_dedup,
        "_compare_exactly",
        mock.Mock(side_effect=AssertionError("Too few links.")),
    )


class Blind(GraphSearch):
    def range_search(self, vectors, graph, queries=None):
        return np.zeros_like(super().range_search(vectors, graph, queries))


def test_overlapping_and_sliced_shards_match_brute_force(
    spark, at_any_size, graph_alone
):
    vectors = make_clustered_vectors([500, 30, *[3] * 100, *[1] * 700])
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    expected = exact_adjacency_matrix(vectors) & np.equal.outer(labels, labels)
    rows = [
        (n, (vector * 2.0 ** (n % 5)).tolist(), labels[n])
        for n, vector in enumerate(vectors)
    ]
    result = (
        embedding_groups(documents(spark, rows, VECTORS_SCHEMA), shard_size=200)
        .orderBy("vec_id")
        .toArrow()
    )
    n_links = result["n_links"].to_numpy()
    components = result["component_id"].to_numpy()
    assert (n_links <= expected.sum(axis=1)).all()
    assert n_links.sum() >= 0.99 * expected.sum()
    ground_truth = np.array(
        list(
            reference_connected_components(
                range(len(rows)), np.argwhere(expected).tolist()
            ).values()
        )
    )
    assert (ground_truth[components] == ground_truth).all()
    assert (components == ground_truth).mean() > 0.99
    assert result["kept"].to_pylist() == (components == np.arange(len(rows))).tolist()
    has_links = expected.any(axis=1)
    assert result["audited_recall"][0].as_py() == pytest.approx(
        (n_links[has_links] / expected.sum(1)[has_links]).mean(), abs=1e-6
    )


@pytest.mark.parametrize("slices", [1, 2])
def test_link_found_only_by_later_search_is_counted_once(
    spark, monkeypatch, graph_alone, slices
):
    class PartialRecallSearch(GraphSearch):
        def range_search(self, vectors, graph, queries=None):
            return (
                super().range_search(vectors, graph, queries)
                & (vectors[:, 0] > 0).all()
            )

    def assign_two_shards(points, *_):
        first_shard = points.selectExpr(
            "*", "1L AS shard", f"{slices}L AS slices", f"vec_id % {slices} AS slice"
        )
        return first_shard.union(
            points.filter("vec_id < 4").selectExpr("*", "2L", "1L", "0L")
        )

    similar = [[1.0, 0.0], [1.0, 0.05], [1.0, 0.1], [1.0, 0.1]]
    distractors = [[-1.0, 0.0], [-1.0, 1.0]]
    rows = [(n, vector, 0) for n, vector in enumerate(similar + distractors)]
    monkeypatch.setattr(embedding_dedup, "GraphSearch", PartialRecallSearch)
    monkeypatch.setattr(embedding_dedup, "overlapping_shards", assign_two_shards)
    result = embedding_groups(documents(spark, rows, VECTORS_SCHEMA), probes=0).orderBy(
        "vec_id"
    )
    assert result.select("n_links", "component_id").collect() == [(3, 0)] * 4 + [
        (0, 4),
        (0, 5),
    ]


def test_partial_shard_matches_merge_into_exact_link_counts_for_large_cluster(
    spark, monkeypatch, graph_alone
):
    def is_match(left, right, shard):
        return (np.multiply.outer(left, right) + np.add.outer(left, right)) % (
            shard + 2
        ) == 0

    def fake_search_tile(_, tile, exact):
        ids, slices, (low, high) = (
            tile["vec_id"].to_numpy(),
            tile["slice"].to_numpy(),
            tile["tile"][0],
        )
        tile_mask = np.not_equal.outer(slices, slices) | (low == high)
        return is_match(ids, ids, tile["shard"][0].as_py()) & tile_mask

    def assign_three_shards(points, *_):
        members = points.selectExpr("*", "explode(sequence(1L, 3L)) AS shard")
        return assign_slices(
            members.filter("vec_id % 5 >= shard - 1").selectExpr(
                "*", "4 - shard AS size"
            ),
            1,
        )

    ids = np.arange(400)
    copies = 1 + (ids % 7 == 0) + (ids % 50 == 0)
    df = documents(
        spark,
        [(n, [1.0, n / 10_000], 0) for n in np.repeat(ids, copies).tolist()],
        VECTORS_SCHEMA,
    )
    monkeypatch.setattr(embedding_dedup, "_search_tile", fake_search_tile)
    monkeypatch.setattr(embedding_dedup, "overlapping_shards", assign_three_shards)
    result = collect_by_id(
        embedding_groups(df, min_recall=0, probes=0).distinct(), "vec_id"
    )

    expected = np.zeros((len(ids), len(ids)), bool)
    for shard in (1, 2, 3):
        expected |= is_match(ids, ids, shard) & np.outer(*[ids % 5 >= shard - 1] * 2)
    np.fill_diagonal(expected, False)
    assert [result[n].n_links for n in ids] == (expected @ copies + copies - 1).tolist()


def test_dense_cluster_links_are_fully_packed_into_bitmasks():
    rows = np.arange(640)
    tile = pa.table(
        {"word": rows // 64, "bit": np.int8(rows % 64), "copies": np.ones_like(rows)}
    )
    masks = embedding_dedup._build_match_bitmasks(tile, ~np.eye(len(rows), dtype=bool))
    assert masks.value_lengths().to_pylist() == [10] * len(rows)
    assert (
        np.bitwise_count(masks.flatten().field("bits").to_numpy().view(np.uint64)).sum()
        == 640 * 639
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (200, [1.0, 0.0], None),
        (201, [1.0, 0.0], None),
        (202, [1.0, 0.0], 2),
        (203, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(None, [1.0, 0.0], 1), (204, [-1.0, 0.0], 1)]
    chain = [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (4, [3e38, 0.0], 1),
        (2, [1.0, 0.15], 1),
        (1, [1.0, 0.3], 1),
    ]
    result = [
        tuple(row)[:4]
        for row in embedding_groups(
            documents(spark, rows + chain, VECTORS_SCHEMA)
        ).collect()
    ]
    expected = [
        (3, 3, 1, False),
        (3, 3, 1, False),
        (4, 3, 1, False),
        (2, 4, 1, False),
        (1, 1, 1, True),
    ]
    assert sorted(result, key=repr) == sorted(
        expected + [(row[0], 0, row[0], True) for row in rows], key=repr
    )
    assert embedding_groups(documents(spark, [], VECTORS_SCHEMA)).collect() == []


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (0, [1.0, 0, 0, 0], 0),
        (1, [1.0, 1, 1, 1], 0),
        (2, [1.0, -1, -1, -1.0001], 0),
    ]
    result = embedding_groups(
        documents(spark, rows, VECTORS_SCHEMA), threshold=0.5
    ).orderBy("vec_id")
    assert result.select("n_links", "component_id").collect() == [
        (1, 0),
        (1, 0),
        (0, 2),
    ]


def test_failed_recall_audit_retries_with_more_shard_overlap(
    spark, monkeypatch, graph_alone, caplog
):
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(make_clustered_vectors([1] * 400, dimensions=3))
    ]
    monkeypatch.setattr(embedding_dedup, "ATTEMPTS", ((1, 24), (3, 24)))
    with caplog.at_level("INFO", embedding_dedup.__name__):
        assert (
            embedding_groups(documents(spark, rows, VECTORS_SCHEMA), shard_size=80)
            .first()
            .audited_recall
            >= 0.95
        )
    assert "overlap of 3" in caplog.text


def test_links_in_overlapping_shards_come_only_from_graph_search(spark, monkeypatch):
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(make_clustered_vectors([2] * 150))
    ]
    monkeypatch.setattr(embedding_dedup, "GraphSearch", Blind)
    result = embedding_groups(
        documents(spark, rows, VECTORS_SCHEMA), shard_size=100, min_recall=0
    )
    assert result.select(
        "n_links", "audited_recall", "probe_recall"
    ).distinct().collect() == [(0, 0, 0)]


def test_low_probe_recall_falls_back_to_exact_search_and_finds_rare_pair(
    spark, monkeypatch
):
    vectors = np.eye(60)
    vectors[1] = vectors[0] + 0.1 * vectors[1]
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    monkeypatch.setattr(embedding_dedup, "GraphSearch", Blind)
    monkeypatch.setattr(embedding_dedup, "ATTEMPTS", ((2, 24),))
    result = embedding_groups(
        documents(spark, rows, VECTORS_SCHEMA), shard_size=40, audit_size=4
    )
    assert sorted(result.filter("n_links > 0").collect()) == [
        (0, 1, 0, True, None, 1),
        (1, 1, 0, False, None, 1),
    ]


def test_audit_uses_small_sample_and_probe_recall_when_no_duplicates(spark):
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(np.eye(30))]
    with mock.patch.object(
        recall_audit, "_partners", wraps=recall_audit._partners
    ) as brute_force_spy:
        result = embedding_groups(
            documents(spark, rows, VECTORS_SCHEMA), audit_size=3, probes=2
        )
    assert [len(call.args[1]) for call in brute_force_spy.call_args_list] == [5]
    assert dict(result.dtypes)["audited_recall"] == "double"
    assert result.drop("vec_id", "component_id").collect() == [(0, True, None, 1)] * 30


def test_job_matches_brute_force_on_sample_with_injected_near_duplicates(
    spark, sample_dir, tmp_path
):
    table = spark.read.parquet(f"{sample_dir}/embeddings.parquet").toArrow()
    original = np.array(table["embedding"].to_pylist(), np.float32)
    vectors = np.vstack(
        [
            original,
            original
            + np.float32(0.2)
            * make_clustered_vectors([1] * len(original), original.shape[1]),
        ]
    )
    labels = np.tile(table["label"].to_numpy(), 2)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels, strict=True))
    documents(spark, rows, VECTORS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = (exact_adjacency_matrix(vectors) & np.equal.outer(labels, labels)).sum(
        axis=1
    )
    result = collect_by_id(
        jobs.near_duplicate_embeddings(spark, str(tmp_path)), "vec_id"
    )
    assert [result[n].n_links for n in range(len(rows))] == expected.tolist()
    assert 0.1 < expected.mean() < 0.9
