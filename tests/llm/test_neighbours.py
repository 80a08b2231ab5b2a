import math
from collections import defaultdict
from functools import reduce
from itertools import product
from operator import add

import numpy as np
import pyarrow as pa
import pytest

from postlytics.llm import jobs, neighbours, reranking, tables
from postlytics.llm.neighbours import nearest_neighbours
from postlytics.llm.stable_hashing import (
    LshConfig,
    cheapest_hashing,
    transform_index_vectors,
    transform_query_vectors,
)
from tests.llm.corpora import documents

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def inner_product(a, b):
    return reduce(add, (x * y for x, y in zip(a, b, strict=True)))


def brute_force(vectors, query_ids, k):
    def get_top_k(query_id):
        scored = [
            (-inner_product(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        return [(vec_id, -neg_score) for neg_score, vec_id in sorted(scored)[:k]]

    return {query_id: get_top_k(query_id) for query_id in query_ids}


def collect_neighbour_lists(result_df):
    neighbour_lists = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbour_lists[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbour_lists[row.query_id])
    return neighbour_lists


def validate_and_compute_recall(actual, vectors, query_ids, k):
    """Assert that each query has k sorted neighbours with exact scores, then return mean recall@k."""
    assert actual.keys() == set(query_ids)
    for query_id, matches in actual.items():
        rescored = {
            (vec_id, inner_product(vectors[query_id], vectors[vec_id]))
            for vec_id, _ in matches
            if vec_id != query_id
        }
        assert len(matches) == k and matches == sorted(
            rescored, key=lambda match: (-match[1], match[0])
        )
    expected = brute_force(vectors, query_ids, k)
    return np.mean(
        [
            len(set(actual[query_id]) & set(expected[query_id])) / k
            for query_id in query_ids
        ]
    )


def search(spark, vectors, every, **options):
    vectors_df = documents(spark, list(vectors.items()), VECTORS_SCHEMA)
    return nearest_neighbours(
        vectors_df, vectors_df.filter(f"vec_id % {every} = 0"), **options
    )


def make_clustered_vectors(count, clusters=60, dimensions=16):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((clusters, dimensions))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return centres[rng.integers(clusters, size=count)] + 0.02 * rng.standard_normal(
        (count, dimensions)
    )


def test_probes_buckets_in_distance_order():
    lsh = LshConfig(tables=1, functions=4, width=1.0, probes=81)
    points = make_clustered_vectors(20)
    (sequences,), (projections, weights) = lsh.probe_sequences(points), lsh._project(
        points, 0
    )
    assert sequences[:, 0].tolist() == lsh.buckets(points, 0).tolist()
    offsets = np.array(list(product([-1, 0, 1], repeat=4)))
    for projection, sequence in zip(projections, sequences, strict=True):
        costs = (
            np.select([offsets < 0, offsets > 0], [projection % 1, 1 - projection % 1])
            ** 2
        ).sum(axis=1)
        slots = np.floor(projection).astype(int) + offsets[costs.argsort()]
        assert sequence.tolist() == (slots @ weights).tolist()


def test_transformed_distances_preserve_inner_product_ranking():
    vectors = make_clustered_vectors(50) * np.linspace(0.1, 9, 50)[:, None]
    points = transform_index_vectors(vectors, np.linalg.norm(vectors, axis=1).max())
    distances = np.linalg.norm(points - transform_query_vectors(vectors[:1]), axis=1)
    assert distances.argsort().tolist() == (-vectors @ vectors[0]).argsort().tolist()


def test_lsh_yields_few_candidates_on_clustered_vectors():
    vectors = make_clustered_vectors(20_000, clusters=400)
    points = transform_index_vectors(vectors, np.linalg.norm(vectors, axis=1).max())
    queries = transform_query_vectors(vectors[:100])
    true_neighbours = points[(-vectors[:100] @ vectors.T).argsort(axis=1)[:, :10]]
    lsh = cheapest_hashing(
        queries, true_neighbours, points[:2_000], len(points), tables=3, recall=0.95
    )
    num_candidates = sum(
        np.isin(lsh.buckets(points, table), keys).sum()
        for table, sequences in enumerate(lsh.probe_sequences(queries[:20]))
        for keys in sequences
    )
    assert lsh.probes > 1 and num_candidates / 20 < 0.1 * len(points)


def test_reranker_stays_exact_when_ties_exceed_capacity(monkeypatch):
    monkeypatch.setattr(reranking, "_PAIRS_AT_ONCE", 50)
    vectors = dict(
        enumerate(
            np.random.default_rng(0).integers(-1, 2, (120, 3)).astype(float).tolist()
        )
    )
    vector_table = pa.table(
        {"vec_id": list(vectors), "embedding": list(vectors.values())}
    )
    reranker = reranking.TopKReranker(vector_table[:10], vector_table, 7)
    for start in (80, 0, 40):
        reranker.offer(np.arange(10), slice(start, start + 40))
    expected = [
        (query_id, *match)
        for query_id, top_k in brute_force(vectors, range(10), 7).items()
        for match in top_k
    ]
    assert [tuple(row.values()) for row in reranker.matches().to_pylist()] == expected


def test_tiled_search_handles_varying_norms_and_many_duplicates(
    spark, monkeypatch, at_any_size
):
    monkeypatch.setattr(neighbours, "TILE_VALUES", 16 * 40)
    scaled = make_clustered_vectors(600) * np.random.default_rng(4).uniform(
        0.5, 2, (600, 1)
    )
    vectors = dict(
        enumerate(
            [
                *scaled.tolist(),
                *make_clustered_vectors(300, clusters=1).tolist(),
                *[[0.5] * 16] * 300,
            ]
        )
    )
    actual = collect_neighbour_lists(search(spark, vectors, every=10, k=10))
    assert validate_and_compute_recall(actual, vectors, range(0, 1_200, 10), 10) >= 0.9
    assert [vec_id for vec_id, _ in actual[900]] == list(range(901, 911))


@pytest.mark.parametrize(
    ("huge", "k"), [(3, 10), (25, 2)], ids=["some neighbours", "all neighbours"]
)
def test_finds_high_norm_outliers_without_inflating_buckets(
    spark, monkeypatch, huge, k
):
    points = make_clustered_vectors(3_000)
    candidate_fractions = []
    points[1 : huge + 1] *= 1e6

    def spy_cheapest_hashing(queries, true_neighbours, sample, *args):
        lsh = cheapest_hashing(queries, true_neighbours, sample, *args)
        for table, sequences in enumerate(lsh.probe_sequences(queries)):
            candidate_fractions.extend(
                np.isin(lsh.buckets(sample, table), keys).mean() for keys in sequences
            )
        return lsh

    monkeypatch.setattr(neighbours, "cheapest_hashing", spy_cheapest_hashing)
    vectors = dict(enumerate(points.tolist()))
    actual = collect_neighbour_lists(search(spark, vectors, every=30, k=k))
    assert validate_and_compute_recall(actual, vectors, range(0, 3_000, 30), k) >= 0.9
    for query_id, top_k in brute_force(vectors, actual, k).items():
        assert {match for match in top_k if 1 <= match[0] <= huge} <= set(
            actual[query_id]
        )
    assert np.mean(candidate_fractions) < 0.1


def test_low_recall_search_widens_until_exact(spark, monkeypatch):
    monkeypatch.setattr(
        neighbours,
        "cheapest_hashing",
        lambda *_: LshConfig(1, functions=2, width=1.0, probes=1),
    )
    vectors = dict(
        enumerate(np.random.default_rng(5).standard_normal((300, 16)).tolist())
    )
    low_recall_df = search(spark, vectors, every=10, k=5, min_recall=0)
    assert (
        validate_and_compute_recall(
            collect_neighbour_lists(low_recall_df), vectors, range(0, 300, 10), 5
        )
        < 0.6
    )
    assert low_recall_df.first().audited_recall < 0.6
    assert collect_neighbour_lists(
        search(spark, vectors, every=10, k=5)
    ) == brute_force(vectors, range(0, 300, 10), 5)


def test_handles_invalid_vectors_duplicate_ids_and_conflicting_columns(spark):
    valid = {
        0: [1.0, 0],
        1: [1.0, 5],
        2: [1.0, -5],
        -(2**63): [-3.0, 0],
        2**63 - 1: [1e-150, 0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1],
        [math.inf, 1],
        [1.0] * 50_000,
    ]
    rows = [
        *valid.items(),
        (0, [1.0, 0]),
        (1, [0.5, 9]),
        (None, [9.0, 9]),
        *enumerate(invalid, 10),
    ]
    vectors_df = documents(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS score", "0 AS rank", "0 AS squares"
    )
    assert collect_neighbour_lists(
        nearest_neighbours(vectors_df, vectors_df)
    ) == brute_force(valid, valid, 20)


@pytest.mark.parametrize(
    "vectors",
    [{}, {0: [1.0]}, {1: [1.0], 3: [2.0]}],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_rows_without_queries_or_candidates(spark, vectors):
    result_df = search(spark, vectors, every=2)
    assert (result_df.columns, result_df.count()) == (
        ["query_id", "rank", "vec_id", "score", "audited_recall"],
        0,
    )


def test_job_achieves_at_least_90_percent_recall(spark, samples):
    input_dir = str(samples / "sf0.1")
    vectors = dict(
        tables.read_embeddings(spark, input_dir).select("vec_id", "embedding").collect()
    )
    result_df = jobs.embedding_neighbours(spark, input_dir)
    recall = validate_and_compute_recall(
        collect_neighbour_lists(result_df),
        vectors,
        [vec_id for vec_id in vectors if vec_id % 20 == 0],
        20,
    )
    assert 0.9 <= recall < 1 and result_df.first().audited_recall == pytest.approx(
        recall, abs=0.03
    )
