import math

import numpy as np
import pytest

from postlytics.llm import eigen_refinement, jobs, tables
from postlytics.llm.eigen_refinement import (
    compute_eigenpairs,
    refinement_step,
    single_precision_eigenvectors,
)
from postlytics.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    identity_error,
    whiten,
)
from postlytics.sources.stored import StoredTable
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_by_id, documents

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
SPECTRA = {
    "apart": np.linspace(1, 2, 40),
    "graded": np.logspace(0, -12, 40),
    "closer than single precision": [
        *(1 + 1e-9 * np.arange(10)),
        *np.linspace(2, 3, 30),
    ],
    "clusters within clusters": [
        1,
        1 + 1e-13,
        1 + 2e-13,
        1 + 1e-7,
        1 + 1e-7 + 1e-12,
        2,
        3,
    ],
    "repeated and zero": [0, 0, 0, 1, 1, 1, 1, 5],
    "all equal": [3] * 6,
    "beyond the range of single precision": 1e60 * np.arange(1, 9),
    "dense": np.linspace(1, 1.01, 400),
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


def residual(matrix, vectors):
    values = np.diag(vectors.T @ matrix @ vectors)
    return np.abs(matrix @ vectors - vectors * values).max() / np.abs(values).max()


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_eigenpairs_reach_double_precision(spectrum):
    for seed in range(5):
        matrix, _ = make_matrix_with_spectrum(spectrum, seed)
        values, vectors = compute_eigenpairs(matrix)
        np.testing.assert_allclose(
            values, sorted(spectrum, reverse=True), atol=1e-14 * max(spectrum)
        )
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-14)
        assert residual(matrix, vectors) < 1e-14


def test_refinement_step_doubles_accurate_digits():
    matrix, _ = make_matrix_with_spectrum(SPECTRA["apart"])
    initial = single_precision_eigenvectors(matrix)
    refined, clusters, _ = refinement_step(matrix, initial.astype(float))
    assert (initial.dtype, clusters) == (np.float32, [])
    assert (
        residual(matrix, initial.astype(float))
        > 1e-9
        > 1e-11
        > residual(matrix, refined)
    )


def test_clustered_eigenvalues_require_subproblem_solves(monkeypatch):
    matrix, basis = make_matrix_with_spectrum(SPECTRA["closer than single precision"])

    def min_cosine_similarity():
        return np.abs(np.diag(compute_eigenpairs(matrix)[1][:, ::-1].T @ basis)).min()

    assert min_cosine_similarity() > 1 - 1e-10

    def refine_without_clusters(*args):
        vectors, _, correction = refinement_step(*args)
        return vectors, [], correction

    monkeypatch.setattr(eigen_refinement, "refinement_step", refine_without_clusters)
    assert min_cosine_similarity() < 0.9


def test_whitening_gives_identity_covariance_with_large_mean(spark):
    rng = np.random.default_rng(1)
    points = 1e8 + rng.standard_normal((5_000, 6)) @ rng.standard_normal((6, 6))
    df = documents(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    model = fit_whitening(df)
    np.testing.assert_allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1],
        rtol=1e-9,
    )
    whitened = np.array([row.whitened for row in whiten(df, model).collect()])
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(6), atol=1e-9)
    assert (
        identity_error(df, model)
        < 1e-9
        < 0.01
        < identity_error(df.where("vec_id < 100"), model)
    )


def test_whitening_handles_invalid_vectors_duplicates_and_null_ids(spark):
    valid_rows = [
        (0, [1.0, 0, 7]),
        (1, [-1.0, 0, 7]),
        (2, [0, 1.0, 7]),
        (None, [0, -1.0, 7]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 0],
        [math.nan, 0, 0],
        [math.inf, 0, 0],
        [1.0] * 50_000,
    ]
    rows = [*valid_rows, *valid_rows, *enumerate(invalid_vectors, 10)]
    df = documents(spark, rows, VECTORS_SCHEMA).selectExpr("*", "1 AS whitened")
    model = fit_whitening(df)
    assert (model.count, model.variances.tolist(), model.explained.tolist()) == (
        8,
        [0.5] * 2,
        [0.5] * 2,
    )
    result = whiten(df, model)
    assert (result.columns, result.count()) == (
        ["vec_id", "embedding", *CONFLICTING_COLUMNS, "whitened"],
        15,
    )
    norms = {
        key: row.whitened and math.hypot(*row.whitened)
        for key, row in collect_by_id(result, "vec_id").items()
    }
    assert norms == dict.fromkeys(range(10, 17)) | dict.fromkeys(
        [0, 1, 2, None], pytest.approx(2**0.5)
    )


@pytest.mark.parametrize(
    "vectors", [[], [None], [[0.1, 0.7]] * 30], ids=["empty", "null", "equal"]
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    df = documents(spark, list(enumerate(vectors)), VECTORS_SCHEMA)
    model = fit_whitening(df)
    assert (len(model.variances), identity_error(df, model)) == (0, None)
    assert not any(row.whitened for row in whiten(df, model).collect())
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "vectors", [[], [[1.0, 2]], [[1.0, 2, 3], [0, 5.0, 1], [7.0, 7, 2]]], ids=str
)
def test_model_save_load_round_trip(spark, folder, vectors):
    model = fit_whitening(documents(spark, list(enumerate(vectors)), VECTORS_SCHEMA))
    model.save(StoredTable(folder))
    np.testing.assert_equal(vars(WhiteningModel.load(StoredTable(folder))), vars(model))


def test_later_exports_reuse_first_fitted_model(spark, tmp_path, folder):
    def export(name, vectors, **options):
        df = documents(spark, list(enumerate(vectors)), VECTORS_SCHEMA)
        df.write.parquet(str(tmp_path / name / "embeddings.parquet"))
        exported_df = jobs.export_whitened(
            spark, str(tmp_path / name), folder.path, **options
        )
        return np.array(
            [row.whitened for row in exported_df.orderBy("vec_id").collect()]
        )

    vectors = np.random.default_rng(3).standard_normal((50, 4)).tolist()
    assert len(export("empty", [])) == 0
    first = export("first", vectors)
    np.testing.assert_allclose(np.cov(first.T, bias=True), np.eye(4), atol=1e-12)
    np.testing.assert_allclose(
        export("later", vectors[:3], components=2), first[:3, :2], atol=1e-12
    )


def assert_job_equals_dense_version(spark, input_dir):
    quantized = {
        row.vec_id: tuple(math.floor(256 * x) for x in row.embedding)
        for row in tables.read_embeddings(spark, input_dir).collect()
        if row.embedding
        and all(x is not None and math.isfinite(x) for x in row.embedding)
    }
    train = np.array(list(set(quantized.values())))
    values, vectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(train.T, bias=True))
    )
    points = np.array([quantized[vec_id] for vec_id in sorted(quantized)])
    expected = (points - train.mean(axis=0)) @ vectors[:, :4] / np.sqrt(values[:4])

    result = (
        jobs.whitened_embeddings(spark, input_dir)
        .orderBy("vec_id", "component")
        .toArrow()
        .to_pandas()
    )
    assert result.vec_id.tolist()[::4] == sorted(quantized)
    assert (result.component.tolist(), set(result.n)) == (
        [1, 2, 3, 4] * len(quantized),
        {len(train)},
    )
    assert (
        result.deviation.tolist()[::4]
        == ((len(train) * points - train.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    whitened = result.whitened.to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-10
    )
    np.testing.assert_allclose(
        result.explained[:4], values[:4] / values.sum(), rtol=1e-12
    )
    assert result.identity_error.nunique() == 1 and result.identity_error[0] < 1e-12


def test_job_matches_dense_reference(spark, sample_dir):
    assert_job_equals_dense_version(spark, sample_dir)


def test_job_deduplicates_quantized_vectors_before_fitting(spark, tmp_path):
    vectors = np.random.default_rng(2).standard_normal((40, 5)).tolist()
    near_duplicates = [[0.5 + n * 1e-6, -0.0, 0, -1e-9, 1] for n in range(60)]
    df = documents(
        spark,
        list(enumerate([*vectors, *near_duplicates, None, [math.nan] * 5])),
        VECTORS_SCHEMA,
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_job_equals_dense_version(spark, str(tmp_path))
