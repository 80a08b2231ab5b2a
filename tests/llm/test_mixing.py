from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlytics.llm import jobs, mixing, tables
from postlytics.llm.mix_schedule import (
    MixSchedule,
    drawn_blocks,
    multinomial_parts,
    permute,
    tokens_per_weight,
)
from postlytics.llm.mixing import mix_sources, assign_cyclic_weights
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def reference_capped_allocation(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes) - sum(3 * sizes[n] for n in capped)
        uncapped_weight = sum(weights[n] for n in range(len(sizes)) if n not in capped)
        targets = [
            3 * size if n in capped else remaining * weights[n] / uncapped_weight
            for n, size in enumerate(sizes)
        ]
        if not (
            over_cap := {n for n, size in enumerate(sizes) if targets[n] > 3 * size}
        ):
            return targets
        capped |= over_cap


@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), min_size=1))
def test_targets_match_iterative_capped_allocation(sources):
    sizes, weights = zip(*sources, strict=True)

    def compute_totals_at_rate(rate):
        capped_tokens = sum(
            3 * size for size, weight in sources if rate * weight > 3 * size
        )
        return capped_tokens, sum(
            weight for size, weight in sources if rate * weight <= 3 * size
        )

    rate = tokens_per_weight(Fraction(sum(sizes)), compute_totals_at_rate)
    assert [min(rate * weight, 3 * size) for size, weight in sources] == pytest.approx(
        reference_capped_allocation(sizes, weights)
    )


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(0, 2**64 - 1))
def test_permute_returns_pseudorandom_permutation(size, key):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
    )
    assert sorted(permuted) == list(range(size))
    assert size < 500 or abs(np.corrcoef(permuted, np.arange(size))[0, 1]) < 0.3


def test_multinomial_parts_sum_to_quotas_with_expected_variance():
    quotas = np.array([50_000, 0, 30_000, 20_000])
    counts = np.array([part for _, part in multinomial_parts(quotas, 100, [0])])
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert set(counts.sum(axis=1)) == {100}
    assert counts.var(axis=0) == pytest.approx([25, 0, 21, 16], rel=0.2)


def test_independently_computed_runs_form_consistent_schedule():
    schedule = MixSchedule(
        np.array([1506, 0, 501]), pool_size=1, shard_blocks=3, seed=1
    )
    runs = [pa.record_batch({"id": [run]}) for run in range(schedule.runs)]
    quotas = {"source_size": [1003, 4000], "wanted": [3009, 1001], "draws": [1506, 501]}
    positions = {
        "source_number": [0, 2],
        "pool": [0, 2],
        "draws_before": [0, 0],
        "start": [0, 0],
    }
    blocks = pa.Table.from_batches(
        drawn_blocks([pa.record_batch(quotas | positions)], block_tokens=2, seed=1)
    )
    slots = (
        pa.Table.from_batches(schedule.slots(iter(runs)))
        .join(blocks, ["pool", "draw"])
        .to_pandas()
    )
    assert len(runs) > 2
    assert not slots.duplicated(["shard", "slot"]).any()
    assert slots.groupby("source_number")["length"].sum().to_dict() == {
        0: 3009,
        2: 1001,
    }
    draw_counts = slots.groupby(["source_number", "block"]).size()
    assert (set(draw_counts[0]), set(draw_counts[2])) == ({3}, {1})


@pytest.fixture(scope="module")
def rows():
    """Return document rows in which each token encodes its document ID and position."""
    doc_specs = [(doc_id, doc_id % 23 + 1, "big") for doc_id in range(150)] + [
        (200, 5000, "long"),
        (201, 9, "tiny"),
        (202, 300, None),
    ]
    doc_specs += [
        (None, 40, "big"),
        (203, 50, "unwanted"),
        (204, 0, "blank"),
        *[(205, 30, "long")] * 3,
    ]
    return [
        (doc_id, "".join(f"{doc_id}:{i}\n" for i in range(size)), source)
        for doc_id, size, source in doc_specs
    ] + [(206, None, "big")]


WEIGHTS = {"big": 1, "long": 2, "tiny": 5, None: 1, "blank": 1}


@pytest.mark.parametrize("huge", [False, True])
def test_sources_meet_targets_and_blocks_match_source_text(
    request, spark, monkeypatch, rows, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(mixing, "POOLS", 2)
    docs_df = documents(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    mix = mix_sources(docs_df, WEIGHTS, block_tokens=16, shard_blocks=10)
    usage = mix.usage().collect()
    blocks = mix.blocks(docs_df).collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (n, len((text or "").split())) for n, text, _ in rows
    )
    targets = {row.source: row.target for row in usage}
    assert [targets[name] for name in ("tiny", None, "blank", "unwanted")] == [
        27,
        900,
        0,
        0,
    ]
    assert targets["long"] == pytest.approx(2 * targets["big"])
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in usage))
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == round(target)
        assert (
            sum(block.n_tokens < 16 for block in blocks if block.source == source) <= 3
        )
    for row in usage:
        epochs = int(row.target // max(row.source_size, 1))
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size

    assert sorted(block[:2] for block in blocks) == [
        divmod(index, 10) for index in range(len(blocks))
    ]
    tokens_by_doc = Counter()
    for block in blocks:
        assert len("".join(block.texts).split()) == block.n_tokens <= 16
        for doc_id, text in zip(block.doc_ids, block.texts, strict=True):
            assert any(
                doc_id == row[0] and block.source == row[2] and text in row[1]
                for row in rows
            )
            tokens_by_doc[doc_id] += len(text.split())
    assert tokens_by_doc == sum(
        (Counter({row.doc_id: row.taken}) for row in usage), Counter()
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, rows):
    def collect_usage(df, seed):
        return collect_sorted_rows(
            mix_sources(df, WEIGHTS, block_tokens=16, seed=seed).usage()
        )

    docs_df = documents(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    assert (
        collect_usage(
            documents(spark, rows[::-1], SOURCE_DOCUMENTS_SCHEMA).repartition(5), 0
        )
        == collect_usage(docs_df, 0)
        != collect_usage(docs_df, 1)
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark,
        [(0, "", source) for source in (None, "a", "😀", "Z", "￿", "a")],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    assert dict(assign_cyclic_weights(docs_df, (5, 2, 1)).collect()) == {
        "Z": 5,
        "a": 2,
        "￿": 1,
        "😀": 5,
        None: 2,
    }


def test_meets_targets_with_high_source_cardinality(spark):
    num_sources = 100_001
    docs_df = spark.range(num_sources).selectExpr(
        "id AS doc_id", "repeat('w ', id % 7 + 1) AS text", "lpad(id, 6, '0') AS source"
    )
    usage = (
        mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
        .usage()
        .toArrow()
        .sort_by("doc_id")
    )
    targets = reference_capped_allocation(
        [n % 7 + 1 for n in range(num_sources)], [5, 2, 1] * num_sources
    )
    np.testing.assert_allclose(usage["target"], targets)
    assert usage["taken"].to_pylist() == list(map(round, targets))


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [], SOURCE_DOCUMENTS_SCHEMA)
    mix = mix_sources(docs_df, {})
    assert mix.usage().collect() == mix.blocks(docs_df).collect() == []


def test_job_matches_reference_allocation_on_sample_data(spark, sample_dir):
    sizes = Counter()
    for doc in tables.read_documents(spark, sample_dir).collect():
        sizes[doc.source] += len(doc.text.encode().split())
    source_names = sorted(sizes)
    targets = reference_capped_allocation(
        [sizes[name] for name in source_names], [5, 2, 1] * len(source_names)
    )
    result = jobs.source_mix(spark, sample_dir).toPandas()
    assert (result["taken"] <= 3 * result["size"]).all()
    source_stats = result.groupby("source").agg(
        {"source_size": "max", "target": "max", "taken": "sum"}
    )
    assert source_stats["source_size"].to_dict() == sizes
    assert source_stats["target"].tolist() == pytest.approx(targets)
    assert source_stats["taken"].tolist() == pytest.approx(targets, abs=0.5)
