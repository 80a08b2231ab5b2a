import runpy

import pytest

import corpus_pipeline
from postlytics.sources.workspace import materialize
from tests.llm.corpora import documents, make_random_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = make_random_text("footer", 10)
ITEM = make_random_text("item", 20)
LINES = [make_random_text(f"line {n}", 20) for n in range(6)]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = {
        0: f"{make_random_text(0)}\n{FOOTER}",
        1: f"{make_random_text(1)}\n{FOOTER}s",
        2: make_random_text(2, 20_000),
        3: "1234 5678",
        4: None,
        5: "",
        6: FOOTER,
        7: make_random_text(2, 20_000) + " and a few more words",
        8: f"{make_random_text(8)} {ITEM}",
        None: make_random_text(9),
        11: "\n".join(LINES),
        12: "\n".join([*LINES[:5], f"{LINES[5]} with a change"]),
        13: "\n".join([f"Another opening {LINES[0]}", *LINES[1:]]),
        14: f"{LINES[0]}\n{make_random_text(14)}",
    }
    rows = [
        (doc_id, text, "xx", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    rows += [(10, make_random_text(10), None, None, None)] * 2
    input_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS removed_lines"
    )
    docs_df.write.parquet(str(input_dir / "documents.parquet"))
    documents(spark, [ITEM], "item_id bigint, text string").write.parquet(
        str(input_dir / "benchmark.parquet")
    )
    return str(input_dir)


def test_filter_stages_drop_expected_documents_and_preserve_schema(spark, corpus_dir):
    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append([row.doc_id for row in docs_df.orderBy("doc_id").collect()])
    assert ids_by_stage == [
        [None, 0, 1, 2, 6, 7, 8, 10, 10, 11, 12, 13, 14],
        [None, 0, 1, 2, 7, 8, 10, 10, 11, 12, 13, 14],
        [None, 0, 1, 2, 8, 10, 11, 14],
        [None, 0, 1, 2, 10, 11, 14],
    ]
    updated_row = (
        docs_df.filter("doc_id = 1")
        .select("text", "n_chars", "score", "removed_lines")
        .first()
    )
    assert updated_row == (make_random_text(1), len(make_random_text(1)), 1, 2)


def test_pipeline_outputs_blocks_from_retained_documents(spark, corpus_dir):
    blocks = corpus_pipeline.run(spark, corpus_dir).collect()
    assert (
        {2, 10}
        <= {doc_id for block in blocks for doc_id in block.doc_ids}
        <= {None, 0, 1, 2, 10, 11, 14}
    )
    assert sum(block.n_tokens for block in blocks) == 20_000 + 7 * 60 + 10
    assert sum(block.n_tokens for block in blocks if block.source is None) == 3 * 60


def test_stages_handle_null_empty_and_out_of_corpus_texts(spark, corpus_dir, caplog):
    rows = [
        (None,) * 5,
        (1, "", None, None, 0),
        *((n, make_random_text(-n - 50), None, None, None) for n in (11, 12)),
    ]
    *filtered_dfs, blocks_df = (
        stage(spark, documents(spark, rows, DOCUMENTS_SCHEMA), corpus_dir)
        for _, stage in corpus_pipeline.STAGES
    )
    assert [
        [row[:5] for row in df.orderBy("doc_id").collect()] for df in filtered_dfs
    ] == [rows[2:], *[rows] * 3]
    assert [sorted(block.doc_ids) for block in blocks_df.collect()] == [[11, 12]]
    assert "language label" in caplog.text


def test_stages_handle_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, documents(spark, [], DOCUMENTS_SCHEMA), corpus_dir).collect()
            == []
        )


def test_cli_lists_and_runs_corpus_jobs(spark, corpus_dir, monkeypatch, capsys):
    monkeypatch.setattr("sys.argv", ["postlytics.llm", "--help"])
    with pytest.raises(SystemExit):
        runpy.run_module("postlytics.llm", run_name="__main__")
    assert "near_duplicate_documents" in capsys.readouterr().out
    monkeypatch.setattr("sys.argv", ["postlytics.llm", "document_secrets", corpus_dir])
    runpy.run_module("postlytics.llm", run_name="__main__")
    assert "n_assign" in capsys.readouterr().out
