"""Tests for stored tables, the shared folder, and job failure recovery and idempotency."""

import hashlib
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlytics.__main__ import main
from postlytics.operators.merge import Upsert, get_latest_fetches
from postlytics.plans import maintenance
from postlytics.plans.tweets import column_profile
from postlytics.sources import tables, workspace
from postlytics.sources.locations import Location
from postlytics.sources.schemas import TWEETS, SchemaError, require_schema
from postlytics.sources.stored import StoredTable
from postlytics.sources.workspace import (
    CHECKPOINT_SETTING,
    LoopState,
    clear_scratch,
    leaves_only_its_result,
    materialize,
    output_folder,
    shared_folder,
)
from tests.archives import (
    make_arrow_table,
    make_tweet_update,
    make_tweet,
    write_archive,
)
from tests.compare import (
    assert_matches_sql_definition,
    get_expected_rows,
    plan_of,
    collect_sorted_rows,
)


def stop(*_):
    raise InterruptedError


def file_checksums(folder):
    return {
        path: hashlib.sha256(path.read_bytes()).digest()
        for path in Path(folder).iterdir()
    }


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = StoredTable(folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3), label="first")
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert (table.read().count(), table.label(), table.superseded()) == (3, "first", [])
    assert collect_sorted_rows(table.replace(table.read().filter("id > 0"))) == [
        (1,),
        (2,),
    ]
    assert [version.name for version in table.superseded() if version.exists()] == [
        "v000001-first",
        "v000002",
    ]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_clear_scratch_preserves_stored_tables(spark):
    intermediate_df = materialize(spark.range(3, numPartitions=1))
    (file,) = intermediate_df.inputFiles()
    stored_df = StoredTable(output_folder(spark, None)).replace(intermediate_df)
    clear_scratch()
    assert not Location(spark, file).exists()
    assert materialize(stored_df).count() == 3


def test_table_discards_only_versions_written_by_same_instance(spark, folder):
    StoredTable(folder).replace(spark.range(1))
    table = StoredTable(folder)
    for row_count in (2, 3):
        table.replace(spark.range(row_count))
    table.discard_own_history()
    assert [version.name for version in folder.children()] == ["v000001", "v000003"]


def test_read_files_resolves_files_across_versions(spark, folder):
    def get_file_names_by_id():
        return dict(table.read().select("id", "_metadata.file_name").collect())

    table = StoredTable(folder)
    table.replace(spark.range(3, numPartitions=3))
    replaced_file = get_file_names_by_id()[1]
    table.replace_files({replaced_file}, spark.range(7, 8, numPartitions=1))
    assert collect_sorted_rows(
        table.read_files(
            {get_file_names_by_id()[0], get_file_names_by_id()[7], replaced_file}
        )
    ) == [(0,), (7,)]
    assert (table.read_files(set()).columns, table.read_files(set()).count()) == (
        ["id"],
        0,
    )


def test_loop_state_retains_only_latest_iteration(spark):
    state = LoopState()
    initial_df = state.advance(spark.range(3, numPartitions=1))
    (old_file,) = initial_df.inputFiles()
    assert state.advance(initial_df.filter("id > 0")).count() == 2
    assert not Location(spark, old_file).exists()


def test_decorated_operator_cleans_up_intermediate_files(spark):
    intermediate_files = []

    @leaves_only_its_result
    def duplicate_rows(df):
        copy_df = materialize(df)
        intermediate_files.extend(copy_df.inputFiles())
        return df.union(copy_df)

    input_df = materialize(spark.range(3, numPartitions=1))
    assert (duplicate_rows(input_df).count(), input_df.count()) == (6, 3)
    assert not Location(spark, intermediate_files[0]).exists()


def test_cluster_requires_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_local_session_falls_back_to_temporary_shared_folder(spark, monkeypatch):
    configured_dir = spark.conf.get(CHECKPOINT_SETTING)
    spark_context = spark.sparkContext
    monkeypatch.setattr(
        workspace, "CHECKPOINT_SETTING", "spark.a.setting.that.is.unset"
    )
    spark_context.setCheckpointDir(None)
    try:
        materialized_df = materialize(spark.range(3, numPartitions=1))
        assert (
            materialized_df.count() == 3
            and configured_dir not in materialized_df.inputFiles()[0]
        )
        assert shared_folder(spark).path == spark_context.getCheckpointDir()
    finally:
        spark_context.setCheckpointDir(configured_dir)


def test_make_folder_raises_if_folder_exists(folder):
    folder.make_folder()
    with pytest.raises(FileExistsError):
        folder.make_folder()


@pytest.mark.parametrize(
    "job",
    [
        maintenance.validate_tweets,
        maintenance.yearly_text_store,
        maintenance.account_table_store,
        maintenance.account_table_upsert,
        maintenance.tweet_table_upsert,
        maintenance.term_counts_refresh,
    ],
)
def test_interrupted_job_reruns_idempotently_and_preserves_input(
    spark, awkward_dir, folder, monkeypatch, job
):
    original_checksums = file_checksums(awkward_dir)
    with monkeypatch.context() as patch:
        patch.setattr(Location, "create", stop)
        with pytest.raises(InterruptedError):
            job(spark, awkward_dir, folder.path)
    for _ in range(2):
        assert_matches_sql_definition(
            job(spark, awkward_dir, folder.path), awkward_dir, job.__name__
        )
    assert file_checksums(awkward_dir) == original_checksums


def test_validation_preserves_rows_across_valid_and_quarantined_partitions(
    spark, awkward_dir, folder
):
    maintenance.validate_tweets(spark, awkward_dir, folder.path)
    version = StoredTable(folder / "checked_tweets").current()
    valid_df, quarantined_df = (
        spark.read.parquet((version / f"quarantined={flag}").path)
        for flag in ("false", "true")
    )
    assert collect_sorted_rows(
        valid_df.union(quarantined_df).drop("status")
    ) == collect_sorted_rows(tables.read_tweets(spark, awkward_dir))
    assert quarantined_df.select("status").distinct().count() == 5


def test_validation_preserves_extra_columns(spark, tmp_path, folder):
    arrow_table = make_arrow_table("tweets", [make_tweet(1)]).append_column(
        "status", [["a"]]
    )
    pq.write_table(
        arrow_table.append_column("input_status", [["b"]]), tmp_path / "tweets.parquet"
    )
    maintenance.validate_tweets(spark, str(tmp_path), folder.path)
    stored_df = StoredTable(folder / "checked_tweets").read()
    assert stored_df.select(
        "status", "input_status", "input_input_status"
    ).collect() == [("ok", "a", "b")]


def test_validation_reports_all_missing_columns_and_type_mismatches(spark, tmp_path):
    arrow_table = (
        make_arrow_table("tweets", [make_tweet(1)])
        .drop(["text", "id"])
        .append_column("id", [["one"]])
    )
    pq.write_table(arrow_table, tmp_path / "tweets.parquet")
    with pytest.raises(
        SchemaError, match="'id' holds string, not bigint; column 'text' is missing"
    ):
        maintenance.validate_tweets(spark, str(tmp_path))


def test_require_schema_checks_array_elements_and_allows_extra_columns(
    spark, empty_dir
):
    tweets_df = tables.read_tweets(spark, empty_dir)
    require_schema(tweets_df.selectExpr("*", "1 AS extra").schema, TWEETS, "tweets")
    invalid_entities = tweets_df.entities.withField(
        "user_mentions", F.expr("array(struct(1L AS id, '' AS name))")
    )
    with pytest.raises(
        SchemaError, match="'entities.user_mentions.screen_name' is missing"
    ):
        require_schema(
            tweets_df.withColumn("entities", invalid_entities).schema, TWEETS, "tweets"
        )


def test_column_profile_counts_match_source_files(spark, awkward_dir):
    arrow_table = pq.read_table(Path(awkward_dir) / "tweets.parquet")
    expected = [
        (
            field.name,
            field.dataType.simpleString(),
            len(arrow_table[field.name].drop_null()),
            len(arrow_table),
        )
        for field in TWEETS
    ]
    assert column_profile(spark, awkward_dir).collect() == expected


def test_yearly_text_store_supports_partition_pruning(spark, awkward_dir, folder):
    year_df = maintenance.yearly_text_store(spark, awkward_dir, folder.path).filter(
        "year = 2009"
    )
    assert "PartitionFilters: [isnotnull(year" in plan_of(year_df)
    partition_dir = StoredTable(folder / "yearly_texts").current() / "year=2009"
    assert spark.read.parquet(partition_dir.path).count() == year_df.count() > 0


def test_upserting_same_fetches_is_idempotent(spark, awkward_dir, folder):
    maintenance.tweet_table_upsert(spark, awkward_dir, folder.path)
    merged_df = (
        StoredTable(folder / "merged_tweets").read().drop("action", "fetched_at")
    )
    assert merged_df.columns == TWEETS.names
    latest_df = get_latest_fetches(tables.read_updates(spark, awkward_dir)).drop(
        "fetched_at"
    )
    assert collect_sorted_rows(
        Upsert(merged_df, latest_df, "id").merged().drop("action")
    ) == collect_sorted_rows(merged_df)


def test_incremental_upsert_rewrites_only_affected_files_and_preserves_extra_columns(
    spark, tmp_path, folder, full_shuffles
):
    def run_upsert(*updates):
        pq.write_table(
            make_arrow_table("tweet_updates", updates),
            tmp_path / "tweet_updates.parquet",
        )
        maintenance.tweet_table_upsert(spark, str(tmp_path), folder.path)
        return table.read()

    table = StoredTable(folder / "merged_tweets")
    base_tweets = make_arrow_table(
        "tweets", [make_tweet(tweet_id) for tweet_id in [*range(400), 7]]
    ).append_column("lang", [["en"] * 401])
    pq.write_table(base_tweets, tmp_path / "tweets.parquet")
    update_log = [make_tweet_update(3, "first"), make_tweet_update(-1, "new")]
    before_df = run_upsert(*update_log)
    update_log += [
        make_tweet_update(3, "older", minute=-1),
        make_tweet_update(-1, "newer", minute=1),
        make_tweet_update(7, "refetched"),
        make_tweet_update(-2, "added"),
    ]
    after_df = run_upsert(*update_log)
    assert (
        len(set(before_df.inputFiles()) - set(after_df.inputFiles()))
        == 1
        < len(before_df.inputFiles())
    )
    assert after_df.filter("action = 'kept' AND lang = 'en'").count() == 398
    assert sorted(
        after_df.filter("action != 'kept'").select("id", "text", "action").collect()
    ) == [
        (-2, "added", "inserted"),
        (-1, "newer", "inserted"),
        (3, "first", "updated"),
        (7, "refetched", "updated"),
    ]
    assert sorted(run_upsert(*update_log).inputFiles()) == sorted(after_df.inputFiles())
    assert table.superseded() == []


def test_refresh_drops_zero_count_terms_and_computes_base_counts_once(
    spark, tmp_path, folder
):
    tweets = [make_tweet(1, "old tax"), make_tweet(1, "old tax"), make_tweet(2, "tax")]
    input_dir = write_archive(
        tmp_path / "input",
        tweets=tweets,
        tweet_updates=[make_tweet_update(1, "new tax")],
    )
    for _ in range(2):
        result_df = maintenance.term_counts_refresh(spark, input_dir, folder.path)
        assert collect_sorted_rows(result_df) == [
            (2009, "new", 1, 1),
            (2009, "old", 0, -2),
            (2009, "tax", 2, -1),
        ]
        assert collect_sorted_rows(StoredTable(folder / "term_counts").read()) == [
            (2009, "new", 1),
            (2009, "tax", 2),
        ]
    assert len((folder / "harvest_term_counts").children()) == 1


def test_fingerprint_changes_when_input_changes(spark, tmp_path):
    def compute_fingerprint():
        return tables.input_fingerprint(spark, str(tmp_path), "tweets", "stopwords")

    write_archive(tmp_path, tweets=[make_tweet(1, "tax")])
    original_fingerprint = compute_fingerprint()
    assert compute_fingerprint() == original_fingerprint
    write_archive(tmp_path, tweets=[make_tweet(1, "fax")])
    assert compute_fingerprint() != original_fingerprint


@pytest.mark.parametrize(
    ("job", "options"), [("stream_hourly_volume", ["--files-per-batch", "1"])]
)
def test_cli_runs_job_and_stores_result(spark, small_dir, folder, capsys, job, options):
    main([job, small_dir, "--output", folder.path, "--show", "3", *options])
    assert "only showing top 3 rows" in capsys.readouterr().out
    assert [table.name for table in folder.children()] == [job.removeprefix("stream_")]


def test_cli_forwards_and_validates_job_parameters(spark, small_dir, folder):
    options = [
        "--table",
        "tweets",
        "--columns",
        "user_id",
        "retweet_count",
        "--threshold",
        "50",
    ]
    main(["column_report", small_dir, "--output", folder.path, *options])
    report = StoredTable(folder / "column_report").read().collect()
    assert {row[:2] for row in report} == {
        ("tweets", "user_id"),
        ("tweets", "retweet_count"),
    }
    assert min(row.cnt for row in report if row.stat == "FREQUENT") > 50
    with pytest.raises(SystemExit):
        main(["column_report", small_dir, "--table", "tweets", "--columns", "text"])
    with pytest.raises(SystemExit):
        main(["column_report", small_dir, "--columns", "user_id"])


def test_stored_year_report_reads_only_requested_partition(spark, small_dir, folder):
    maintenance.yearly_text_store(spark, small_dir, folder.path)
    for other_year_file in Path(folder.path).glob(
        "yearly_texts/*/year=201[!6]/*.parquet"
    ):
        # Corrupt the file so that any attempt to read it fails.
        other_year_file.write_bytes(b"not Parquet")
    (actual,) = maintenance.stored_year_report(
        spark, small_dir, folder.path, [2016, 2016]
    ).collect()
    (expected,) = (
        row
        for row in get_expected_rows(small_dir, "stored_year_report")
        if row["year"] == 2016
    )
    assert actual.asDict() == expected
