"""Test that streaming jobs match batch results regardless of micro-batch boundaries or interruptions."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postlytics import limits
from postlytics.catalog import discover_jobs
from postlytics.sources.tables import SCHEMAS
from postlytics.streaming.aggregates import deduplicate_map_side
from postlytics.streaming.jobs import (
    stream_hourly_volume,
    stream_posting_sessions,
    stream_reply_matches,
)
from postlytics.streaming.runner import TriggerConfig
from postlytics.streaming.table import DELETED, StreamTable
from tests.archives import DAY, make_arrow_table, make_tweet
from tests.compare import assert_matches_sql_definition, plan_of, collect_sorted_rows
from tests.parallel import run_for_selected_names

STREAMS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def add_input_file(folder: Path, table_name: str, arrow_table) -> None:
    """Add a file to an input table atomically so that streams never read a partial file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, folder / "arriving")
    (folder / "arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_dir, tmp_path_factory):
    """Return each stream's output after recovering from failures, and again after a run with no new files.

    The rows are split randomly into four files. The stream is interrupted just before committing the
    second file and just after committing the third. The fourth is added only after these failures.
    """
    original_commit = StreamTable.commit
    attempted_batches = set()

    def commit_with_injected_failure(table, changes, batch_id):
        is_first_attempt = (table.folder, batch_id) not in attempted_batches
        attempted_batches.add((table.folder, batch_id))
        if not (is_first_attempt and batch_id == 1):
            original_commit(table, changes, batch_id)
        if is_first_attempt and batch_id in (1, 2):
            raise InterruptedError

    def run_stream(name):
        input_dir = root_dir / name / "inbox"
        output_dir = str(root_dir / name / "output")
        deferred_parts = {}
        for table_name in SCHEMAS:
            arrow_table = pq.read_table(Path(awkward_dir) / f"{table_name}.parquet")
            shuffled_indices = random.Random(2).sample(
                range(len(arrow_table)), len(arrow_table)
            )
            parts = [arrow_table]
            if table_name in ("tweets", "tweet_updates"):
                *parts, deferred_parts[table_name] = (
                    arrow_table.take(shuffled_indices[start::4]) for start in range(4)
                )
            for part in parts:
                add_input_file(input_dir, table_name, part)
        num_output_tables = 2 if name == "stream_reply_matches" else 1
        for _ in range(2 * num_output_tables):
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                STREAMS[name](spark, str(input_dir), output_dir, ONE_FILE_PER_BATCH)
        for table_name, part in deferred_parts.items():
            add_input_file(input_dir, table_name, part)
        return [
            STREAMS[name](
                spark, str(input_dir), output_dir, ONE_FILE_PER_BATCH
            ).toArrow()
            for _ in range(2)
        ]

    root_dir = tmp_path_factory.mktemp("streams")
    with mock.patch.object(StreamTable, "commit", commit_with_injected_failure):
        return run_for_selected_names(request, run_stream)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_despite_out_of_order_input_and_commit_failures(
    interrupted_runs, awkward_dir, name
):
    for arrow_table in interrupted_runs[name].result():
        assert_matches_sql_definition(arrow_table, awkward_dir, name)


def test_map_side_deduplication_emits_hot_key_once_per_partition(spark):
    df = spark.range(0, 90_000, 1, 2).selectExpr("if(id % 3 = 0, 0, id) AS key")
    deduplicated_df = deduplicate_map_side(df, "key")
    assert sorted(deduplicated_df.toArrow()["key"].to_pylist()) == [
        0,
        0,
        *(n for n in range(90_000) if n % 3),
    ]
    assert "Exchange" not in plan_of(deduplicated_df)


def test_tweet_ingest_uses_single_state_store(spark, awkward_dir, folder):
    STREAMS["stream_tweet_ingest"](spark, awkward_dir, folder.path)
    assert [
        store.name for store in Path(folder.path).glob("posts/_stream/state/[0-9]*")
    ] == ["0"]


def test_late_tweet_merges_two_sessions(spark, tmp_path, folder):
    def process_tweets_at(*timestamps):
        tweets = [make_tweet(1, created_at=timestamp) for timestamp in timestamps]
        add_input_file(tmp_path, "tweets", make_arrow_table("tweets", tweets))
        sessions_df = stream_posting_sessions(spark, str(tmp_path), folder.path)
        bounds = F.unix_seconds("session_start"), F.unix_seconds("session_end")
        return sorted(sessions_df.select(*bounds, "tweet_count").collect())

    assert process_tweets_at(0, 3_600, 5_401) == [
        (0, 0, 1),
        (3_600, 3_600, 1),
        (5_401, 5_401, 1),
    ]
    assert process_tweets_at(1_800) == [(0, 3_600, 3), (5_401, 5_401, 1)]
    assert process_tweets_at(-1_800, 3_600) == [(-1_800, 3_600, 5), (5_401, 5_401, 1)]


def test_widely_spaced_events_write_only_affected_sessions(spark, tmp_path, folder):
    long_session_timestamps = range(400 * DAY, 404 * DAY, 1_800)
    for timestamps in (
        [*range(0, 300 * DAY, DAY // 2), *long_session_timestamps],
        [60, 404 * DAY],
    ):
        add_input_file(
            tmp_path,
            "tweets",
            make_arrow_table(
                "tweets",
                [make_tweet(1, created_at=timestamp) for timestamp in timestamps],
            ),
        )
        sessions_df = stream_posting_sessions(spark, str(tmp_path), folder.path)
    (latest_segment,) = Path(folder.path).glob("posting_sessions/batches-0000000001-*")
    assert sorted(
        row.tweet_count for row in spark.read.parquet(str(latest_segment)).collect()
    ) == [2, len(long_session_timestamps) + 1]
    assert sessions_df.count() == 601


def test_zone_filter_is_pushed_down_and_skips_files(spark, folder, full_shuffles):
    table = StreamTable(folder, "id bigint", zone=F.expr("nullif(id % 100, 99)"))
    table.commit(spark.range(1_000), 0)
    df = table.read(zones=spark.range(2))
    assert sorted(row.id for row in df.collect()) == [
        row_id for row_id in range(1_000) if row_id % 100 in (0, 1, 99)
    ]
    assert "PushedFilters: [Or(In(_zone, [0,1]),IsNull(_zone))]" in plan_of(df)
    assert df.select(F.input_file_name()).distinct().count() == 1 < len(df.inputFiles())


def test_compaction_skips_large_append_only_segments(spark, folder, monkeypatch):
    monkeypatch.setattr(limits, "SETTLED_SEGMENT_BYTES", 100_000)
    table = StreamTable(folder, "id bigint", fan_in=2)
    for batch_id, row_count in enumerate([100_000, 1, 1, 1]):
        table.commit(spark.range(row_count), batch_id)
    batch_ranges = {
        tuple(map(int, Path(file).parent.name.split("-")[1:3]))
        for file in table.read().inputFiles()
    }
    assert (batch_ranges, table.read().count()) == ({(0, 0), (1, 3)}, 100_003)


def test_trigger_config_sets_state_partition_count(spark, awkward_dir, folder):
    stream_hourly_volume(
        spark, awkward_dir, folder.path, TriggerConfig(state_partitions=3)
    )
    assert (
        len(list(Path(folder.path).glob("hourly_volume/_stream/state/0/[0-9]*"))) == 3
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_reply_arriving_before_parent_is_matched_exactly_once(spark, tmp_path, folder):
    def process_tweets(*tweets):
        add_input_file(tmp_path, "tweets", make_arrow_table("tweets", tweets))
        return collect_sorted_rows(
            stream_reply_matches(spark, str(tmp_path), folder.path)
        )

    parent = make_tweet(1, created_at=0)
    reply_in_window = make_tweet(2, user_id=7, created_at=DAY, in_reply_to_status_id=1)
    reply_outside_window = make_tweet(
        3, user_id=7, created_at=DAY + 1, in_reply_to_status_id=1
    )
    assert process_tweets(reply_in_window, reply_outside_window) == []
    assert process_tweets(parent) == [(2, 7, 1, 1, DAY)]
    assert process_tweets(parent, reply_in_window) == [(2, 7, 1, 1, DAY)]


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path, folder):
    for part_index, file_times in enumerate([None, (0, 0)]):
        add_input_file(
            tmp_path, "tweets", make_arrow_table("tweets", [make_tweet(part_index)])
        )
        os.utime(tmp_path / "tweets.parquet" / f"part-{part_index}.parquet", file_times)
        assert (
            stream_hourly_volume(spark, str(tmp_path), folder.path).first().tweet_count
            == part_index + 1
        )


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path, folder):
    add_input_file(tmp_path, "tweets", make_arrow_table("tweets", [make_tweet(1)]))
    with ThreadPoolExecutor() as pool:
        trigger_config = TriggerConfig(poll_every="100 milliseconds")
        future = pool.submit(
            stream_hourly_volume, spark, str(tmp_path), folder.path, trigger_config
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_input_file(
                tmp_path, "tweets", make_arrow_table("tweets", [make_tweet(2)])
            )
            while (
                query.isActive
                and sum(progress.numInputRows for progress in query.recentProgress) < 2
            ):
                time.sleep(0.1)
        finally:
            query.stop()
        assert future.result().first().tweet_count == 2


def test_empty_input_folder_returns_empty_table(spark, tmp_path, folder):
    (tmp_path / "tweets.parquet").mkdir()
    result_df = stream_hourly_volume(spark, str(tmp_path), folder.path)
    assert result_df.columns[0] == "hour_start" and result_df.collect() == []


def test_stream_preserves_session_config(spark, awkward_dir):
    original_conf = spark.conf.getAll
    stream_hourly_volume(spark, awkward_dir)
    assert spark.conf.getAll == original_conf


def test_compaction_preserves_upserts_and_deletes(spark, folder):
    table = StreamTable(folder, "key bigint, value bigint", ["key"], fan_in=2)
    expected, rng = {}, random.Random(4)
    for batch_id in range(11):
        changes = [
            (key, batch_id, rng.random() < 0.3) for key in rng.sample(range(8), 3)
        ]
        table.commit(
            spark.createDataFrame(changes, ["key", "value", DELETED]), batch_id
        )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        assert collect_sorted_rows(table.read()) == sorted(
            item for item in expected.items() if item[1] is not None
        )
    assert len(folder.children()) == 3


def test_replayed_and_partially_written_batches_are_ignored(spark, folder):
    table = StreamTable(folder, "id bigint", fan_in=2)
    table.commit(spark.range(0, 2), 0)
    table.commit(spark.range(50, 52), 0)
    spark.range(60, 62).write.parquet(
        (folder / "batches-0000000000-0000000001-stopped").path
    )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.commit(spark.range(2, 4), 1)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,), (3,)]


def test_segments_from_previous_run_are_not_deleted(spark, folder):
    StreamTable(folder, "id bigint", fan_in=2).commit(spark.range(1), 0)
    (previous_segment,) = folder.children()
    reopened_table = StreamTable(folder, "id bigint", fan_in=2)
    for batch_id in (1, 2):
        reopened_table.commit(spark.range(1), batch_id)
    assert (
        reopened_table.superseded() == [previous_segment]
        and reopened_table.read().count() == 3
    )
