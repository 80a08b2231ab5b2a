"""Read input tables as file streams and write their micro-batches to a sink."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from postlytics.sources.locations import Location
from postlytics.sources.tables import SCHEMAS, table_location
from postlytics.streaming.table import StreamTable

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# By default Spark silently skips a new file whose timestamp is a week older than the latest file's.
_MAX_FILE_AGE = "36500d"

_STATE_PARTITIONS = 64

_stream_start_lock = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and state settings for a file stream.

    By default the stream processes all available files and stops, which suits a scheduled job. With
    ``poll_every``, such as ``"1 minute"``, it polls the folder until it is stopped.

    ``state_partitions`` is fixed when the stream first starts and cannot change on restart. It defaults
    to the session's ``spark.sql.shuffle.partitions``, or 64 if the session does not set it.
    """

    files_per_batch: int = 1_000
    poll_every: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, input_dir: str, table: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Read an input table as a Parquet file stream."""
    location = table_location(spark, input_dir, table)
    # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
    pattern = Location(spark, str(input_dir)) / f"{{{location.name}}}"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", pace.files_per_batch)
        .option("maxFileAge", _MAX_FILE_AGE)
        .parquet((pattern if location.is_file() else location).path)
    )


def run_stream_to_table(
    table: StreamTable,
    stream: DataFrame,
    pace: TriggerConfig = AVAILABLE_NOW,
    compute_changes: Callable[[DataFrame, int], DataFrame] = lambda batch, _: batch,
) -> DataFrame:
    """Commit each batch's changes to the table, and return its contents when the stream stops.

    Offsets and state are checkpointed in the table's folder, so a later call resumes where this one ended.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch.write.format("noop").mode("append").save()
        else:
            table.commit(compute_changes(batch, batch_id), batch_id)

    trigger = (
        {"processingTime": pace.poll_every}
        if pace.poll_every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.queryName(table.folder.path)
        .outputMode("update")
        .option("checkpointLocation", (table.folder / "_stream").path)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    with _stream_start_lock, _state_settings(spark, pace):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


@contextmanager
def _state_settings(spark: SparkSession, pace: TriggerConfig) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, for a stream started in this context.

    Late rows are never dropped, so state is never evicted and belongs on disk rather than on the heap.
    """
    defaults = {
        "spark.sql.shuffle.partitions": str(_STATE_PARTITIONS),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    original_conf = {key: spark.conf.get(key, None) for key in defaults}
    for key, value in defaults.items():
        spark.conf.set(key, original_conf[key] or value)
    if pace.state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", pace.state_partitions)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
