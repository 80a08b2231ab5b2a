"""Shared working directory for materializing intermediate results and truncating lineage.

Intermediate results are written as Parquet tables under ``spark.checkpoint.dir``. They survive
executor loss and, unlike cached data, give the optimiser accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from threading import RLock

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from postlytics.sources.locations import Location, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2_000_000

# Maps each shared directory to the scratch root this process created in it.
_scratch_roots: dict[Location, ManagedFolder] = {}
_lock = RLock()

# Scratch directory of the innermost active call decorated with @leaves_only_its_result.
_enclosing_scratch_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "enclosing scratch folder", default=None
)


def shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    if path := spark.conf.get(CHECKPOINT_SETTING, None):
        return Location(spark, path)
    with _lock:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            temp_folder = ManagedFolder(
                spark, f"file:{tempfile.mkdtemp(prefix='postlytics-')}"
            )
            temp_folder.remove_at_exit()
            sc.setCheckpointDir(temp_folder.path)
    return Location(spark, sc.getCheckpointDir())


def output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return a job's output location: ``output_dir`` if set, otherwise a new path in the shared directory."""
    if output_dir is not None:
        return Location(spark, str(output_dir))
    return shared_folder(spark) / f"postlytics-output-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> Location:
    """Return a unique path for temporary data that is not needed after the application exits."""
    if (enclosing_folder := _enclosing_scratch_folder.get()) is not None:
        return Location(spark, enclosing_folder.path) / uuid.uuid4().hex
    shared_root = shared_folder(spark)
    with _lock:
        if shared_root not in _scratch_roots:
            _scratch_roots[shared_root] = (
                shared_root / f"postlytics-scratch-{uuid.uuid4().hex}"
            ).make_folder()
            _scratch_roots[shared_root].remove_at_exit()
        return shared_root / _scratch_roots[shared_root].name / uuid.uuid4().hex


def clear_scratch() -> None:
    """Delete this application's intermediate tables early, e.g. to free space in a long-running session.

    Results that were not saved elsewhere can no longer be read afterwards.
    """
    with _lock:
        while _scratch_roots:
            _scratch_roots.popitem()[1].remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read it back, so it is computed only once."""
    return _write_and_scan(rows, scratch_folder(rows.sparkSession))


def materialize_with_bytes(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the number of bytes written."""
    folder = scratch_folder(rows.sparkSession)
    return _write_and_scan(rows, folder), folder.size()


def leaves_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        result_folder = scratch_folder(rows.sparkSession)
        temp_folder = scratch_folder(rows.sparkSession).make_folder()
        token = _enclosing_scratch_folder.set(temp_folder)
        try:
            return _write_and_scan(operator(rows, *args, **kwargs), result_folder)
        finally:
            _enclosing_scratch_folder.reset(token)
            temp_folder.remove()

    return wrapper


def cache_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly cache a partitioned DataFrame. Spark still plans a shuffle for it until the cache is populated."""
    rows.persist().count()
    return rows


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    A default batch holds up to 64 MB, and the JVM and Python worker keep several off-heap copies of it.
    The setting is not restored, because results are evaluated lazily after the operator returns.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


class LoopState:
    """Materializes an iterative job's state DataFrame between iterations, retaining only the latest copy."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state. This invalidates the DataFrame returned by the previous call."""
        folder = scratch_folder(rows.sparkSession).make_folder()
        state_df = _write_and_scan(rows, folder)
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return state_df


class LoopCheckpoint:
    """Caches an iterative job's state RDD between iterations and checkpoints it on request."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._cached: list[RDD] = []
        self._checkpointed: list[RDD] = []

    def advance(self, state_rdd: RDD, should_checkpoint: bool) -> RDD:
        """Persist the next state. The caller must run an action on it before advancing again."""
        self._keep_last(1)
        self._cached.append(state_rdd.persist(StorageLevel.MEMORY_AND_DISK))
        if should_checkpoint:
            shared_root = shared_folder(self._spark)
            with _lock:
                if state_rdd.context.getCheckpointDir() is None:
                    state_rdd.context.setCheckpointDir(shared_root.path)
            state_rdd.checkpoint()
            self._checkpointed.append(state_rdd)
        return state_rdd

    def drop_superseded(self) -> None:
        """Drop all but the latest state and checkpoint. Call only after both have been computed."""
        self._keep_last(1)

    def release(self) -> None:
        """Unpersist all cached states and delete their checkpoints."""
        self._keep_last(0)

    def _keep_last(self, count: int) -> None:
        while len(self._cached) > count:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > count:
            if checkpoint_path := self._checkpointed.pop(0).getCheckpointFile():
                ManagedFolder(self._spark, checkpoint_path).remove()


def _write_and_scan(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
