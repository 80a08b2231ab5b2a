"""A Parquet table that supports exactly-once streaming appends and upserts."""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlytics import limits
from postlytics.operators.ranking import sort_with_salted_ties, top_per_group
from postlytics.sources.locations import Location, ManagedFolder
from postlytics.sources.stored import commit_folder, is_committed, read_folders
from postlytics.sources.tables import create_small_table

DELETED = "_deleted"

_BATCH = "_batch"
_ZONE = "_zone"
_SEGMENT_NAME = re.compile(r"batches-(\d+)-(\d+)-\w+")

# Reads that request more zones than this fall back to a full scan, which bounds the size of the IN filter.
_MAX_ZONES = 10_000


@dataclass(frozen=True)
class _Segment:
    first: int
    last: int
    folder: Location


class StreamTable:
    """A merge-on-read table in which each batch writes only its own changes, as a new segment.

    Without a ``key`` the table is append-only. With one, the latest row per key wins, and a row whose
    :data:`DELETED` column is true is a tombstone for its key. Every ``fan_in`` segments of equal span are
    compacted into one, so the segment count and write amplification grow only logarithmically.
    Large append-only segments are excluded from compaction.

    Segments are sorted by ``zone``, a low-cardinality integer such as the day, so that reads filtered by
    zone can skip the other Parquet files. Rows with a null zone are always read.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType | str,
        key: Sequence[str] = (),
        fan_in: int = 8,
        zone: Column | None = None,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self._fan_in = fan_in
        self.zone = zone
        self._written: list[ManagedFolder] = []

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(segment.last >= batch_id for segment in self._segments())

    def commit(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch's changes idempotently, skipping batches that are already committed."""
        segments = self._segments()
        if any(segment.last >= batch_id for segment in segments):
            return
        self._remove_own_except(segments)
        span = 1
        while (batch_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        to_compact = list(
            takewhile(
                lambda seg: seg.first > batch_id - span and self._may_rewrite(seg),
                segments,
            )
        )
        first_batch_id = to_compact[-1].first if to_compact else batch_id
        df = changes.withColumn(_BATCH, F.lit(batch_id).cast("bigint"))
        if to_compact:
            df = self._newest(
                df.unionByName(
                    read_folders(*(seg.folder for seg in to_compact)).drop(_ZONE)
                )
            )
        if to_compact == segments:
            df = _without_deleted(df)
        if self.zone is not None:
            df = sort_with_salted_ties(
                df.withColumn(_ZONE, self.zone.cast("bigint")), _ZONE
            )
        name = f"batches-{first_batch_id:010d}-{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        self._written.append(commit_folder(df, self.folder / name))

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
        zones: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest committed snapshot, optionally pruned by the single-column DataFrame ``zones``.

        Pruning is best effort, so rows from other zones may also be returned. ``prefilter`` may drop rows
        before the shuffle that merges the segments. If it or ``zones`` keeps a row, it must also keep all
        newer rows with the same key.
        """
        folders = [segment.folder for segment in self._segments()]
        if not folders:
            return create_small_table(self.folder.spark, [], self.schema)
        df = read_folders(*folders)
        if (
            zones is not None
            and len(zone_rows := zones.distinct().take(_MAX_ZONES + 1)) <= _MAX_ZONES
        ):
            df = df.filter(
                F.col(_ZONE).isin([zone for (zone,) in zone_rows]) | F.isnull(_ZONE)
            )
        df = prefilter(df.drop(_ZONE))
        return _without_deleted(self._newest(df) if folders[1:] else df).drop(
            _BATCH, DELETED
        )

    def is_empty(self) -> bool:
        """Return True if no batch has been committed yet."""
        return not self._segments()

    def superseded(self) -> list[Location]:
        """List segments replaced by compaction or left by failed writes, which the table's owner may delete."""
        live = self._segments()
        candidates = (
            segment
            for segment in self._all_segments()
            if live and segment.last <= live[0].last
        )
        return [segment.folder for segment in candidates if segment not in live]

    def _may_rewrite(self, segment: _Segment) -> bool:
        return bool(self.key) or segment.folder.size() < limits.SETTLED_SEGMENT_BYTES

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        return top_per_group(df, self.key, [F.desc(_BATCH)], 1, name="_age").drop(
            "_age"
        )

    def _all_segments(self) -> list[_Segment]:
        return [
            _Segment(int(match[1]), int(match[2]), child)
            for child in self.folder.children()
            if (match := _SEGMENT_NAME.fullmatch(child.name))
        ]

    def _segments(self) -> list[_Segment]:
        """Return the committed segments not superseded by compaction, newest first."""
        live: list[_Segment] = []
        for segment in sorted(self._all_segments(), key=lambda segment: -segment.last):
            if (not live or segment.last < live[-1].first) and is_committed(
                segment.folder
            ):
                live.append(segment)
        return live

    def _remove_own_except(self, live: list[_Segment]) -> None:
        """Delete superseded segments written by this run. Readers have had a one-batch grace period."""
        live_paths = {segment.folder.path for segment in live}
        for folder in self._written:
            if folder.path not in live_paths:
                folder.remove()
        self._written = [
            folder for folder in self._written if folder.path in live_paths
        ]


def _without_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(DELETED)) if DELETED in df.columns else df
