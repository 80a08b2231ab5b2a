"""Versioned result tables that an interrupted job cannot corrupt or leave partially written.

Spark's overwrite mode deletes a table before writing its replacement. Here each write goes to a new
Parquet directory, and a commit marker, written last, makes that directory the current version.
"""

import json
import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from postlytics.sources.locations import Location, ManagedFolder

_SCHEMA_FILE = "_schema.json"
_MARKER_FILE = "_COMMITTED"
_MANIFEST_FILE = "_kept_files.json"
_VERSION_NAME = re.compile(r"v(?P<number>\d{6})(?:-(?P<label>.+))?")


def commit_folder(
    df: DataFrame,
    target: Location,
    partition_by: Sequence[str] = (),
    kept_files: Sequence[str] = (),
) -> ManagedFolder:
    """Write ``df`` to a new directory and add the commit marker.

    ``kept_files`` lists files in sibling directories, as ``folder/file``, that are also part of this commit.
    """
    folder = target.make_folder()
    df.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
    (folder / _SCHEMA_FILE).create(df.schema.json())
    if kept_files:
        (folder / _MANIFEST_FILE).create(json.dumps(kept_files))
    (folder / _MARKER_FILE).create()
    return folder


def is_committed(folder: Location) -> bool:
    """Return whether the directory has the commit marker written by :func:`commit_folder`."""
    return (folder / _MARKER_FILE).exists()


def read_folders(*folders: Location) -> DataFrame:
    """Read committed directories that share a schema, including the files in their manifests."""
    schema = StructType.fromJson(json.loads((folders[0] / _SCHEMA_FILE).read_text()))
    retained_files = [
        folder.parent / name for folder in folders for name in _read_manifest(folder)
    ]
    df = (
        folders[0]
        .spark.read.schema(schema)
        .parquet(*(location.path for location in [*folders, *retained_files]))
    )
    return df.select(*(f"`{name}`" for name in schema.names))


def _read_manifest(folder: Location) -> list[str]:
    manifest = folder / _MANIFEST_FILE
    return json.loads(manifest.read_text()) if manifest.exists() else []


class StoredTable:
    """A table stored as numbered versions. Reads use the latest committed version."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._written: list[ManagedFolder] = []

    def replace(
        self, df: DataFrame, *, label: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Commit ``df`` as a new version and read it back. ``df`` may be derived from this table.

        ``label`` identifies the version's inputs, so a restarted job can check whether it is still valid.
        """
        self._written.append(commit_folder(df, self._next_version(label), partition_by))
        return read_folders(self._written[-1])

    def replace_files(self, file_names: Collection[str], df: DataFrame) -> DataFrame:
        """Replace the given files of an unpartitioned table with ``df``, without rewriting the others."""
        retained_files = [
            file for file in self._files() if file.partition("/")[2] not in file_names
        ]
        self._written.append(
            commit_folder(
                df, self._next_version(self.label()), kept_files=retained_files
            )
        )
        return read_folders(self._written[-1])

    def discard_own_history(self) -> None:
        """Delete the superseded versions written by this instance."""
        superseded_paths = {version.path for version in self.superseded()}
        for version in [
            version for version in self._written if version.path in superseded_paths
        ]:
            self._written.remove(version)
            version.remove()

    def read_or_build(
        self,
        label: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table if its current version matches ``label``; otherwise build and commit it first."""
        if self.label() == label:
            return self.read()
        return self.replace(build(), label=label, partition_by=partition_by)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"No finished table in {self.folder.path}")
        return read_folders(current)

    def read_files(self, file_names: Collection[str]) -> DataFrame:
        """Read the given files of an unpartitioned table by path. Return an empty DataFrame if none match."""
        table_df = self.read()
        paths = [
            (self.folder / file).path
            for file in self._files()
            if file.partition("/")[2] in file_names
        ]
        return (
            self.folder.spark.read.schema(table_df.schema).parquet(*paths)
            if paths
            else table_df.limit(0)
        )

    def current(self) -> Location | None:
        """Return the Parquet directory of the latest committed version, or ``None`` if there is none.

        The directory contains the full table unless it was written by :meth:`replace_files`.
        """
        return next(filter(is_committed, reversed(self._versions())), None)

    def label(self) -> str | None:
        """Return the current version's label, or ``None`` if there is no committed version."""
        current = self.current()
        return (
            None
            if current is None
            else _VERSION_NAME.fullmatch(current.name)["label"] or ""
        )

    def superseded(self) -> list[Location]:
        """List older versions not referenced by the current one, which the table's owner may delete."""
        if (current := self.current()) is None:
            return []
        referenced_versions = {
            file.partition("/")[0] for file in _read_manifest(current)
        }
        return [
            v
            for v in self._versions()
            if v.name < current.name and v.name not in referenced_versions
        ]

    def _files(self) -> list[str]:
        """List the current version's data files as ``folder/file``."""
        return sorted(
            "/".join(path.split("/")[-2:]) for path in self.read().inputFiles()
        )

    def _next_version(self, label: str) -> Location:
        versions = self._versions()
        next_number = (
            int(_VERSION_NAME.fullmatch(versions[-1].name)["number"]) + 1
            if versions
            else 1
        )
        return self.folder / (
            f"v{next_number:06d}-{label}" if label else f"v{next_number:06d}"
        )

    def _versions(self) -> list[Location]:
        return [
            child
            for child in self.folder.children()
            if _VERSION_NAME.fullmatch(child.name)
        ]
