"""Versioned folders for replacing output atomically without deleting data."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from lendlake.storage import files

COMPLETE_MARKER = "_COMPLETE"
SUPERSEDED_MARKER = "_SUPERSEDED"

_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_FOLDER_NAME_PATTERN = re.compile(
    rf"version=(\d+)-(full|added)-({_LABEL_PATTERN})-[0-9a-f]+"
)


class Version(NamedTuple):
    path: str
    number: int
    is_full: bool
    label: str


@dataclass(frozen=True)
class VersionedFolder:
    """An output folder where each write adds a numbered subfolder. Concurrent writers are not supported.

    A version is committed once it has the ``_COMPLETE`` marker, so interrupted writes are ignored.
    The current output is the latest full snapshot plus later incremental versions. Older versions are retained.
    """

    spark: SparkSession
    folder: str

    def publish(
        self, write_fn: Callable[[str], object], label: str = "run", full: bool = True
    ) -> str:
        """Stage a new version with ``write_fn``, expose it to direct reads of the folder, and return its path.

        Parquet and CSV readers skip names that start with an underscore, so staged and superseded
        versions use that prefix. Superseded versions are hidden before the new one becomes visible,
        so readers never see duplicate rows, even if publishing is interrupted.
        """
        path = self._next_path(label, full)
        write_fn(self._out_of_sight(path, "unfinished"))
        for previous in self._begun():
            is_complete = self._is_complete(previous)
            archive_path = self._out_of_sight(previous.path, "superseded")
            if full or not is_complete:
                files.rename(self.spark, previous.path, archive_path)
            if full and is_complete:
                files.rename(
                    self.spark,
                    f"{archive_path}/{COMPLETE_MARKER}",
                    f"{archive_path}/{SUPERSEDED_MARKER}",
                )
        files.rename(self.spark, self._out_of_sight(path, "unfinished"), path)
        files.write_text(self.spark, f"{path}/{COMPLETE_MARKER}", "")
        return path

    @contextmanager
    def writing(self, label: str = "run", full: bool = True) -> Iterator[str]:
        """Yield the path of a new version and commit it if the block exits without an error.

        Previous versions stay visible, so use this for folders that are read through :meth:`paths` or a catalog.
        """
        path = self._next_path(label, full)
        yield path
        files.write_text(self.spark, f"{path}/{COMPLETE_MARKER}", "")

    def current(self) -> list[Version]:
        """Return the versions in the current output, newest first, or an empty list if none is committed."""
        versions = []
        for version in filter(self._is_complete, reversed(self._begun())):
            versions.append(version)
            if version.is_full:
                break
        return versions

    def paths(self) -> list[str]:
        """Return the paths of the current versions."""
        return [version.path for version in self.current()]

    def labels(self) -> list[str]:
        """Return the labels of all committed versions, oldest first."""
        return [
            version.label for version in self._begun() if self._is_complete(version)
        ]

    def has(self, label: str) -> bool:
        """Return whether a committed version has this label."""
        return any(
            version.label == label and self._is_complete(version)
            for version in self._begun()
        )

    def _next_path(self, label: str, full: bool) -> str:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-', not {label!r}"
            )
        number = max((version.number for version in self._begun()), default=0) + 1
        return f"{self.folder}/version={number:08d}-{'full' if full else 'added'}-{label}-{uuid.uuid4().hex[:8]}"

    def _out_of_sight(self, path: str, prefix: str) -> str:
        return f"{self.folder}/_{prefix}-{path.rpartition('=')[2]}"

    def _begun(self) -> list[Version]:
        matches = (
            _FOLDER_NAME_PATTERN.fullmatch(entry.name)
            for entry in files.entries(self.spark, self.folder)
        )
        return [
            Version(f"{self.folder}/{m[0]}", int(m[1]), m[2] == "full", m[3])
            for m in matches
            if m
        ]

    def _is_complete(self, version: Version) -> bool:
        return files.exists(self.spark, f"{version.path}/{COMPLETE_MARKER}")
