"""Atomic writes: data is written to a new directory and committed by a numbered marker file that points to it.

An interrupted write leaves no marker, so readers never see it. Data directories are stored under
``_versions``, which is skipped when the path is read directly, so versions are never mixed into one table.
Data is never renamed, overwritten or deleted. Each location supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from headword.folder import HadoopDirectory

VERSIONS_FOLDER = "_versions"


class Commit(NamedTuple):
    """A committed write: its sequence number, writer-supplied label and data path."""

    number: int
    label: str
    path: str


class CommitLog:
    """Log of committed writes under ``root``, with marker files in the ``markers_dir`` subdirectory."""

    def __init__(self, root: HadoopDirectory, markers_dir: str):
        self._versions = root / VERSIONS_FOLDER
        self._markers = root / markers_dir
        self._seen: list[Commit] = []

    def _next_marker(self) -> str:
        return f"{len(self._seen) + 1:08d}"

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Probes for the next marker by name instead of listing the directory."""
        while (self._markers / self._next_marker()).exists():
            version_name = self._markers.read_file(self._next_marker())
            number, label, _ = version_name.split("-")
            self._seen.append(
                Commit(int(number), label, f"{self._versions.path}/{version_name}")
            )
        return list(self._seen)

    @contextmanager
    def writing(self, label: str) -> Iterator[HadoopDirectory]:
        """Yield a new version directory to write to, and commit it if the block exits without an exception."""
        self.commits()
        marker = self._next_marker()
        version_name = f"{marker}-{label}-{uuid.uuid4().hex[:8]}"
        yield self._versions / version_name
        self._markers.create_file(marker, version_name)
