"""Atomic commit protocol for file-based writes.

Each write goes to its own folder and is committed by creating an empty marker file named after it. Creating a
single file is atomic on every file system and object store, so an interrupted job leaves earlier commits intact
and a restart needs no cleanup. Nothing is ever deleted. The protocol assumes a single writer at a time.

Markers for numbered commits are grouped into fixed-size shards, so looking up a recent commit stays cheap
as a long-running stream accumulates history.
"""

import uuid
from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from cardmill.workspace import create_marker_file, list_folder

MARKERS_PER_SHARD = 256

_MARKERS_DIR = "_commits"
_NAMED_SHARD = "named"


def encode_folder_name(name: str) -> str:
    """Encode `name` as a single non-hidden path segment, preventing path traversal by names taken from data."""
    escaped = quote(name, safe="") or "+"
    return f"%{ord(escaped[0]):X}{escaped[1:]}" if escaped[0] in "._" else escaped


class CommitLog:
    """Log of the committed writes under a root folder, each identified by a label."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def finished(self) -> dict[str, str]:
        """Return all committed folders, keyed by label."""
        return self._on_shelves(list_folder(self.spark, f"{self.root}/{_MARKERS_DIR}"))

    def exist(self) -> bool:
        """Return whether any commit exists."""
        return any(
            self._on_shelves([shard])
            for shard in list_folder(self.spark, f"{self.root}/{_MARKERS_DIR}")
        )

    def find(self, label: str | int) -> str | None:
        """Return the committed folder for `label`, or None if there is none."""
        return next(iter(self.find_all([label])), None)

    def find_all(self, labels: Iterable[str | int]) -> list[str]:
        """Return the committed folders for the given labels."""
        target_labels = set(map(str, labels))
        return [
            folder
            for label, folder in self._on_shelves(
                set(map(_get_shard, target_labels))
            ).items()
            if label in target_labels
        ]

    def numbered(self, since: int = 0) -> dict[int, str]:
        """Return committed folders keyed by commit number, in ascending order from `since` (inclusive)."""
        commits = self._on_shelves(
            shard
            for shard in self._numbered_shelves()
            if shard >= since // MARKERS_PER_SHARD
        )
        return dict(
            sorted(
                (int(label), folder)
                for label, folder in commits.items()
                if int(label) >= since
            )
        )

    def last(self) -> tuple[int, str | None]:
        """Return the highest commit number and its folder, or `(-1, None)` if there are no numbered commits."""
        for shard in reversed(self._numbered_shelves()):
            if commits := self._on_shelves([shard]):
                return max((int(label), folder) for label, folder in commits.items())
        return -1, None

    def latest(self) -> str | None:
        """Return the folder of the highest-numbered commit, if any."""
        return self.last()[1]

    def next_number(self) -> int:
        """Return the next commit number, starting at 0."""
        return self.last()[0] + 1

    def folders_other_than(self, active_folders: Iterable[str | None]) -> list[str]:
        """Return all write folders, committed or not, except `active_folders`."""
        folders = {
            f"{self.root}/{name}"
            for name in list_folder(self.spark, self.root)
            if not name.startswith("_")
        }
        return sorted(folders.difference(active_folders))

    def begin(self, label: str | int) -> str:
        """Return a unique folder path for a new write, invisible to readers until committed."""
        return f"{self.root}/{encode_folder_name(str(label))}-{uuid.uuid4().hex[:12]}"

    def commit(self, folder: str) -> None:
        """Commit a folder returned by `begin`, making it visible to readers."""
        name = folder.rpartition("/")[2]
        create_marker_file(
            self.spark,
            f"{self.root}/{_MARKERS_DIR}/{_get_shard(get_commit_label(name))}/{name}",
        )

    def _numbered_shelves(self) -> list[int]:
        return sorted(
            int(name)
            for name in list_folder(self.spark, f"{self.root}/{_MARKERS_DIR}")
            if name != _NAMED_SHARD
        )

    def _on_shelves(self, shards: Iterable[str | int]) -> dict[str, str]:
        marker_names = (
            name
            for shard in shards
            for name in list_folder(self.spark, f"{self.root}/{_MARKERS_DIR}/{shard}")
        )
        return {get_commit_label(name): f"{self.root}/{name}" for name in marker_names}


def get_commit_label(folder: str) -> str:
    """Extract the label from a folder path returned by `CommitLog.begin`."""
    return unquote(folder.rpartition("/")[2].rpartition("-")[0])


def _get_shard(label: str) -> str | int:
    return int(label) // MARKERS_PER_SHARD if label.isdecimal() else _NAMED_SHARD
