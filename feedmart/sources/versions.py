"""Atomic replacement of a folder's contents.

Each version is written to its own subfolder and becomes visible once a small numbered pointer
file references it, so publishing never moves or deletes data. Failed writes are never visible,
and in-flight readers keep the snapshot they started with.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from feedmart.files import FileSystem

POINTERS_DIR = "_published"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer published a version while this write was in progress."""


@dataclass(frozen=True)
class Version:
    """A folder snapshot: its version number, starting at 1, and its data paths."""

    number: int
    paths: tuple[str, ...]

    @property
    def path(self) -> str:
        """The latest data path, which is the write target for a draft."""
        return self.paths[-1]

    @property
    def pattern(self) -> str:
        """A single path or glob pattern that matches all data paths."""
        if len(self.paths) == 1:
            return self.path
        names = ",".join(path.rpartition("/")[2] for path in self.paths)
        return f"{self.path.rpartition('/')[0]}/{{{names}}}"


class VersionedFolder:
    """A folder of immutable versions. Readers see the latest published version."""

    def __init__(self, spark: SparkSession, root: str, fs: FileSystem | None = None):
        self.root = root.rstrip("/")
        self._files = fs or FileSystem(spark, root)
        self._pointers = f"{self.root}/{POINTERS_DIR}"

    def current(self) -> Version | None:
        """Return the latest published version, or None if there is none yet."""
        pointer_name = self._files.last_name(f"{self._pointers}/[0-9]*")
        if pointer_name is None:
            return None
        entries = json.loads(self._files.read_text(f"{self._pointers}/{pointer_name}"))
        paths = (entry if "/" in entry else f"{self.root}/{entry}" for entry in entries)
        return Version(int(pointer_name), tuple(paths))

    def published(self) -> Version:
        """Return the latest published version, or raise ``FileNotFoundError``."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing is published in {self.root}")
        return version

    def draft(self, extend: bool = False) -> Version:
        """Return the next version with a new write path. ``extend`` retains the current paths."""
        current = self.current() or Version(0, ())
        next_number = current.number + 1
        path = f"{self.root}/v{_format_version_number(next_number)}-{uuid.uuid4().hex[:12]}"
        return Version(next_number, (*current.paths, path) if extend else (path,))

    def publish(self, version: Version) -> None:
        """Make a draft the current version by creating its pointer file."""
        entries = [path.removeprefix(f"{self.root}/") for path in version.paths]
        pointer_path = f"{self._pointers}/{_format_version_number(version.number)}"
        try:
            self._files.create_text(pointer_path, json.dumps(entries))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed while it was being written"
            ) from error

    def unused(self) -> list[str]:
        """Return stale paths from earlier versions and their failed writes, for a retention job."""
        current = self.published()

        def list_paths_before(pattern: str, cutoff_name: str) -> list[str]:
            folder = pattern.rpartition("/")[0]
            names = (path.rpartition("/")[2] for path in self._files.paths(pattern))
            return [f"{folder}/{name}" for name in names if name < cutoff_name]

        data_paths = list_paths_before(
            f"{self.root}/v[0-9]*", f"v{_format_version_number(current.number + 1)}"
        )
        pointer_paths = list_paths_before(
            f"{self._pointers}/[0-9]*", _format_version_number(current.number)
        )
        return [
            path for path in (*data_paths, *pointer_paths) if path not in current.paths
        ]


def _format_version_number(number: int) -> str:
    """Zero-pad a version number so that lexicographic order matches numeric order."""
    return f"{number:010d}"
