"""Directory operations for any Hadoop-compatible file system, including object stores.

Each table writer writes to its own *attempt* directory, then commits by creating a small *marker*
file that points to it. Readers resolve data through the markers, which makes writes atomic.
Nothing is renamed, and existing files are never modified.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property, lru_cache
from typing import Any, NamedTuple
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession

CommitMetadata = dict[str, Any]

_MAX_NAME_LENGTH = 200
_COMMIT_MARKERS_DIR = "_commits"

# Separates the entry name from the attempt ID in an attempt directory's name.
ATTEMPT_INFIX = ".attempt-"

# This process's attempts share a random token, which identifies the ones it may safely delete.
_OWN_ATTEMPT = f"{ATTEMPT_INFIX}{uuid.uuid4().hex[:16]}-"
_ATTEMPT_COUNTER = itertools.count()

# The local file system does not create files exclusively, so serialize marker writes across threads.
_MARKER_LOCK = threading.Lock()


class FolderEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    size: int


def encode_entry_name(text: str) -> str:
    """Percent-encode ``text`` as a unique directory name, shortening long ones with a hash suffix."""
    name = quote(text, safe="")
    if len(name) <= _MAX_NAME_LENGTH:
        return name
    return f"{name[:_MAX_NAME_LENGTH]}-{hashlib.sha256(text.encode()).hexdigest()[:32]}"


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    path = path_class(location)
    return path.getFileSystem(hadoop_conf), path


def find_last_marker_number(read_marker: Callable[[int], CommitMetadata | None]) -> int:
    """Find the last marker by exponential search, with no listing. Assumes gapless numbers from 1."""
    upper_bound = 1
    while read_marker(upper_bound) is not None:
        upper_bound *= 2
    lower_bound = upper_bound // 2 + 1
    return (
        bisect_left(
            range(upper_bound), True, lower_bound, key=lambda n: read_marker(n) is None
        )
        - 1
    )


class Folder:
    """A path to a directory or file, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._handle
        return fs.exists(path)

    def location(self) -> str:
        """Return the fully qualified path, which resolves identically in any process."""
        fs, path = self._handle
        return fs.makeQualified(path).toString()

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        fs, path = self._handle
        return fs.getFileStatus(path).isDirectory()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        fs, path = self._handle
        fs.mkdirs(path)

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        fs, path = self._handle
        return fs.getFileStatus(path).getModificationTime()

    def extent(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for this path."""
        fs, path = self._handle
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def entries(self) -> Iterator[FolderEntry]:
        """Yield entries from a paginated listing, skipping ``_*`` and ``.*`` as Spark does."""
        fs, path = self._handle
        if not fs.exists(path):
            return
        statuses = fs.listStatusIterator(path)
        while statuses.hasNext():
            status = statuses.next()
            if not (name := status.getPath().getName()).startswith(("_", ".")):
                yield FolderEntry(name, status.isDirectory(), status.getLen())

    def attempts(self) -> list[str]:
        """List the names of attempt subdirectories without fetching the other entries."""
        fs, path = self._handle
        glob_filter = self.spark.sparkContext._jvm.org.apache.hadoop.fs.GlobFilter(
            f"*{ATTEMPT_INFIX}*"
        )
        statuses = fs.listStatus(path, glob_filter)
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def write_text(self, text: str, *, overwrite: bool = False) -> None:
        """Write a small text file at this path."""
        fs, path = self._handle
        stream = fs.create(path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_marker(self, metadata: CommitMetadata) -> None:
        """Write a commit marker at this path.

        Raises:
            FileExistsError: Another writer created the marker first.
        """
        with _MARKER_LOCK:
            marker_exists = self.exists()
            if marker_exists and self.read_marker() is not None:
                raise FileExistsError(self.path)
            try:
                self.write_text(json.dumps(metadata), overwrite=marker_exists)
            except Py4JJavaError as error:
                if "FileAlreadyExists" in error.java_exception.toString():
                    raise FileExistsError(self.path) from error
                raise

    def read_marker(self) -> CommitMetadata | None:
        """Read the commit marker at this path. Return None if it is missing or partially written."""
        fs, path = self._handle
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def attempt(self, name: str) -> Folder:
        """Return a unique attempt path in this directory for the entry ``name``."""
        return self / f"{name}{_OWN_ATTEMPT}{next(_ATTEMPT_COUNTER)}"

    @contextmanager
    def creating(
        self, name: str, metadata: CommitMetadata | None = None
    ) -> Iterator[Folder]:
        """Yield an attempt directory and commit it as the entry ``name`` if the block succeeds.

        ``metadata`` is written to the marker on exit, so changes made inside the block are
        included. On failure, only this attempt is deleted.

        Raises:
            FileExistsError: Another writer committed the entry first.
        """
        attempt = self.attempt(name)
        try:
            yield attempt
            (self / _COMMIT_MARKERS_DIR / name).write_marker(
                {**(metadata or {}), "folder": attempt.name}
            )
        except BaseException:
            if self.is_unfinished(attempt.name):
                attempt.remove_own()
            raise

    def note(self, name: str) -> CommitMetadata | None:
        """Return an entry's commit metadata, or None if it has not been committed."""
        return (self / _COMMIT_MARKERS_DIR / name).read_marker()

    def committed(self, name: str) -> Folder | None:
        """Return the committed attempt directory for the entry ``name``, or None."""
        metadata = self.note(name)
        return self / metadata["folder"] if metadata else None

    def commits(self, prefix: str) -> list[str]:
        """List committed entry names starting with ``prefix``, sorted and with the prefix removed."""
        names = (
            marker.name
            for marker in (self / _COMMIT_MARKERS_DIR).entries()
            if marker.size
        )
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def last_commit(self, prefix: str) -> int:
        """Return the latest commit number among ``<prefix>1``, ``<prefix>2``, ..., or 0 if none."""
        return find_last_marker_number(lambda number: self.note(f"{prefix}{number}"))

    def is_unfinished(self, entry_name: str) -> bool:
        """Return whether an entry in this directory is an uncommitted attempt."""
        name, infix, _ = entry_name.rpartition(ATTEMPT_INFIX)
        return bool(infix) and (self.note(name) or {}).get("folder") != entry_name

    def remove_own(self) -> bool:
        """Delete this directory and return True if it is an attempt created by this process."""
        if is_own_attempt := _OWN_ATTEMPT in self.name:
            fs, path = self._handle
            fs.delete(path, True)
        return is_own_attempt

    @cached_property
    def _handle(self) -> tuple[Any, Any]:
        return resolve_hadoop_path(self.spark, self.path)


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[Any, Any]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
