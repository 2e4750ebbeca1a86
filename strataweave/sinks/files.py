"""File utilities for any Hadoop-compatible file system available to the session."""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Return a short random name that is unique across runs."""
    return uuid.uuid4().hex[:16]


class ListedFile(NamedTuple):
    """A file's full `path`, `name` relative to the listing root, and size and mtime `stamp`."""

    path: str
    name: str
    stamp: str

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped so that Spark readers treat it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    @property
    def is_hidden(self) -> bool:
        """Whether Spark ignores the file, as it does marker files and incomplete uploads."""
        return bool(re.search(r"(^|/)[_.]|\._COPYING_$", self.name))


class FileSystem:
    """Wrapper for a location's Hadoop file system, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def count_matching(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._system.globStatus(self._path(pattern)))

    def listing(self, location: str) -> list[ListedFile]:
        """Recursively list all files at a location, sorted by path."""
        files = []
        iterator = self._system.listFiles(self._path(location), True)
        root = self.absolute(location)
        while iterator.hasNext():
            status = iterator.next()
            path = status.getPath().toString()
            fingerprint = f"{status.getLen()} {status.getModificationTime()}"
            files.append(
                ListedFile(path, path.removeprefix(root).lstrip("/"), fingerprint)
            )
        return sorted(files)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise if the path already exists."""
        temp_path = self._path(f"{path}.{generate_unique_name()}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)

    def new_folder(self, prefix: str) -> str:
        """Allocate a unique directory path that starts with `prefix`."""
        folder = prefix + generate_unique_name()
        self._made.add(folder)
        return folder

    def discard(self, folder: str) -> None:
        """Delete a directory allocated by `new_folder`. Raise for any other path."""
        if folder not in self._made:
            raise PermissionError(f"{folder} was not made by this run")
        self._system.delete(self._path(folder), True)
        self._made.remove(folder)
