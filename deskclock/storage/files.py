"""Metadata operations on any file system supported by Spark (local, HDFS, object stores)."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

join = posixpath.join


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(self._conf)
        self._made: list[str] = []

    def exists(self, path: str) -> bool:
        """Check whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri_path(self, path: str) -> str:
        """Return the percent-encoded absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getRawPath()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create or overwrite a small binary file."""
        stream = self._fs.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_if_absent(self, source: str, target: str) -> bool:
        """Rename ``source`` unless ``target`` already exists, and return whether it succeeded."""
        return not self.exists(target) and self._fs.rename(
            self._path(source), self._path(target)
        )

    def copy_in(self, source: str, target: str) -> None:
        """Copy a file from any file system to ``target``, overwriting any existing file."""
        source_path = self._path(source)
        delete_source, overwrite = False, True
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            source_path.getFileSystem(self._conf),
            source_path,
            self._fs,
            self._path(target),
            delete_source,
            overwrite,
            self._conf,
        )

    def make_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory."""
        folder = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path(folder))
        self._made.append(join(folder, ""))
        return folder

    def remove_if_own(self, path: str) -> None:
        """Delete a path only if it is at or under a directory this instance created.

        Directories are tracked by :meth:`make_folder`.
        """
        if join(path, "").startswith(tuple(self._made)):
            self._fs.delete(self._path(path), True)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        folder = self.make_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a uniquely named directory that is deleted when the context exits."""
        folder = self.make_temporary_folder(parent, prefix)
        try:
            yield folder
        finally:
            self.remove_if_own(folder)
            self._fs.cancelDeleteOnExit(self._path(folder))
