"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_own = False

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._root)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._root)

    def names(self, pattern: str) -> list[str]:
        """List the names of entries matching a glob pattern relative to this directory."""
        statuses = self._files.globStatus(
            self._to_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return [
            statuses[index].getPath().getName() for index in range(len(statuses or ()))
        ]

    def signature(self) -> str:
        """Return a fingerprint that changes when files are added, removed or rewritten."""
        summary = self._files.getContentSummary(self._root)
        mtime = self._files.getFileStatus(self._root).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, changed {mtime}"

    def read(self, name: str) -> bytes:
        """Read a small file in the directory into memory."""
        stream = self._files.open(self._to_path(self._root, name))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def touch(self, name: str) -> None:
        """Create an empty file in the directory."""
        self._files.create(self._to_path(self._root, name)).close()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file to the directory."""
        stream = self._files.create(self._to_path(self._root, name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def create(self) -> None:
        """Create the directory, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._root)

    def create_for_this_run(self) -> None:
        """Create the directory, which must not exist, and mark it for deletion on exit."""
        self.create()
        self._files.deleteOnExit(self._root)
        self._is_own = True

    def discard(self) -> None:
        """Delete the directory now. Allowed only if `create_for_this_run` created it."""
        if not self._is_own:
            raise PermissionError(f"{self.path} was not created by this run")
        self._files.delete(self._root, True)
