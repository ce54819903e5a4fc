"""File operations missing from the DataFrame API, for any file system Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that Spark uses for ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def subfolders(self, path: str) -> list[str]:
        """Return the paths of the immediate subdirectories of ``path``."""
        entries = self._hadoop.listStatus(self._path(path))
        return [
            f"{path}/{entry.getPath().getName()}"
            for entry in entries
            if entry.isDirectory()
        ]

    def subfolder(self, prefix: str) -> tuple[str, Callable[[], object]]:
        """Return a unique path under the root and a callback that deletes it recursively."""
        path = f"{self.root}/{prefix}-{uuid.uuid4().hex}"
        return path, lambda: self._hadoop.delete(self._path(path), True)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise (
                FileExistsError(path)
                if self.exists(path)
                else OSError(f"could not create {path}")
            )


class TemporaryFolder(FileSystem):
    """A uniquely named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/adtally-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._made = self._path(self.path)
        self._hadoop.mkdirs(self._made)
        self._hadoop.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._hadoop.delete(self._made, True)
        self._hadoop.cancelDeleteOnExit(self._made)
