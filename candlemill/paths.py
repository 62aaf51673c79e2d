"""Path helpers for any file system that Spark supports (HDFS, object stores, local disk)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A minimal ``pathlib``-style wrapper around a Hadoop path, for listings and marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._parse = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._parse(str(path))
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        """Return a child path, reusing the ``FileSystem`` handle because it is slow to look up."""
        child = object.__new__(SharedPath)
        child.spark, child._parse, child._files = self.spark, self._parse, self._files
        child._text = f"{self}/{name}"
        child._path = self._parse(child._text)
        return child

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, text: str = "") -> None:
        """Atomically create the file with ``text``, unless it already exists."""
        if self.exists():
            return
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self}")


class OwnedFolder(SharedPath):
    """A newly created folder with a unique name.

    Only this class supports deletion, so callers can remove only the folders they created.
    """

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid4().hex}")
        if not self._files.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def remove(self, first: str | None = None) -> None:
        """Delete the folder recursively.

        ``first`` names a marker file that must be deleted before any of the other contents.
        """
        self._files.cancelDeleteOnExit(self._path)
        if first is not None:
            self._files.delete((self / first)._path, False)
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)
