"""Small-file access through the Hadoop FileSystem API, for HDFS, object stores and local disks."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system available to the session. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._root = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory."""
        return self._fs.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def has_match(self, pattern: str) -> bool:
        return bool(self._fs.globStatus(self._child(pattern)))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a fixed-depth glob pattern."""
        entries = self._fs.globStatus(self._child(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in entries
        )

    def names_in(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it is missing."""
        entries = self._fs.listStatus(self._child(name)) if self.has(name) else []
        return [entry.getPath().getName() for entry in entries]

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of a file or subdirectory, or 0 if it is missing."""
        return (
            self._fs.getContentSummary(self._child(name)).getLength()
            if self.has(name)
            else 0
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a new file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")


class OwnedFolder(Folder):
    """A uniquely named directory created by this instance. Only owned directories allow deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._fs.mkdirs(self._root)

    def delete(self, name: str = "") -> None:
        """Recursively delete one entry, or the whole directory if no name is given."""
        self._fs.delete(self._child(name), True)


class TemporaryFolder(OwnedFolder):
    """A directory deleted when its ``with`` block exits or, failing that, at application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, parent, label)
        self._fs.deleteOnExit(self._root)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.delete()
        self._fs.cancelDeleteOnExit(self._root)
