"""I/O for small metadata files, using the same Hadoop filesystems and credentials as Spark."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters in a path that Spark and Hadoop would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on any Hadoop filesystem accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(path)
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(root)

    @property
    def uri(self) -> str:
        """The fully qualified URI, resolved against the cluster's default filesystem."""
        return self._root.toUri().toASCIIString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._system.exists(self._child(name))

    def holds(self, path: str) -> bool:
        """Return whether ``path`` is this directory or one of its descendants."""
        return f"{Folder(self._spark, path).uri}/".startswith(f"{self.uri}/")

    def size_of(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in ascending order."""
        root = self._root.toString()
        statuses = (
            self._system.globStatus(self._path_class(f"{escape_glob(root)}/{pattern}"))
            or []
        )
        return [
            status.getPath().toString().removeprefix(root).lstrip("/")
            for status in statuses
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file; fail if it already exists."""
        temp_name = f".pending-{uuid.uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file created by this job; fail if the target already exists."""
        target = self._child(new_name)
        if self._system.exists(target) or not self._system.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"{target.toString()} was written by another job")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory created by this job."""
        self._system.delete(self._child(name), True)

    def _child(self, name: str) -> JavaObject:
        return self._path_class(self._root, name)
