"""File helpers built on the Hadoop FileSystem API, so paths resolve as they do in Spark's readers."""

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that the session can access. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path(path)
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        if self._files.getUri().getScheme() == "file":
            hadoop_path = self._path(os.path.abspath(hadoop_path.toUri().getPath()))
        self._root = self._files.makeQualified(hadoop_path)
        uri = self._root.toUri()
        self.scheme: str = uri.getScheme()
        self.authority: str = uri.getAuthority() or ""
        self.path: str = uri.getPath()

    def url(self, name: str) -> str:
        """Return the fully qualified URL of `name` for Spark's readers and writers."""
        return f"{self.scheme}://{self.authority}{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.isDirectory(self._root)

    def list(self, name: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        folder = self._path(self._root, name)
        if not self._files.exists(folder):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(folder)]

    def glob(self, pattern: str) -> Sequence:
        """Return the Hadoop `FileStatus` objects matching `pattern`, fetched lazily from the JVM."""
        return self._files.globStatus(self._path(self._root, pattern)) or ()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. It must not already exist."""
        target_path = self._path(self._root, name)
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.url(name))

    def remove(self, name: str) -> None:
        """Remove a file or subfolder that the caller created."""
        self._files.delete(self._path(self._root, name), True)
