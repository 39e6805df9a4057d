"""Directory operations on any file system available through the session's Hadoop configuration."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """Lists and moves files and stores small JSON metadata. All data I/O goes through Spark."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(location))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def path(self, name: str = "") -> str:
        """Return the fully qualified URI of a path relative to this directory."""
        return f"{self.uri}/{name}" if name else self.uri

    def _entry(self, name: str):
        return self._path_class(self.path(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._entry(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._entry(""))

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._entry(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob."""
        statuses = self._fs.globStatus(self._entry(pattern))
        if not statuses:
            return []
        # Join the paths in the JVM to fetch them all in a single Py4J call.
        paths = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString(
            "\0"
        )
        return sorted(path[len(self.uri) + 1 :] for path in joined_paths.split("\0"))

    def has(self, pattern: str) -> bool:
        """Return whether any path matches a glob."""
        return bool(self._fs.globStatus(self._entry(pattern)))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory, raising ``FileExistsError`` if the target exists."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        self.make(new_name.rpartition("/")[0])
        self.rename(name, new_name)

    def rename(self, name: str, new_name: str) -> None:
        """Like ``move``, but assume the target doesn't exist and its parent directory does."""
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._entry(name), epoch_millis, -1)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def write_note(self, name: str, content: Any) -> None:
        self.write_bytes(name, json.dumps(content).encode())

    def read_note(self, name: str) -> Any:
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
