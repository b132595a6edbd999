"""Directory listings and small metadata files on any Hadoop file system (local, HDFS or an object store)."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory identified by a path or URI. It does not have to exist."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern, or an empty list if the directory is missing."""
        fs, path = (self / pattern)._resolve()
        depth = pattern.count("/") + 1
        matches = [status.getPath().toString() for status in fs.globStatus(path) or []]
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def create_temporary(self) -> None:
        """Create this directory and mark it for deletion on application exit. It must not already exist."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.uri)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def read_json(self, name: str):
        """Read and parse a small JSON file in this directory."""
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content) -> None:
        """Write a JSON file atomically. An existing file is never overwritten."""
        fs, target_path = (self / name)._resolve()
        _, temp_path = (self / f"_{uuid.uuid4().hex}.draft")._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, sort_keys=True).encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
