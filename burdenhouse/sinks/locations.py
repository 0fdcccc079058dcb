"""Basic file operations on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus((self / pattern)._path) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last directory entry, by name, that matches a glob, or None."""
        statuses = self._files.globStatus((self / pattern)._path)
        return (
            self / statuses[len(statuses) - 1].getPath().getName() if statuses else None
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create the file atomically by renaming a temp file. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = not self.exists() and self._files.rename(temp_path, self._path)
        if not created:
            self._files.delete(temp_path, False)
        return created

    def remove(self) -> None:
        """Delete this path recursively. Use only on a directory the caller has just created."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)
