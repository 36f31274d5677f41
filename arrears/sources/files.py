"""Read and write small control files on any file system Spark is configured to access."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        absolute_path = path if path.isAbsolute() else self._files.makeQualified(path)
        self.location: str = absolute_path.toString().rstrip("/")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for clients that do not know Spark's default file system."""
        return (
            self._files.makeQualified(self._hadoop_path(self.location))
            .toUri()
            .toASCIIString()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path(name)))

    def entries(self, name: str) -> list[str]:
        """Return the sorted names of a subdirectory's immediate children."""
        statuses = self._files.listStatus(self._hadoop_path(self.path(name)))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, without overwriting an existing file."""
        temp_path = self._hadoop_path(self.path(f"{name}.{uuid4().hex}.draft"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._hadoop_path(self.path(name))
        ):
            raise FileExistsError(self.path(name))

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the Spark application exits."""
        location = self.path(f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(self._hadoop_path(location))
        self._files.deleteOnExit(self._hadoop_path(location))
        return location
