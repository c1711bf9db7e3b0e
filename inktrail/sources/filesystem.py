"""Thin wrappers around the Hadoop FileSystem API for metadata operations."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded form of the path."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            match.getPath().toString()
            for match in self._fs.globStatus(self._path) or []
        ]

    def last_match(self) -> "Location | None":
        """Return the last glob match by name, if any, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._path)
        if not matches:
            return None
        return Location(self._spark, matches[len(matches) - 1].getPath().toString())

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite the file. Not atomic: concurrent readers may see partial content."""
        self._write(self._path, text)

    def _write(self, path, text: str) -> None:
        stream = self._fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. Never overwrites."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        self._write(temp_path, text)
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(str(self))


class ManagedFolder(Location):
    """A new, uniquely named directory. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def rename(self, name: str) -> None:
        if not self._fs.rename(self._path, self._path.getParent().suffix(f"/{name}")):
            raise OSError(f"Could not rename {self} to {name}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
