"""File operations that Spark's readers and writers do not provide, for any file system that Spark uses."""

import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, so that it resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.isDirectory(self._path)

    def create(self) -> None:
        if not self._system.mkdirs(self._path):
            raise OSError(f"Cannot create {self.uri}.")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def move(self, name: str, target: "Folder", new_name: str | None = None) -> None:
        """Atomically move an entry into a folder on the same file system. The destination name must not already exist."""
        destination = self._new_path(target._path, new_name or name)
        if self._system.exists(destination) or not self._system.rename(
            self._new_path(self._path, name), destination
        ):
            raise OSError(f"Cannot move {name} from {self.uri} into {target.uri}.")

    def hand_over(self, name: str, target: "Folder", modified_millis: int) -> None:
        """Set a file's modification time, then move it into the target folder."""
        self._system.setTimes(self._new_path(self._path, name), modified_millis, -1)
        self.move(name, target)

    def write_text(self, name: str, content: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._new_path(self._path, temp_name), False)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def get_arrow_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the PyArrow file system and path for a qualified URI.

    Used in Python workers, which have no JVM access, and for listing large directories.
    """
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + location.lstrip("/")
    return arrow_fs.FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else uri)
