"""Directory operations on any file system available to the session (local, HDFS, object stores)."""

import re
import uuid
from pathlib import PurePosixPath

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._files.isFile(self._path)

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._files.exists(self._child(name))

    def glob(self, pattern: str) -> list[PurePosixPath]:
        """Return the sorted paths under the directory that match a glob pattern."""
        escaped_path = re.sub(r"[*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = (
            self._files.globStatus(self._path_type(f"{escaped_path}/{pattern}")) or []
        )
        return sorted(PurePosixPath(status.getPath().toString()) for status in statuses)

    def read_text(self, name: str) -> str:
        """Read a small file in the directory as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file via a temp file and rename, so readers never see a partial write."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"Could not create {name} in {self.path}")

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path.rstrip('/')}/{name}"

    def remove_own(self, name: str) -> None:
        """Recursively delete a subdirectory that the caller created during this run."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str) -> JavaObject:
        return self._path_type(self._path, name)
