"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed by relative paths. An instance can delete only the paths it reserved or published."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._own: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, with the scheme and host that Spark resolves, for non-Spark readers."""
        return (
            self._system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the names matching a glob pattern in sorted order, each with its size in bytes if it is a file."""
        statuses = self._system.globStatus(self._locate(pattern)) or []
        return dict(
            sorted((status.getPath().getName(), status.getLen()) for status in statuses)
        )

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._system.exists(self._locate(name))

    def make_folder(self, name: str) -> None:
        """Create an empty folder."""
        self._system.mkdirs(self._locate(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._system.create(self._locate(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file; fails if it already exists."""
        temp_name = self.reserve("_draft")
        self.write_text(temp_name, text)
        try:
            self.rename(temp_name, name)
        finally:
            self.discard(temp_name)
        self._own.add(name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder; fails if the target already exists."""
        target = self._locate(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._locate(name), target
        ):
            raise FileExistsError(self / new_name)

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique name for the caller to write to."""
        name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self._own.add(name)
        return name

    def discard(self, name: str) -> None:
        """Recursively delete a path reserved with ``reserve`` or created by ``publish_text``."""
        if name not in self._own:
            raise PermissionError(f"{self / name} was not made by this run")
        self._system.delete(self._locate(name), True)
        self._own.remove(name)

    def _locate(self, name: str) -> JavaObject:
        return self._hadoop_path(self / name)
