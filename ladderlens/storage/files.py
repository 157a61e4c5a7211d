"""File system utilities for any Hadoop-compatible storage that Spark can write to."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._configuration = spark._jsc.hadoopConfiguration()
        self._handle = self._hadoop.Path(path)
        self._system = self._handle.getFileSystem(self._configuration)

    def child(self, name: str) -> HadoopPath:
        """Return the path of ``name`` within this directory."""
        return HadoopPath(self._spark, f"{self.path}/{name}")

    def draft(self) -> HadoopPath:
        """Return a unique temporary sibling path for output that will be renamed to this path."""
        return HadoopPath(self._spark, f"{self.path}.{uuid4().hex}.draft")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._system.isFile(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._handle)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of directory entries that match a glob pattern."""
        statuses = self._system.globStatus(self._hadoop.Path(self._handle, pattern))
        return sorted(status.getPath().getName() for status in statuses or [])

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_file = self.draft()
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self, replace=False)

    def move_to(self, target: HadoopPath, *, replace: bool) -> None:
        """Rename this file or directory. Fails if the target exists, unless ``replace`` is set."""
        rename_enum = self._hadoop.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        file_context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._configuration
        )
        file_context.rename(self._handle, target._handle, options)


class OwnedDirectory(HadoopPath):
    """A uniquely named temporary directory. Only these may be deleted, because this process creates them."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(spark, f"{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._handle, True)

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.make_folder()
        self._system.deleteOnExit(self._handle)

    def __enter__(self) -> OwnedDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()
