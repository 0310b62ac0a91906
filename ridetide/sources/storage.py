"""Access to folders and small metadata files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file system path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._made_here = False

    def qualified(self) -> str:
        """Return the absolute path with its scheme, for use with Spark readers and writers."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the absolute path as a percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def encoded_path(self) -> str:
        """Return the absolute path without its scheme, encoded as in the ``_metadata`` column."""
        return self._files.makeQualified(self._path).toUri().getRawPath().rstrip("/")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file rather than a folder."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of the file or subfolder ``name``."""
        return self._files.getContentSummary(self._path.suffix(f"/{name}")).getLength()

    def make_folder(self) -> None:
        """Create this folder, which must not already exist."""
        if self.exists():
            raise FileExistsError(self.qualified())
        self._files.mkdirs(self._path)
        self._made_here = True

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not already exist, and delete it when the JVM exits."""
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove_own_folder(self) -> None:
        """Delete this folder. Raise :class:`PermissionError` if this instance did not create it."""
        if not self._made_here:
            raise PermissionError(f"{self.qualified()} was not made by this run")
        self._files.delete(self._path, True)
        self._made_here = False

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, overwriting it if it exists."""
        self._write(self._path, text)

    def publish_text(self, text: str) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        self._write(temp_path, text)
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.qualified())

    def _write(self, path, text: str) -> None:
        stream = self._files.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
