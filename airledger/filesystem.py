"""File and directory operations for any file system available through the session's Hadoop configuration."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def supports_unicode_filenames(spark: SparkSession) -> bool:
    """Return whether the JVM encodes local file names as UTF-8. This depends on the locale it was started in."""
    return spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"


class Location:
    """A file or directory, identified by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def split(self) -> tuple["Location", str]:
        """Return the parent directory and the base name."""
        return (
            Location(self.spark, self._path.getParent().toString()),
            self._path.getName(),
        )

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def merge_into(self, target: "Location") -> None:
        """Recursively move the entries that do not exist at `target` yet, so an interrupted move can be resumed."""
        if not target.exists():
            self.move_to(target)
        elif self.is_folder():
            for name in self.names():
                (self / name).merge_into(target / name)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def walk(self, recursive: bool) -> Iterator[tuple[str, int, int]]:
        """Yield each file's relative path, size and modification time (microseconds). Hadoop paginates the listing."""
        entries = self._fs.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if entry.isFile():
                yield name, entry.getLen(), 1000 * entry.getModificationTime()
            elif recursive:
                yield from (
                    (f"{name}/{path}", *metadata)
                    for path, *metadata in (self / name).walk(recursive)
                )

    def holds_data(self) -> bool:
        """Return whether this directory contains a Parquet file at any depth. Stops at the first match."""
        if not self.exists():
            return False
        files = self._fs.listFiles(self._path, True)
        while files.hasNext():
            if files.next().getPath().getName().endswith(".parquet"):
                return True
        return False

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes of this location, including subdirectories."""
        if not self.exists():
            return 0, 0
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def write_marker(self, text: str = "") -> None:
        """Write a small text marker file at this location."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_marker(self) -> str | None:
        """Return the contents of a small marker file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class StagingDirectory(Location):
    """A uniquely named directory created by this process. The package never deletes any other kind of directory."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self, first: str | None = None) -> None:
        """Delete the directory. `first` names a marker file in it that must be deleted before any other file."""
        if first:
            self._fs.delete((self / first)._path, False)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
