"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not cover."""

from pyspark.sql import SparkSession


class Folder:
    """A path on any Hadoop file system configured for the Spark session."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def absolute_uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def mark(self, name: str) -> None:
        """Create an empty marker file called ``name`` in this directory."""
        self._files.create((self / name)._path).close()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted URIs under this directory that match the glob ``pattern``."""
        statuses = self._files.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def children(self, pattern: str) -> list["Folder"]:
        """Return the results of ``matching`` as ``Folder`` objects."""
        return [Folder(self._spark, uri) for uri in self.matching(pattern)]

    def numbers(self) -> list[int]:
        """Return the all-digit entry names as integers, in ascending order."""
        names = (uri.rpartition("/")[2] for uri in self.matching("[0-9]*"))
        return sorted(int(name) for name in names if name.isdecimal())

    def write_text(self, text: str) -> None:
        """Write ``text`` to this path. Intended for small files."""
        stream = self._files.create(self._path)
        stream.write(bytearray(text.encode()))
        stream.close()

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, destination: "Folder") -> None:
        """Move this file or directory to ``destination``, which must not already exist."""
        self._files.mkdirs(destination._path.getParent())
        if not self._files.rename(self._path, destination._path):
            raise OSError(f"could not move {self.uri} to {destination.uri}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths that the caller has just created."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)
