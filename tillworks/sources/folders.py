"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """File system operations on paths relative to a base directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._files.makeQualified(path).toString()

    def path(self, relative_path: str) -> str:
        """Return the fully qualified path of a file or directory."""
        return f"{self.location}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._entry(relative_path))

    def size(self, relative_path: str) -> int:
        """Return the size of a file in bytes."""
        return self._files.getFileStatus(self._entry(relative_path)).getLen()

    def names(self, relative_path: str, prefix: str = "") -> list[str]:
        """List a subdirectory's non-hidden entries that start with ``prefix``, sorted; empty if it doesn't exist."""
        if not self.exists(relative_path):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(relative_path))
        )
        return sorted(
            name
            for name in names
            if name.startswith(prefix) and not name.startswith(("_", "."))
        )

    def subfolders(self, relative_path: str, depth: int) -> list[str]:
        """List the relative paths of the entries exactly ``depth`` levels below a subdirectory."""
        paths = [relative_path]
        for _ in range(depth):
            paths = [
                f"{parent}/{name}" for parent in paths for name in self.names(parent)
            ]
        return paths

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target) or not self._files.rename(
            self._entry(source), self._entry(target)
        ):
            raise FileExistsError(self.path(target))

    def read_text(self, relative_path: str) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._files.open(self._entry(relative_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    @contextmanager
    def creating(self, relative_path: str) -> Iterator[str]:
        """Create a file or directory atomically: yield a hidden staging path to write to, then rename it into place."""
        target = self._entry(relative_path)
        staging_path = self._hadoop_path(target.getParent(), f"_pending-{uuid4().hex}")
        yield staging_path.toString()
        if self._files.exists(target) or not self._files.rename(staging_path, target):
            raise FileExistsError(self.path(relative_path))

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a small text file atomically."""
        self.create_bytes(relative_path, text.encode())

    def create_bytes(self, relative_path: str, content: bytes) -> None:
        """Create a small binary file atomically."""
        with self.creating(relative_path) as path, closing(
            self._files.create(self._hadoop_path(path), False)
        ) as stream:
            stream.write(bytearray(content))

    def _entry(self, relative_path: str):
        return self._hadoop_path(self.path(relative_path))


class TemporaryFolder(Folder):
    """A randomly named directory that is deleted when its ``with`` block exits or Spark shuts down."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir}/tillworks-temp-{uuid4().hex}")
        self._made = self._hadoop_path(self.location)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)
