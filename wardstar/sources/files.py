"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(unqualified)

    def __str__(self) -> str:
        return self._path.toString()

    def depth(self) -> int:
        """Return the number of path components below the root."""
        return self._path.depth()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted directory entry names, excluding hidden ones that Spark also skips."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it.

        Raises:
            FileExistsError: If the file already exists.
        """
        temp_path = SharedPath(
            self._spark, f"{self._path.getParent().toString()}/_{uuid4().hex}"
        )
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Move this path to ``target`` with a single rename, failing if the target exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")


class TemporaryFolder(SharedPath):
    """A uniquely named temporary directory. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        super().__init__(spark, f"{parent_dir}/wardstar-{label}-{uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
