"""Folder operations using the Hadoop file systems that Spark is configured with."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A folder on any Hadoop file system, which may not exist yet.

    Deletion is deliberately limited to folders that were created as temporary.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._filesystem.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._filesystem.exists(self._path.suffix(f"/{name}"))

    def mark(self, name: str) -> None:
        """Create an empty marker directory with this name, which `holds` can check for."""
        self._filesystem.mkdirs(self._path.suffix(f"/{name}"))

    def is_complete(self) -> bool:
        """Return whether a Spark write to this folder has committed."""
        return self.holds(SUCCESS_MARKER)

    def names(self) -> list[str]:
        """Return the sorted names of the non-hidden entries directly in this folder."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._filesystem.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_entries_to(self, target: Folder) -> None:
        """Move the non-hidden entries into `target`, which must have no conflicting names."""
        for name in self.names():
            if not self._filesystem.rename((self / name)._path, (target / name)._path):
                raise OSError(f"could not move {self.uri}/{name} to {target.uri}")

    def make_temporary_child(self, name: str) -> Folder:
        """Create a subfolder that is deleted when the application exits."""
        child = self._make_child(name)
        self._filesystem.deleteOnExit(child._path)
        return child

    @contextmanager
    def working_child(self, name: str) -> Iterator[Folder]:
        """Create a subfolder that is deleted when the context exits."""
        child = self._make_child(name)
        try:
            yield child
        finally:
            self._filesystem.delete(child._path, True)

    @contextmanager
    def written_for_now(self, write_fn: Callable[[str], None]) -> Iterator[None]:
        """Overwrite this folder using `write_fn`, then delete it when the context exits normally.

        On error the folder is kept so that a later run can use its contents.
        """
        write_fn(self.uri)
        yield
        self._filesystem.delete(self._path, True)

    def _make_child(self, name: str) -> Folder:
        child = self / name
        if child.exists():
            raise FileExistsError(child.uri)
        self._filesystem.mkdirs(child._path)
        return child
