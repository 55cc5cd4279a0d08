"""Folder operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_pre_commit_waits: ContextVar[tuple[Callable[[], None], ...]] = ContextVar(
    "waits_before_revealing", default=()
)


@contextmanager
def revealing_after(wait: Callable[[], None]) -> Iterator[None]:
    """Make ``Folder.publish`` calls in this context stage data immediately but commit only after ``wait`` returns."""
    token = _pre_commit_waits.set((*_pre_commit_waits.get(), wait))
    try:
        yield
    finally:
        _pre_commit_waits.reset(token)


class Folder:
    """A folder identified by a path or URI. Names that start with "_" or "." are hidden, as in Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._location)

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._fs.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, since a long-running stream creates too many to fetch one by one.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._location)
        )
        listing = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._fs.exists(self._entry(name))

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a hidden staging folder, then commit it by renaming it to ``name``.

        On file systems with atomic folder renames, readers never see partial output. Existing data is
        never overwritten: raises ``FileExistsError`` if ``name`` already exists at commit time.
        """
        staging = f"_staging-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{staging}")
        for wait in _pre_commit_waits.get():
            wait()
        if not self.holds(name):
            if not self._fs.rename(self._entry(staging), self._entry(name)):
                raise OSError(f"could not rename {self.path}/{staging} to {name}")
            # If a concurrent writer committed first, the staging folder ends up hidden inside its output.
            if not self.holds(f"{name}/{staging}"):
                return
        raise FileExistsError(f"another job has written {self.path}/{name}")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class ManagedFolder(Folder):
    """A new, uniquely named folder under ``parent``. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/ledgerspark-{purpose}-{uuid.uuid4().hex}"
        )
        self.create()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._fs.deleteOnExit(self._location)
