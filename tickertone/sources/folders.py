"""Directory operations for any Spark-accessible file system with atomic directory renames."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory whose children are committed atomically and never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at().getFileSystem(spark._jsc.hadoopConfiguration())
        self._added: list[str] = []

    def child(self, name: str) -> str:
        """Return the path of `name` within this directory."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the child `name` (default: this directory) exists."""
        return self._files.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._at())

    def create(self, name: str = "") -> None:
        """Create the subdirectory `name` (default: this directory) if it does not exist."""
        if not self.exists(name):
            self._files.mkdirs(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching the glob `pattern`."""
        return [match.getPath().toString() for match in self._glob(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the name of the last child matching the glob `pattern`, or None."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def claim(self, prefix: str) -> str:
        """Return a unique child path and track it as added by this instance."""
        self._added.append(name := f"{prefix}-{uuid.uuid4().hex}")
        return self.child(name)

    def add(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` on a staging directory, then commit it as the child `name`.

        Readers never see a partial write, even if the job is interrupted.
        """
        with self._hidden_folder() as staging_name:
            write_fn(self.child(staging_name))
            self._reveal(staging_name, name)
        self._added.append(name)

    def add_to_partitions(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Stage partitioned output with `write_fn`, then commit each partition as `partition/name`.

        A retry after an interruption commits only the partitions that are still missing.
        """
        with self._hidden_folder() as staging_name:
            write_fn(self.child(staging_name))
            for path in self.find(f"{staging_name}/*=*"):
                partition = path.rpartition("/")[2]
                if not self.exists(f"{partition}/{name}"):
                    self.create(partition)
                    self._reveal(f"{staging_name}/{partition}", f"{partition}/{name}")

    def discard_own(self, keep: int) -> None:
        """Delete the children added by this instance, except for the latest `keep`."""
        while len(self._added) > keep:
            self._files.delete(self._at(self._added.pop(0)), True)

    def discard_own_on_exit(self) -> None:
        """Mark the children added by this instance for deletion on application exit."""
        for name in self._added:
            self._files.deleteOnExit(self._at(name))

    def pin(self, setting: str, value: str) -> None:
        """Record a `setting` that the contents depend on. Raise if its value has changed."""
        marker = f"_{setting}-{value}"
        existing_marker = self.find_last(f"_{setting}-*")
        if existing_marker not in (None, marker):
            pinned_value = existing_marker.removeprefix(f"_{setting}-")
            raise ValueError(
                f"{self.path} was written with {setting} {pinned_value}, not {value}"
            )
        self.create(marker)

    @contextmanager
    def _hidden_folder(self) -> Iterator[str]:
        """Yield a unique staging directory name that readers ignore, and clean it up on exit."""
        staging_name = f"_writing-{uuid.uuid4().hex}"
        try:
            yield staging_name
        finally:
            self._files.delete(self._at(staging_name), True)

    def _reveal(self, staging_name: str, name: str) -> None:
        renamed = not self.exists(name) and self._files.rename(
            self._at(staging_name), self._at(name)
        )
        # If `name` was created concurrently, the rename nested the staging directory inside it.
        if not renamed or self.exists(f"{name}/{staging_name.rpartition('/')[2]}"):
            raise FileExistsError(
                f"could not add {self.child(name)}: is another job writing it?"
            )

    def _at(self, name: str = ""):
        return self._hadoop_path(self.child(name))

    def _glob(self, pattern: str):
        return self._files.globStatus(self._at(pattern)) or []
