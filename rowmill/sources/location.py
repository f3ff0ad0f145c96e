"""Path operations on any file system accessible to Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

# Current paths of the folders created by this process.
_owned_folders: set[str] = set()


class Location:
    """A file or folder accessed through the session's Hadoop FileSystem.

    Only folders created by this process can be deleted through this class.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._hadoop_path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def touch(self) -> None:
        """Create an empty file and any missing parent folders."""
        self._files.create(self._hadoop_path, False).close()

    def rename_to(self, dest: Location) -> None:
        """Rename this file or folder to ``dest``, which must not already exist."""
        if dest.exists() or not self._files.rename(
            self._hadoop_path, dest._hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {dest.path}")
        _owned_folders.discard(dest.path)
        if self.path in _owned_folders:
            _owned_folders.remove(self.path)
            _owned_folders.add(dest.path)

    def remove_if_own(self) -> bool:
        """Delete the folder if this process created it, even if renamed. Return True if deleted."""
        if self.path not in _owned_folders:
            return False
        _owned_folders.remove(self.path)
        return self._files.delete(self._hadoop_path, True)

    def temporary_folder(self, prefix: str) -> Location:
        """Create a subfolder that is deleted on application exit."""
        folder = self._new_folder(prefix)
        self._files.deleteOnExit(folder._hadoop_path)
        return folder

    @contextmanager
    def staging_folder(self, prefix: str) -> Iterator[Location]:
        """Yield a new subfolder that is deleted on success and kept for recovery on failure."""
        folder = self._new_folder(prefix)
        yield folder
        folder.remove_if_own()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        """The Hadoop FileSystem, using the same session configuration as Spark's readers."""
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path.getFileSystem(hadoop_conf)

    def _new_folder(self, prefix: str) -> Location:
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(folder._hadoop_path)
        _owned_folders.add(folder.path)
        return folder
