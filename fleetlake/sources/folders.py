"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path to a folder or small file on a Hadoop file system. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, path: str) -> Folder:
        clone = copy.copy(self)
        clone.path, clone._location = path, self._hadoop_path(path)
        return clone

    def __truediv__(self, name: str) -> Folder:
        return self._at(f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        return self._at(self.address().rpartition("/")[0])

    def address(self) -> str:
        """Return the fully qualified URI, so the path resolves the same way on every machine."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file directly in the folder, keyed by name."""
        entries = self._files.listStatus(self._location)
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }

    def create(self) -> Folder:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._location)
        return self

    def move_to(self, target: Folder) -> None:
        """Rename the folder within its file system."""
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write text to a small file, overwriting any existing content."""
        with closing(self._files.create(self._location)) as stream:
            stream.write(text.encode())

    @contextmanager
    def subfolder_until_success(self) -> Iterator[Folder]:
        """Yield a temporary subfolder that is deleted on success and kept on failure."""
        temp_folder = (self / uuid.uuid4().hex).create()
        yield temp_folder
        self._files.delete(temp_folder._location, True)
