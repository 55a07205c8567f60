"""Hadoop file system helpers, including staging a folder and publishing it with one rename."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(self.path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._path = self._path_class(child.path)
        return child

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = [entry.getPath().getName() for entry in entries]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the modification time (last entry added or removed) in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def as_pattern(self) -> str:
        """Return a fully qualified, escaped glob pattern that matches only this folder."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.full_path())

    def hidden_paths(self) -> list[str]:
        """Recursively list the hidden files and folders (``_`` or ``.`` prefix) that Spark skips.

        Each level is listed in bulk in the JVM, where listing a file returns the file itself.
        Only the hidden paths are transferred to Python.
        """
        jvm, hidden = self.spark.sparkContext._jvm, set()
        hadoop = jvm.org.apache.hadoop.fs
        has_subfolders = (
            self._files.getContentSummary(self._path).getDirectoryCount() > 1
        )
        current_level = None
        next_level = hadoop.FileUtil.stat2Paths(None, self._path)
        while not jvm.java.util.Objects.deepEquals(current_level, next_level):
            current_level = next_level
            if has_subfolders:
                next_level = hadoop.FileUtil.stat2Paths(
                    self._files.listStatus(current_level)
                )
            entries = self._files.listStatus(current_level, hadoop.GlobFilter("[_.]*"))
            hidden.update(entry.getPath().toString() for entry in entries)
        return sorted(hidden)

    def make(self) -> None:
        """Create the folder and its parents, if absent."""
        self._files.mkdirs(self._path)

    def move_to(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(f"{target.path} exists; is another writer at work?")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file in this folder."""
        stream = self._files.create((self / name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file from this folder."""
        stream = self._files.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a unique temporary path in this folder, to write to and publish with ``move_to``.

        The path is deleted on exit unless it has been moved. Nothing else is ever deleted.
        """
        temp_folder = self / uuid.uuid4().hex
        try:
            yield temp_folder
        finally:
            self._files.delete(temp_folder._path, True)


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file. Built in the JVM to avoid one Py4J call per file."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")
