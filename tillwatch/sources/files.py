"""Minimal file system utilities for any file system that Spark is configured to use."""

import re
import uuid

from pyspark.sql import SparkSession

from tillwatch.session import new_scratch_path


def literal(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._to_path(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(root)
        self.path: str = self._root.toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._to_path(self._root, name))

    def has_folder(self, name: str) -> bool:
        """Return whether a subdirectory with this name exists."""
        return self._files.isDirectory(self._to_path(self._root, name))

    def find(self, pattern: str) -> list[str]:
        """Return the paths of the files directly in this directory that match a glob pattern."""
        matches = (
            self._files.globStatus(self._to_path(f"{literal(self.path)}/{pattern}"))
            or []
        )
        return [match.getPath().toString() for match in matches if match.isFile()]

    def subfolders(self) -> list[str]:
        """Return the names of the immediate subdirectories."""
        entries = (
            self._files.listStatus(self._root) if self._files.exists(self._root) else []
        )
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._root)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write text as UTF-8 using ``create_file``."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically, raising ``FileExistsError`` instead of overwriting."""
        temp_path = self._to_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._to_path(self._root, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class ScratchFolder(Folder):
    """A new folder below ``spark.checkpoint.dir`` that lasts at most as long as the application."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(spark, new_scratch_path(spark, purpose))
        if self._files.exists(self._root):
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
