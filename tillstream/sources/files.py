"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Characters that Spark treats as glob syntax in input paths.
GLOB_CHARACTER_PATTERN = r"[\\*?\[\]{}]"


class FilePath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> FilePath:
        return FilePath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def match_count(self) -> int:
        """Return the number of files and directories that match this path as a glob pattern."""
        fs, path = self._resolve()
        return len(fs.globStatus(path) or [])

    def folder_depth(self) -> int:
        """Return the depth of this directory, or of the base directory of this file or glob."""
        base_path = re.sub(f"[^/]*{GLOB_CHARACTER_PATTERN}.*", ".", self._text)
        fs, path = FilePath(self._spark, base_path)._resolve()
        return fs.makeQualified(path).depth() - fs.isFile(path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: FilePath) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"could not move {self} to {target}")

    def delete(self) -> None:
        """Delete this path recursively. Use only on paths that the caller has just created."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text_once(self, text: str) -> None:
        """Atomically create a small UTF-8 file. Do nothing if it already exists."""
        self.write_once(text.encode())

    def write_once(self, content: bytes) -> None:
        """Atomically create a small file. Do nothing if it already exists."""
        if self.exists():
            return
        parent_dir, _, name = self._text.rpartition("/")
        temp_file = FilePath(self._spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self)

    def _resolve(self):
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path
