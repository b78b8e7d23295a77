"""Minimal file operations for jobs, built on the Hadoop FileSystem API."""

from __future__ import annotations

import re
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A path on any file system that Spark can access: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _to_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        return self._to_path(self.path).getFileSystem(
            self._spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._to_path(self.path))

    def qualified(self) -> str:
        """Return the fully qualified path, with the scheme and authority Spark resolves it to."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def find(self, pattern: str) -> list[list[str]]:
        """Return sorted glob matches under the folder, each as a list of relative path segments."""
        matches = self._files.globStatus(
            self._to_path(f"{escape_glob(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        return sorted(
            match.getPath().toString().split("/")[-depth:] for match in matches or ()
        )

    def touch(self, name: str) -> None:
        """Create an empty file in the folder. Fail if it already exists."""
        self._files.create(self._to_path(f"{self.path}/{name}"), False).close()

    def write(self, name: str, contents: bytes) -> None:
        """Write a small file in the folder under a temporary name, then rename it once complete."""
        temp_path, final_path = (
            self._to_path(f"{self.path}/{name}{suffix}") for suffix in (".open", "")
        )
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(contents)
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file in the folder, or None if it does not exist."""
        path = self._to_path(f"{self.path}/{name}")
        if not self._files.exists(path):
            return None
        with closing(self._files.open(path)) as stream:
            return stream.readAllBytes().decode()

    def first_line(self) -> str:
        """Return the first non-blank line of the text file at this path, which may be compressed."""
        jvm = self._spark._jvm
        path = self._to_path(self.path)
        codec_factory = getattr(
            jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._files.getConf()).getCodec(path)
        with closing(self._files.open(path)) as stream:
            decompressed = codec.createInputStream(stream) if codec else stream
            reader = getattr(jvm, "java.io.InputStreamReader")(decompressed, "UTF-8")
            lines = iter(getattr(jvm, "java.io.BufferedReader")(reader).readLine, None)
            return next((line for line in lines if line.strip()), "")

    def make(self, name: str) -> ManagedFolder:
        """Create a subfolder. Fail if it already exists."""
        subfolder = ManagedFolder(self._spark, f"{self.path}/{name}")
        if subfolder.exists():
            raise FileExistsError(subfolder.path)
        self._files.mkdirs(self._to_path(subfolder.path))
        return subfolder


class ManagedFolder(Folder):
    """A folder created by this run with ``Folder.make``. The library deletes only these folders."""

    def subfolders(self, pattern: str) -> list[ManagedFolder]:
        """Return the matching subfolders, which this run wrote after creating the folder."""
        return [
            ManagedFolder(self._spark, f"{self.path}/{name}")
            for (name,) in self.find(pattern)
        ]

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._to_path(self.path))

    def remove(self) -> None:
        path = self._to_path(self.path)
        self._files.delete(path, True)
        self._files.cancelDeleteOnExit(path)
