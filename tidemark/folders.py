"""Hadoop file system operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._as_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._reserved: set[str] = set()

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, name: str = "") -> list[str]:
        """List immediate files and subdirectories, excluding those Spark treats as hidden."""
        entries = self._files.listStatus(self._child(name)) if self.exists(name) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def holding(self, pattern: str, file_name: str) -> list[str]:
        """List immediate subdirectories that match a glob pattern and contain `file_name`."""
        matches = self._files.globStatus(self._child(f"{pattern}/{file_name}"))
        return [match.getPath().getParent().getName() for match in matches or []]

    def read(self, name: str) -> bytes:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, name: str, content: bytes, *, replace: bool = False) -> None:
        """Write a small file atomically. Keep an existing file unless `replace` is set."""
        temp_name = self.reserve("_draft")
        with closing(self._files.create(self._child(temp_name), False)) as stream:
            stream.write(content)
        if replace:
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            context.rename(self._child(temp_name), self._child(name), options)
        elif not self._files.rename(self._child(temp_name), self._child(name)):
            self.discard(temp_name)

    def rename(self, src: str, dst: str) -> None:
        """Move a file or directory. The destination must not exist."""
        self._files.mkdirs(self._child(dst).getParent())
        if self.exists(dst) or not self._files.rename(
            self._child(src), self._child(dst)
        ):
            raise OSError(f"cannot rename {src} to {dst} in {self.path}")

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique name. Only reserved names can be passed to `discard`."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._reserved.add(name)
        return name

    def discard(self, name: str) -> None:
        """Recursively delete a path reserved by this instance."""
        self._reserved.remove(name)
        self._files.delete(self._child(name), True)
