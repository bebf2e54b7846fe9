"""File and directory operations using the session's Hadoop FileSystem client."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on HDFS, an object store or the local disk. ``folder / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> Any:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        children = self.file_system.listStatus(self.hadoop_path)
        return sorted(child.getPath().getName() for child in children)

    def move_to(self, target: Folder) -> None:
        """Rename a file or directory to a path that doesn't exist yet."""
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"Could not write {target.path}")

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON file via a temporary file so readers never see a partial write."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        target = self / name
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(json.dumps(document, default=str).encode())
        finally:
            stream.close()
        temp_file.move_to(target)

    def read_json(self, name: str) -> Any:
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
