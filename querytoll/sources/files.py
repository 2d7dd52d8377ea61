"""Manage small control files on any file system that Spark writes to."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.file_system = self.hadoop_path().getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def hadoop_path(self, name: str = "") -> JavaObject:
        """Return the Hadoop `Path` of this folder, or of `name` inside it."""
        return self._path_class(f"{self.path}/{name}")

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted names in `subfolder`, excluding hidden and marker files; empty if it doesn't exist."""
        path = self.hadoop_path(subfolder)
        if not self.file_system.exists(path):
            return []
        names = (
            status.getPath().getName() for status in self.file_system.listStatus(path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def exists(self, name: str) -> bool:
        """Return whether the file or folder `name` exists."""
        return self.file_system.exists(self.hadoop_path(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name} exists already")
        self.file_system.mkdirs(self.hadoop_path(new_name).getParent())
        if not self.file_system.rename(
            self.hadoop_path(name), self.hadoop_path(new_name)
        ):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or folder. Use only on uniquely named paths the caller created in this run."""
        self.file_system.delete(self.hadoop_path(name), True)

    def read_text(self, name: str) -> str:
        """Return the contents of a small file."""
        with closing(self.file_system.open(self.hadoop_path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        target_path = self.hadoop_path(name)
        if self.file_system.exists(target_path):
            raise FileExistsError(f"{self.path}/{name} exists already")
        temp_path = self._path_class(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        with closing(self.file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self.file_system.rename(temp_path, target_path):
            raise OSError(f"could not create {self.path}/{name}")
