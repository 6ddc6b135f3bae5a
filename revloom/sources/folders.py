"""Hadoop FileSystem wrappers for folder and metadata operations."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object store folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of the folder or a subfolder; empty if it is missing."""
        folder = self._resolve(subfolder)
        if not self._files.exists(folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(folder)
        )

    def contains(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._resolve(name))

    def n_bytes(self, name: str) -> int:
        """Return the total size in bytes of a file or subfolder."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._resolve(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(
            temp_path, self._resolve(name)
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}") if name else self._root


class ManagedFolder(Folder):
    """A new, uniquely named folder. The library only ever deletes folders of this type."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion on application exit. The folder must already exist."""
        self._files.deleteOnExit(self._root)
