"""File operations for table storage, on any Hadoop-compatible file system that Spark can write to."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location outside Spark."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names_in(self, name: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        dir_path = self._resolve(name)
        if not self._files.exists(dir_path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(dir_path)
        ]

    def empty_files(self, pattern: str) -> list[str]:
        """Return the URIs of zero-byte files that match a glob pattern."""
        matches = self._files.globStatus(self._resolve(pattern)) or ()
        return [
            status.getPath().toUri().toString()
            for status in matches
            if not status.getLen() and status.isFile()
        ]

    def create(self, name: str, text: str = "") -> None:
        """Create a small text file. Fails if the file already exists."""
        with closing(self._files.create(self._resolve(name), False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._resolve(name))) as stream:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file, creating the target's parent directories if needed."""
        target = self._resolve(new_name)
        if not (
            self._files.mkdirs(target.getParent())
            and self._files.rename(self._resolve(name), target)
        ):
            raise OSError(f"could not move {self.child(name)} to {new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory. Only use this on paths created by the current job."""
        self._files.delete(self._resolve(name), True)

    def _resolve(self, name: str):
        return self._hadoop_path(self.child(name))
