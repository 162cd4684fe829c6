"""Small-file I/O through the Hadoop file system that Spark uses for a path."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store. File and subdirectory names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def address(self) -> str:
        """The directory's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    @property
    def store_address(self) -> str:
        """The directory's URI in the underlying store, resolved through any mount table. The directory must exist."""
        return self._files.resolvePath(self._root).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._locate(name))

    def names_in(self, subdir: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(subdir))
        ]

    def files(self) -> dict[str, int]:
        """Recursively list all files with their sizes. Unlike Spark's readers, this includes hidden files."""
        sizes, pending_dirs = {}, [""]
        while pending_dirs:
            directory = pending_dirs.pop()
            for status in self._files.listStatus(self._locate(f"./{directory}")):
                name = directory + status.getPath().getName()
                if status.isDirectory():
                    pending_dirs.append(f"{name}/")
                else:
                    sizes[name] = status.getLen()
        return sizes

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subdirectory."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches a glob, without fetching the other matches."""
        matches = self._files.globStatus(self._locate(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a UTF-8 text file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self, name: str) -> None:
        """Create a new, empty file."""
        self._files.create(self._locate(name), False).close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a new UTF-8 text file."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a new file by writing to a temporary path and renaming it."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self._root}/{name} was written by another job")

    def make(self, subdir: str) -> str:
        """Create a subdirectory if it does not exist and return its fully qualified URI."""
        self._files.mkdirs(self._locate(subdir))
        return f"{self.address}/{subdir}"

    def remove(self, subdir: str) -> None:
        """Recursively delete a subdirectory. Callers should only delete directories they created."""
        self._files.delete(self._locate(subdir), True)

    def _locate(self, name: str) -> JavaObject:
        return self._hadoop_path(self._root, name)


def parquet_outline(spark: SparkSession, address: str) -> str:
    """Return a Parquet file's footer schema as text, with one line per field, indented by nesting depth."""
    jvm = spark.sparkContext._jvm
    parquet = jvm.org.apache.parquet.hadoop
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(address))
    input_file = parquet.util.HadoopInputFile.fromPath(
        path, spark._jsparkSession.sessionState().newHadoopConf()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getFileMetaData().getSchema().toString()
