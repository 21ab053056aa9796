"""Small-file operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved with the session's Hadoop config. For marker files and listings, not data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def qualified(self) -> SharedPath:
        """Return this path with its scheme and host, so non-Spark readers resolve it identically."""
        return SharedPath(
            self._spark, self._file_system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def modified_at(self) -> int:
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def names(self, prefix: str = "") -> list[str]:
        """List the sorted entry names starting with ``prefix``; empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching the glob, without fetching the others."""
        entries = self._file_system.globStatus((self / pattern)._path)
        return entries[-1].getPath().getName() if entries else None

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, content: str | bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_file = SharedPath(
            self._spark, f"{self._text.rpartition('/')[0]}/.{uuid4().hex}"
        )
        with closing(self._file_system.create(temp_file._path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if self.exists() or not self._file_system.rename(temp_file._path, self._path):
            raise FileExistsError(self._text)

    def move_onto(self, target: SharedPath) -> None:
        """Atomically rename this file to ``target``, overwriting any existing file."""
        if not target.exists() and self._file_system.rename(self._path, target._path):
            return
        jvm = self._spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = getattr(jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            self._file_system.getUri(), self._spark._jsc.hadoopConfiguration()
        )
        context.rename(self._path, target._path, options)

    def folder_until_exit(self) -> SharedPath:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self / f"temporary-{uuid4().hex}"
        self._file_system.mkdirs(temp_dir._path)
        self._file_system.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def staging_folder(self) -> Iterator[SharedPath]:
        """Yield a new hidden staging subdirectory and delete it when the context exits."""
        staging_dir = self / f"_staging-{uuid4().hex}"
        self._file_system.mkdirs(staging_dir._path)
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._path, True)
