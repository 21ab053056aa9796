"""Write binary files from tasks to shared storage and commit them with a manifest.

Files are written atomically and named by content hash, so task retries are idempotent. Spark
commits the manifest, and readers load only the files it lists, so orphaned files from abandoned
attempts are never read.
"""

from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from orelens.llm.tasks import map_rows
from orelens.sources.files import SharedPath

_MANIFEST_FILE = "manifest.parquet"


def qualified(spark: SparkSession, folder: str) -> str:
    """Return the folder URI as resolved by Spark, so executors do not treat it as a local path."""
    return str(SharedPath(spark, folder).qualified())


def publish(
    folder: str, file_index: int, suffix: str, content: bytes | memoryview
) -> str:
    """Write a file atomically and return its name. Must be called from within a Spark task."""
    partition_id = TaskContext.get().partitionId()
    name = f"{partition_id:06d}-{file_index:04d}-{xxhash.xxh3_64_hexdigest(content)}{suffix}"
    file_system, path = _resolve_filesystem(folder)
    target_path = f"{path}/{name}"
    temp_path = f"{path}/.{uuid4().hex}"
    if not file_system.get_file_info(target_path).is_file:
        file_system.create_dir(path)
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        file_system.move(temp_path, target_path)
    return name


def commit(manifest: DataFrame, folder: str) -> DataFrame:
    """Write ``manifest``, triggering its file writes. Fails if a manifest already exists."""
    path = f"{folder}/{_MANIFEST_FILE}"
    manifest.write.parquet(path)
    return manifest.sparkSession.read.schema(manifest.schema).parquet(path)


def read_files(
    spark: SparkSession,
    folder: str,
    parse: Callable[[str, pa.NativeFile], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Read the files in the folder's manifest into a DataFrame using ``parse(name, stream)``."""
    folder = qualified(spark, folder)

    def read_partition(names: Iterator[tuple]) -> Iterator[tuple]:
        file_system, path = _resolve_filesystem(folder)
        for (name,) in names:
            with file_system.open_input_file(f"{path}/{name}") as stream:
                yield from parse(name, stream)

    manifest = spark.read.schema("file string").parquet(f"{folder}/{_MANIFEST_FILE}")
    num_partitions = min(
        manifest.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_rows(
        manifest.repartition(max(num_partitions, 1)), read_partition, schema
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )
