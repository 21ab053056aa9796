"""Helpers for running Python in Spark tasks, using small batches to limit executor memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from orelens.scratch import get_checkpoint_folder

Batches = Iterator[pa.RecordBatch]
# Writes a DataFrame to shared storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]

# Text is processed in slices of about this size to keep intermediate arrays small.
SLICE_BYTES = 2 << 20
_ROWS_PER_SLICE = 512
# Lowered unless the session sets it, since both the JVM and the Python worker buffer each batch.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CODE_ARCHIVE = "orelens-code.zip"


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to prune other columns and avoid name collisions."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition. It takes Arrow batches and yields lists of output columns."""
    spark = df.sparkSession
    _distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # Workers are reused across tasks and would otherwise retain Arrow's peak memory allocation.
        pa.default_memory_pool().release_unused()

    # PySpark would parse a dot in a column name as nested field access.
    safe_names = (
        name if name.isidentifier() else f"column {i}"
        for i, name in enumerate(df.columns)
    )
    return df.toDF(*safe_names).mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It takes an iterator of row tuples and yields tuples."""

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        results = iter(func(_iter_rows(batches)))
        while chunk := list(islice(results, _ROWS_PER_SLICE)):
            yield list(zip(*chunk))

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``func(key, members)`` for each group. The caller must ensure each group fits in memory.

    Members are tuples of the non-key columns. Many groups share an Arrow batch, so small groups
    have far less overhead than with ``applyInPandas``.
    """
    num_keys = len(keys)

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, members in groupby(rows, lambda row: row[:num_keys]):
            yield from func(key, [row[num_keys:] for row in members])

    value_columns = [name for name in df.columns if name not in keys]
    partitioned_df = (
        df.select(*keys, *value_columns).repartition(*keys).sortWithinPartitions(*keys)
    )
    return map_rows(partitioned_df, process_partition, schema)


def text_slices(batches: Batches, column: str = "text") -> Batches:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of text each."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
            boundaries = (
                np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES))
                + 1
            )
            for start, end in pairwise([0, *boundaries, batch.num_rows]):
                yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
            columns = batch.slice(start, _ROWS_PER_SLICE).columns
            yield from zip(*(column.to_pylist() for column in columns))


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    if any(name.endswith(_CODE_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    archive_path = get_checkpoint_folder(spark).folder_until_exit() / _CODE_ARCHIVE
    archive_path.create(buffer.getvalue())
    sc.addPyFile(str(archive_path))
