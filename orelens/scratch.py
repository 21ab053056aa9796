"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orelens.session import temporary_settings
from orelens.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are not needed once the output is written, so clean them up to free disk space.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, fully qualified path under the checkpoint directory."""
    return str(get_checkpoint_folder(spark) / f"{prefix}-{uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet: slower to start, but much smaller and columnar."""
    return _write_and_read_back(
        rows, get_checkpoint_folder(rows.sparkSession).folder_until_exit()
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_to_parquet`` whose tables are deleted on context exit."""
    with get_checkpoint_folder(
        spark
    ).staging_folder() as staging_dir, temporary_settings(
        spark, _SHUFFLE_CLEANUP_SETTINGS
    ):
        yield lambda rows: _write_and_read_back(rows, staging_dir)


def get_checkpoint_folder(spark: SparkSession) -> SharedPath:
    """Return the session's checkpoint directory, defaulting to a temp directory in local mode only."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="orelens-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return SharedPath(spark, checkpoint_dir).qualified()


def _write_and_read_back(rows: DataFrame, parent_dir: SharedPath) -> DataFrame:
    path = f"{parent_dir}/rows-{uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
