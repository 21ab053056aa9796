"""Helpers for starting streams that apply each micro-batch to the store exactly once.

No job sets a watermark, because readings can arrive days late and must still be included. The daily
KPIs keep their aggregation state in RocksDB. All other state lives in stored tables. A batch reads
only the day partitions it affects, so its cost does not grow with the history.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orelens.session import temporary_settings
from orelens.sources.schemas import TableSpec
from orelens.sources.store import Batch, Store

_ADAPTIVE = "spark.sql.adaptive.enabled"

# State store defaults, applied only if the session does not set them.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

FILE_SOURCE_OPTIONS = {
    "maxFilesPerTrigger": "10000",
    # By default, Spark skips files modified more than a week before the newest file.
    "maxFileAge": "36500d",
}


def read_parquet_stream(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read the Parquet files under ``folder`` recursively as a streaming DataFrame.

    This is one possible source; the jobs accept any streaming DataFrame with the table's columns.
    """
    reader = spark.readStream.schema(spec.schema).options(**FILE_SOURCE_OPTIONS)
    return reader.parquet(str(folder), recursiveFileLookup=True)


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame, Batch], object],
    every: str | None,
) -> StreamingQuery:
    """Start a stream that passes new or updated rows to ``handler`` to write under each ``Batch``.

    ``every`` is the trigger interval, such as "5 minutes". Without it, the stream processes the
    available data and stops. The checkpoint lives in the store, so a restart on that store resumes
    from it. The first run fixes the number of state stores at ``spark.sql.shuffle.partitions``.
    """
    spark = stream_df.sparkSession
    aqe_settings = {_ADAPTIVE: spark.conf.get(_ADAPTIVE)}

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution (AQE), but the handler's joins and
        # writes are regular batch operations that rely on it.
        with temporary_settings(batch_df.sparkSession, aqe_settings):
            handler(batch_df, Batch(f"stream {name}", batch_id))

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.location}/_streams/{name}")
        .foreachBatch(handle_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    defaults = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    # A stream copies the session config on start, so the original can be restored afterwards.
    with temporary_settings(spark, defaults):
        return writer.start()
