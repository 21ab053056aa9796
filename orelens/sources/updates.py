"""Merge and upsert helpers that rewrite only the affected day partitions of a table."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orelens.operators.skew import merge_and_repartition_by_range
from orelens.scratch import materialize
from orelens.sources.store import Batch, StagedWrite, Table, create_empty_df


def merge_into(
    table: Table,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    batch: Batch,
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite each affected day partition with ``merge_fn(existing, updates)``.

    An unpartitioned table is merged in full. An already committed batch leaves the table unchanged.
    """
    # Materialize even a replayed batch: a stream commits its state only when the batch is consumed.
    updates = materialize(updates)
    if table.has(batch):
        return
    mode = "replace_days" if "day" in updates.columns else "replace"
    table.write(
        merge_fn(read_matching_partitions(table, updates), updates),
        mode,
        batch=batch,
        sort_by=sort_by,
    )


def upsert_into(
    table: Table, updates: DataFrame, keys: Sequence[str], batch: Batch
) -> None:
    """Upsert ``updates`` into the table, matching on ``keys``. Key values must not be null."""

    def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return incoming.unionByName(existing.join(incoming, list(keys), "left_anti"))

    merge_into(table, updates, upsert, batch)


def read_matching_partitions(table: Table, rows: DataFrame) -> DataFrame:
    """Read the day partitions present in ``rows``, or the whole table if it is unpartitioned."""
    return read_days_or_empty(
        table,
        collect_distinct_days(rows) if "day" in rows.columns else None,
        rows.schema,
    )


def read_days_or_empty(
    table: Table, days: Collection[str | None] | None, schema: StructType
) -> DataFrame:
    """As ``Table.read``, but a table that does not exist yet is empty and has this schema."""
    return table.read(days) if table.exists() else create_empty_df(table.spark, schema)


def not_yet_stored(table: Table, rows: DataFrame) -> StagedWrite:
    """Stage an append of the distinct rows that are not yet in the table's day partitions.

    A single shuffle handles deduplication, comparison with the table and output file layout.
    """
    columns = ["day", *(name for name in rows.columns if name != "day")]

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*columns).agg(F.max("_stored").alias("_stored"))

    existing = (
        read_matching_partitions(table, rows)
        .select(*columns)
        .withColumn("_stored", F.lit(True))
    )
    combined = rows.withColumn("_stored", F.lit(False)).unionByName(existing)
    new_rows = merge_and_repartition_by_range(combined, columns, deduplicate).filter(
        ~F.col("_stored")
    )
    return table.draft(new_rows.select(*rows.columns))


def collect_distinct_days(rows: DataFrame) -> list[str | None]:
    """Collect the distinct ``day`` values. Their low cardinality makes this safe for the driver."""
    return [day for (day,) in rows.selectExpr("string(day)").distinct().collect()]
