"""Skew handling: keep a high-volume machine or hot key from overloading a single task.

Plain aggregations are unaffected because Spark partially aggregates before the shuffle. These
helpers are for windows, per-group fits and joins against raw readings.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from orelens.functions.numbers import named, quoted
from orelens.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.orelens.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000
TASK_ROWS_SETTING = "spark.orelens.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

# Approximate sample size for a group at the row limit. Estimates are accurate to a few percent.
_SAMPLES_PER_GROUP = 1_000
_BYTES_PER_FIELD = 16

# Eight keys per word give a false positive rate of about 4%, which rises beyond the word limit.
_KEYS_PER_WORD = 8
_MAX_SIEVE_WORDS = 1 << 20
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (40, 48, 56)
)


class _SizedEntries:
    """Materialized lookup entries whose estimated size is compared to the broadcast threshold."""

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self.entries = materialize(lookup_df)
        self._keys = keys
        row_size_sql = " + ".join(
            _size_estimate_sql(quoted(field.name), field.dataType)
            for field in lookup_df.schema
        )
        self.count, total_bytes = self.entries.selectExpr(
            "count(*)", f"sum({row_size_sql})"
        ).first()
        self._fits_broadcast = not self.count or total_bytes <= _broadcast_threshold(
            lookup_df.sparkSession
        )


class SkewedKeyLookup(_SizedEntries):
    """A lookup table for skewed join keys.

    The table is broadcast if it fits ``spark.sql.autoBroadcastJoinThreshold``. Otherwise the join
    is salted: each entry is replicated per salt, and input rows are salted by source partition ID.
    """

    def join_onto(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup onto ``df`` with null-safe equality. Join key types must match."""
        if self._fits_broadcast:
            return _join(df, F.broadcast(self.entries), self._keys, how)
        spark = df.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Using more salts than a group has rows would add replication cost for no benefit.
        num_salts = min(num_partitions, _max_group_rows(spark))
        salted_key = F.struct(*map(named, self._keys), "_salt")
        replicated_df = self.entries.withColumn(
            "_salt", F.explode(F.sequence(F.lit(1), F.lit(num_salts)))
        )
        replicated_df = replicated_df.withColumn("_spot", salted_key).drop(
            *self._keys, "_salt"
        )
        salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts + 1)
        # An explicit partition count prevents AQE from coalescing the salted partitions.
        repartitioned_df = salted_df.withColumn("_spot", salted_key).repartition(
            num_partitions, "_spot"
        )
        return repartitioned_df.join(replicated_df, "_spot", how).drop("_spot", "_salt")


@dataclass(frozen=True)
class SkewedGroups:
    """Groups too large for a single task, identified by a lookup table of key hashes.

    ``ordinary_count`` and ``large_count`` estimate the total rows in non-skewed and skewed groups.
    """

    keys: Sequence[str]
    hashes: SkewedKeyLookup | None
    ordinary_count: int
    large_count: int

    def __bool__(self) -> bool:
        return self.hashes is not None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows from non-skewed groups and rows from skewed groups."""
        if not self:
            return df, df.limit(0)
        flagged_df = self.hashes.join_onto(
            df.withColumn("_group", _key_hash(self.keys)), "left"
        )
        non_skewed_df = flagged_df.filter("_large IS NULL")
        skewed_df = flagged_df.filter("_large")
        return non_skewed_df.drop("_group", "_large"), skewed_df.drop(
            "_group", "_large"
        )


def find_large_groups(df: DataFrame, keys: Sequence[str]) -> SkewedGroups:
    """Run a sampling job on the key columns to find groups above ``spark.orelens.maxGroupRows``.

    Group sizes are estimates, but they only determine which of two exact methods is used.
    """
    max_rows = _max_group_rows(df.sparkSession)
    sample_threshold = min(max_rows, _SAMPLES_PER_GROUP)
    grouped_sample = df.sample(sample_threshold / max_rows, seed=0).groupBy(
        _key_hash(keys).alias("_group")
    )
    is_skewed = f"count > {sample_threshold}"
    sample_counts = (
        grouped_sample.count()
        .selectExpr("sum(count)", f"sum(if({is_skewed}, count, 0))")
        .first()
    )
    total_count, skewed_count = (
        (n or 0) * max_rows // sample_threshold for n in sample_counts
    )
    skewed_hashes_df = (
        grouped_sample.count().filter(is_skewed).selectExpr("_group", "true AS _large")
    )
    hashes = SkewedKeyLookup(skewed_hashes_df, ["_group"]) if skewed_count else None
    return SkewedGroups(keys, hashes, total_count - skewed_count, skewed_count)


def estimate_num_partitions(spark: SparkSession, count: int) -> int:
    """Return a partition count that targets ``spark.orelens.rowsPerTask`` and uses every core."""
    return max(
        -(-count // _rows_per_task(spark)), spark.sparkContext.defaultParallelism
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Hash-partition about ``count`` rows by key so partition size does not grow with the input.

    AQE sizes partitions by compressed bytes and never exceeds the session's shuffle partitions.
    Readings are dozens of times larger once hashed and sorted, so the partition count is explicit.
    """
    return df.repartition(*_num_partitions_args(df.sparkSession, count), *keys)


def repartition_by_range(df: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Like ``repartition_by_keys``, but range-partition so the result can be written directly."""
    return df.repartitionByRange(*_num_partitions_args(df.sparkSession, count), *keys)


def merge_and_repartition_by_range(
    df: DataFrame, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge to one row per key and apply ``repartition_by_range``, sharing a single shuffle.

    ``merge`` must group by the keys and preserve the columns. It must also be idempotent, because
    skewed keys are pre-aggregated with it before the shuffle.
    """
    skewed_groups = find_large_groups(df, keys)
    non_skewed_df, skewed_df = skewed_groups.split(df)
    preaggregated_df = (
        non_skewed_df.unionByName(merge(skewed_df)) if skewed_groups else non_skewed_df
    )
    return merge(
        repartition_by_range(preaggregated_df, keys, skewed_groups.ordinary_count)
    )


def apply_with_single_shuffle(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    skewed_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply a transform that runs a fine-grained aggregation followed by a whole-group operation.

    The aggregation barely reduces non-skewed groups, so both steps would shuffle all their rows.
    They are repartitioned once instead. Skewed groups, which it does reduce, keep both shuffles.
    If it does not reduce skewed groups either, pass ``skewed_transform`` to use for them instead.
    """
    skewed_groups = find_large_groups(df, keys)
    non_skewed_df, skewed_df = skewed_groups.split(df)
    result = transform(
        repartition_by_keys(non_skewed_df, keys, skewed_groups.ordinary_count)
    )
    return (
        result.unionByName((skewed_transform or transform)(skewed_df))
        if skewed_groups
        else result
    )


class KeyBloomFilter:
    """A bounded-size Bloom filter on a table's keys, for pre-filtering rows without a shuffle.

    There are no false negatives, but false positives are possible, so an exact check must follow.
    If broadcasting is disabled, every row passes the filter.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]):
        self._keys = keys
        self._words = None
        if _broadcast_threshold(keys_df.sparkSession) >= 0:
            num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_SIEVE_WORDS)
            self._word = F.pmod("_hash", F.lit(num_words))
            hashes_df = keys_df.select(_key_hash(keys).alias("_hash"))
            hashes_by_word = hashes_df.groupBy(self._word.alias("_word"))
            self._words = materialize(
                hashes_by_word.agg(F.expr(f"bit_or({_BLOOM_MASK_SQL}) AS _bits"))
            )

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Flag possible matches in column ``name``. Key types must match; nulls compare equal."""
        if self._words is None:
            return df.withColumn(name, F.lit(True))
        return (
            df.withColumn("_hash", _key_hash(self._keys))
            .join(F.broadcast(self._words), self._word == F.col("_word"), "left")
            .withColumn(
                name, F.expr(f"(({_BLOOM_MASK_SQL}) & ~coalesce(_bits, 0)) = 0")
            )
            .drop("_hash", "_word", "_bits")
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and possible matches."""
        flagged_df = self.mark(df, "_passes")
        return flagged_df.filter("NOT _passes").drop("_passes"), flagged_df.filter(
            "_passes"
        ).drop("_passes")


class Lookup(_SizedEntries):
    """A lookup table with one or a few rows per key, for joining onto data with many rows per key.

    The table is broadcast if it fits ``spark.sql.autoBroadcastJoinThreshold``. Otherwise a shuffle
    join is used, with skewed groups joined separately through a ``SkewedKeyLookup``.
    """

    def join_onto(
        self, df: DataFrame, how: str = "inner", hashed: bool = False
    ) -> DataFrame:
        """Join the lookup onto ``df`` with null-safe equality. Join key types must match.

        With ``hashed``, the shuffled part uses a shuffle hash join instead of a sort-merge join.
        """
        if self._fits_broadcast:
            return _join(df, F.broadcast(self.entries), self._keys, how)
        skewed_groups = find_large_groups(df, self._keys)
        non_skewed_df, skewed_df = skewed_groups.split(df)
        lookup_df = self.entries.hint("shuffle_hash") if hashed else self.entries
        joined_df = _join(non_skewed_df, lookup_df, self._keys, how)
        if not skewed_groups:
            return joined_df
        _, skewed_lookup_df = skewed_groups.split(self.entries)
        return joined_df.union(
            SkewedKeyLookup(skewed_lookup_df, self._keys).join_onto(skewed_df, how)
        )

    def join_onto_few(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner or left join where few rows match, shuffling only the possible matches."""
        if self._fits_broadcast:
            return self.join_onto(df, how)
        unmatched_df, candidates_df = KeyBloomFilter(self.entries, self._keys).split(df)
        joined_df = self.join_onto(candidates_df, how)
        return (
            joined_df.unionByName(unmatched_df, allowMissingColumns=True)
            if how == "left"
            else joined_df
        )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Build a single-use ``Lookup`` and join it onto ``df``."""
    return Lookup(lookup_df, keys).join_onto(df, how)


def join_stored_table(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, hashed: bool = False
) -> DataFrame:
    """Join a stored table on ``key``. Null keys never match.

    If the table's files fit the broadcast threshold, Spark plans the join and no sizing job runs.
    Otherwise the table is joined as a ``Lookup``, with ``hashed`` passed through.
    """
    lookup_df = lookup_df.filter(named(key).isNotNull())
    size_bytes = lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(size_bytes) > _broadcast_threshold(lookup_df.sparkSession):
        return Lookup(lookup_df, [key]).join_onto(df, how, hashed)
    renamed_df = lookup_df.withColumnRenamed(key, "_key")
    return df.join(renamed_df, named(key) == F.col("_key"), how).drop("_key")


def _join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    join_condition = reduce(
        and_, (named(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()


def _max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _num_partitions_args(spark: SparkSession, count: int) -> list[int]:
    """Return the partition count argument, or ``[]`` to let AQE decide if the rows fit one task."""
    return (
        [estimate_num_partitions(spark, count)] if count > _rows_per_task(spark) else []
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(named, keys)) if keys else F.lit(0)


def _size_estimate_sql(column: str, kind: DataType) -> str:
    """Build SQL for a conservative byte size of a value. Nested values are measured as strings."""
    if isinstance(kind, StringType | BinaryType | ArrayType | MapType | StructType):
        return (
            f"{_BYTES_PER_FIELD}L + coalesce(octet_length(CAST({column} AS string)), 0)"
        )
    return f"{_BYTES_PER_FIELD}L"
