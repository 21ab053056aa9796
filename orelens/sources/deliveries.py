"""Audit inbox files for problems that ingestion would silently accept."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orelens.operators.ordered import Scan, apply_per_group, row_position
from orelens.operators.skew import join_lookup
from orelens.scratch import materialize
from orelens.sources.csv_input import CsvInbox, read_csv_lines, declared_headers
from orelens.sources.schemas import INPUT_TABLES

_FILE_KEY = ["source_file"]
_CONTENT_KEY = ["file_name", "size", "digest"]
_DIGEST_PARTS = ("high", "low")


def audit_deliveries(
    spark: SparkSession, inbox: str, label: Column | None = None
) -> DataFrame:
    """Return one row per file under the inbox, with a ``verdict`` and its supporting metrics.

    The verdict is the first match among: stray (file name matches no table, so all metrics are
    null), empty (no records), copy (same name and content as another file), cut_off (records with
    fewer fields than the header), changed_header (missing or extra columns) and ok.

    Files are identified by ``label``, an expression over ``source_file``. Among duplicates, the
    file with the smallest label is the original. Hidden files are never loaded and are excluded.
    """
    lines = read_csv_lines(spark.read, inbox, INPUT_TABLES)
    csv_inbox = CsvInbox(lines, INPUT_TABLES)
    files = _list_files(spark, inbox)
    for details in (
        csv_inbox.headers(),
        _count_records(csv_inbox),
        _compute_digests(lines, files),
    ):
        files = files.join(details, _FILE_KEY, "left")
    files = files.withColumn("source_file", F.coalesce("source_file", "listed_as"))
    files = materialize(
        files.withColumn("file", F.col("source_file") if label is None else label)
    )
    originals = files.groupBy(*_CONTENT_KEY).agg(F.min("file").alias("original"))

    table_map = F.create_map(
        *(F.lit(name) for t in INPUT_TABLES for name in (t.csv_name, t.name))
    )
    table_name = table_map[F.col("file_name")]
    expected = declared_headers(INPUT_TABLES)
    actual = F.coalesce("names", F.array())
    metrics = {
        "records": F.coalesce("records", F.lit(0)),
        "short_records": F.coalesce("short_records", F.lit(0)),
        "missing_columns": F.array_join(
            F.sort_array(F.array_except(expected, actual)), ","
        ),
        "extra_columns": F.array_join(
            F.sort_array(F.array_except(actual, expected)), ","
        ),
        "copy_of": F.nullif("original", "file"),
    }
    verdict = (
        F.when(table_name.isNull(), "stray")
        .when(metrics["records"] == 0, "empty")
        .when(metrics["copy_of"].isNotNull(), "copy")
        .when(metrics["short_records"] > 0, "cut_off")
        .when(
            F.sort_array(F.array_distinct(actual)) != F.sort_array(expected),
            "changed_header",
        )
        .otherwise("ok")
    )
    return join_lookup(files, originals, _CONTENT_KEY).select(
        "file",
        table_name.alias("table_name"),
        verdict.alias("verdict"),
        *(
            F.when(table_name.isNotNull(), value).alias(name)
            for name, value in metrics.items()
        ),
    )


def _list_files(spark: SparkSession, inbox: str) -> DataFrame:
    """List all files with their sizes. Spark lists zero-byte files but returns no rows for them."""

    def strip_scheme(path_column: str) -> Column:
        return F.regexp_replace(path_column, "^[^/]*/+", "").alias("place")

    scan = spark.read.format("binaryFile").load(str(inbox), recursiveFileLookup=True)
    paths = pa.table({"listed_as": pa.array(scan.inputFiles(), pa.string())})
    file_name = F.substring_index("listed_as", "/", -1).alias("file_name")
    files = spark.createDataFrame(paths).select(
        "listed_as", file_name, strip_scheme("listed_as")
    )
    sizes = scan.selectExpr("_metadata.file_path AS source_file", "length AS size")
    return materialize(
        files.join(sizes.select("*", strip_scheme("source_file")), "place", "left")
    )


def _count_records(csv_inbox: CsvInbox) -> DataFrame:
    is_short = "size(fields) < size(names) AS is_short"
    records = (
        csv_inbox.records(spec).selectExpr(*_FILE_KEY, is_short)
        for spec in INPUT_TABLES
    )
    counts = F.count("*").alias("records"), F.count_if("is_short").alias(
        "short_records"
    )
    return reduce(DataFrame.union, records).groupBy(*_FILE_KEY).agg(*counts)


def _compute_digests(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of the numbered lines of each file sharing another's name and size."""

    def combine_hashes(df: DataFrame, scan: Scan) -> DataFrame:
        numbered_lines = scan(
            df, _FILE_KEY, ["block", "position"], line_no=row_position()
        )
        digest = F.array(
            *(F.bit_xor(F.xxhash64("line_no", part)) for part in _DIGEST_PARTS)
        )
        return numbered_lines.groupBy(*_FILE_KEY).agg(digest.alias("digest"))

    duplicate_keys = files.groupBy("file_name", "size").count().filter("count > 1")
    candidates = join_lookup(
        files, duplicate_keys, ["file_name", "size"], "semi"
    ).select(*_FILE_KEY)
    indexed_lines = lines.withColumn("position", F.monotonically_increasing_id())
    hashes = (F.xxhash64(F.lit(part), "line").alias(part) for part in _DIGEST_PARTS)
    hashed_lines = indexed_lines.select(*_FILE_KEY, "block", "position", *hashes)
    return apply_per_group(
        join_lookup(hashed_lines, candidates, _FILE_KEY, "semi"),
        _FILE_KEY,
        combine_hashes,
    )
