"""Export summaries as one CSV file per day, for manual review and spreadsheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orelens.sources.files import SharedPath

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "compression": "none",
    "maxRecordsPerFile": 0,
}


def export_daily_csv(
    df: DataFrame, directory: str, name: str, sort_by: Sequence[str]
) -> list[str]:
    """Write ``{day}_{name}.csv`` for each day that has rows, and return the file paths.

    Executors write the days in parallel. Each finished file is then renamed into place, overwriting
    that day's previous export. A single task writes each file, so export summaries, not raw
    readings.
    """
    output_dir = SharedPath(df.sparkSession, directory)
    exported_paths = []
    with output_dir.staging_folder() as staging_dir:
        days_dir = staging_dir / "days"
        sorted_df = df.repartition("day").sortWithinPartitions("day", *sort_by)
        sorted_df.write.partitionBy("day").options(**_CSV_OPTIONS).csv(str(days_dir))
        for partition in days_dir.names("day="):
            (part_file,) = (days_dir / partition).names("part-")
            output_path = output_dir / f"{partition.removeprefix('day=')}_{name}.csv"
            (days_dir / f"{partition}/{part_file}").move_onto(output_path)
            exported_paths.append(str(output_path))
    return exported_paths


def read_daily_csv(
    spark: SparkSession, directory: str, name: str, schema: StructType
) -> DataFrame:
    """Read a directory's daily exports, prepending a ``day`` column parsed from the file name."""
    reader = spark.read.options(header=True, escape='"', multiLine=True, lineSep="\n")
    # Use a null marker that never occurs in the data, so only unquoted empty fields become null.
    df = reader.csv(
        str(directory), schema, nullValue="\0", pathGlobFilter=f"*_{name}.csv"
    )
    day = F.substring_index("_metadata.file_name", "_", 1).cast("date")
    return df.select(day.alias("day"), "*")
