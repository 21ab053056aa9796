"""Command-line interface: ``python -m orelens.llm COMMAND FOLDER ...``."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from orelens.cli import build_job_parser, run_command
from orelens.llm import queries

_JOBS = (
    queries.document_languages,
    queries.personal_data_report,
    queries.training_chats,
    queries.packing_layout,
    queries.near_copy_groups,
    queries.nearest_embeddings,
    queries.benchmark_quotations,
    queries.archived_pages,
    queries.written_sequences,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    run_command(
        build_job_parser(_JOBS, "orelens.llm", "Text corpora on Spark."), argv, spark
    )
