"""Helpers for building small test corpora. All text is generated from random syllables."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "en": "th er ing sh wh ea ly ed ou the".split(),
    "de": "sch ung ein keit pf ü ver ach tz ge".split(),
    "fr": "eau oi é aux ier ç que elle eux è".split(),
    "es": "ción ñ ado rr os ez mente ll ja í".split(),
}


def generate_words(rng: random.Random, num_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(generate_words(rng, num_words, lang))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[index : index + num_removed] = [f"new{rng.getrandbits(30)}"] * num_added
    return " ".join(words)


def table(
    spark: SparkSession, rows: list[tuple], schema: str, partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        partitions
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows, plus extra columns to test name collisions."""
    schema = ", ".join(
        ["doc_id long, text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return table(spark, [(*row, *extra_columns) for row in rows], schema)
