"""Parameterized SQL queries over the stored tables, with optional result caching."""

from collections import OrderedDict
from collections.abc import Callable, Hashable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from orelens.scratch import materialize
from orelens.sources.schemas import PLANT_TABLES, TableSpec
from orelens.sources.store import Store

Parameters = Mapping[str, Any] | Sequence[Any]


def register_views(store: Store) -> None:
    """Register each existing plant table as a temp view, including ``day``, and drop stale views."""
    for spec in PLANT_TABLES:
        if store.has(spec):
            store.read_all_columns(spec).createOrReplaceTempView(spec.name)
        else:
            store.spark.catalog.dropTempView(spec.name)


def sql_query(
    spark: SparkSession, location: str, sql: str, parameters: Parameters = ()
) -> DataFrame:
    """Run SQL with ``:name`` or ``?`` parameters, which are bound as values, never interpolated."""
    register_views(Store(spark, location))
    values = dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    return spark.sql(sql, args=values or None)


class QueryCache:
    """An LRU cache of query results, invalidated when a source table is written.

    Results are stored in the shared checkpoint directory, so they survive executor loss.
    """

    def __init__(self, spark: SparkSession, location: str, max_answers: int = 128):
        self._store = Store(spark, location)
        self._max_answers = max_answers
        self._answers: OrderedDict[Hashable, tuple[list[str | None], DataFrame]] = (
            OrderedDict()
        )

    def ask(self, sql: str, parameters: Parameters = ()) -> DataFrame:
        """Run a SQL query against any of the plant tables, reusing a valid cached result."""
        # Use repr in the cache key to distinguish 1, 1.0 and True, which are equal as dict keys.
        values = (
            sorted(parameters.items())
            if isinstance(parameters, Mapping)
            else list(parameters)
        )
        run_query = partial(
            sql_query, self._store.spark, self._store.location, sql, parameters
        )
        return self.answer((sql, repr(values)), PLANT_TABLES, run_query)

    def answer(
        self,
        cache_key: Hashable,
        tables: Sequence[TableSpec],
        compute: Callable[[], DataFrame],
    ) -> DataFrame:
        """Return the result for a key, computing it only on a cache miss or if ``tables`` changed."""
        revisions = [self._store.revision(spec) for spec in tables]
        if cache_key not in self._answers or self._answers[cache_key][0] != revisions:
            self._answers[cache_key] = revisions, materialize(compute())
        self._answers.move_to_end(cache_key)
        if len(self._answers) > self._max_answers:
            self._answers.popitem(last=False)
        return self._answers[cache_key][1]
