"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelens.llm.tasks import Materializer

# Salt the minimum-parent join to spread each node's edges over this many tasks and limit skew.
_SALT_BUCKETS = 256


def find_component_roots(edges: DataFrame, store: Materializer) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node in a two-column edge list.

    The root is the smallest node in the component. ``store`` materializes each iteration; a chain
    of n nodes needs about log n iterations. No step collects all members of a component.
    """
    node_cols = edges.columns
    edges = edges.select(
        F.greatest(*node_cols).alias("child"), F.least(*node_cols).alias("parent")
    )
    edges = edges.filter("child != parent")
    while True:
        edges = store(_small_star(edges).distinct())
        edges = store(_large_star(edges).distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its parents to the smallest of those parents."""
    joined = _with_min_parent(edges, of="child")
    return joined.selectExpr(
        "if(parent = smallest, child, parent) AS child", "smallest AS parent"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's children to its smallest parent, if it has one."""
    joined = _with_min_parent(edges, of="parent")
    return joined.selectExpr("child", "coalesce(smallest, parent) AS parent")


def _with_min_parent(edges: DataFrame, of: str) -> DataFrame:
    """Add the ``smallest`` parent of endpoint ``of``, replicating it only for the salts in use."""
    salted = edges.withColumn(
        "salt", F.pmod(F.xxhash64("child", "parent"), F.lit(_SALT_BUCKETS))
    )
    min_parents = edges.groupBy(F.col("child").alias(of)).agg(
        F.min("parent").alias("smallest")
    )
    salted_min_parents = salted.select(of, "salt").distinct().join(min_parents, of)
    return salted.join(salted_min_parents, [of, "salt"], "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").count() == 0
