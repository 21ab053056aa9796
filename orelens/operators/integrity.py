"""Generic checks for duplicate keys and out-of-range values."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelens.functions.numbers import null_to_false, named, is_out_of_range
from orelens.operators.skew import Lookup

RangeRules = Mapping[str, tuple[float, float]]

_VIOLATED_RULES_TYPE = "array<struct<_col: string, _lo: double, _hi: double>>"


def check_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys that occur more than once, treating nulls as equal."""
    key_counts = df.groupBy(*map(named, keys)).agg(F.count("*").alias("_copies"))
    return key_counts.filter(F.col("_copies") > 1).drop("_copies")


def mark_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_duplicate``, true for every occurrence of a duplicate key, including the first."""
    duplicate_keys = check_duplicates(df, keys).withColumn("is_duplicate", F.lit(True))
    flagged_df = Lookup(duplicate_keys, keys).join_onto_few(df, "left")
    return flagged_df.withColumn("is_duplicate", null_to_false(F.col("is_duplicate")))


def check_ranges(df: DataFrame, rules: RangeRules) -> DataFrame:
    """Return each row once per violated rule, with the rule's ``_col``, ``_lo`` and ``_hi``.

    Bounds are inclusive, and nulls and NaN pass. Rules for missing columns are skipped. All rules
    are evaluated in a single scan.
    """
    violations = [
        F.when(
            is_out_of_range(named(name), low, high),
            F.struct(F.lit(name), F.lit(low), F.lit(high)),
        )
        for name, (low, high) in _filter_applicable_rules(df, rules).items()
    ]
    return (
        df.filter(violates_any_rule(df, rules))
        .select("*", F.inline(F.array(*violations).cast(_VIOLATED_RULES_TYPE)))
        .filter(F.col("_col").isNotNull())
    )


def violates_any_rule(df: DataFrame, rules: RangeRules) -> Column:
    """Return a predicate that is true if any value is out of range, and false or null otherwise."""
    conditions = (
        is_out_of_range(named(name), *bounds)
        for name, bounds in _filter_applicable_rules(df, rules).items()
    )
    return reduce(or_, conditions, F.lit(False))


def _filter_applicable_rules(df: DataFrame, rules: RangeRules) -> RangeRules:
    existing_cols = set(df.columns)
    return {name: bounds for name, bounds in rules.items() if name in existing_cols}
