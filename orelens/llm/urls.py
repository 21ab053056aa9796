"""Judging URLs by site rules and by a list of blocked pages, with built-in functions only."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelens.llm.bloom import BlockedBloomFilter
from orelens.operators.skew import Lookup
from orelens.scratch import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

# The host, the path and the query, after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that only tell where a visitor came from.
_TRACKING_PARAM_PATTERN = r"^(?:utm_[^=]*|fbclid|gclid|msclkid|ref)(?:=|\z)"


class UrlRule(NamedTuple):
    """A verdict for a host, all its subdomains, and the paths there that start with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    blocked: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 16,
) -> DataFrame:
    """Each page's ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    Its ``canonical_url``, and whether that is ``listed``, follow.

    The longest rule that fits decides; of equally long ones, that with the longer host, and then
    a blocking one. Without a rule a page is blocked if its canonical URL is that of a ``url`` in
    ``blocked``. A Bloom filter of that list clears most pages where they lie. Only the possible
    hits go on to an exact hash join, so the list may have any size and no verdict is approximate.

    A URL that is null or lacks ``://`` has an empty host and path, is on no list and is allowed.
    Repeated pages each get their row, while repeated or unusable list entries change nothing.
    Other columns are ignored. No pages give no rows, and an empty list blocks nothing.
    """
    url = F.col("url").cast("string")
    entries = (
        blocked.select(canonical_url(url).alias("canonical_url")).dropna().distinct()
    )
    listed = Lookup(entries.withColumn("listed", F.lit(True)), ["canonical_url"])
    bloom = BlockedBloomFilter(listed.entries.select("canonical_url"), bits_per_url)

    parsed = pages.select(
        "page_id",
        _extract_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    marked = materialize_to_parquet(
        bloom.mark(parsed, F.col("canonical_url"), "possible")
    )
    confirmed = listed.join_onto(marked.filter("possible"), "left", hashed=True)
    judged = confirmed.unionByName(
        marked.filter("NOT possible"), allowMissingColumns=True
    )
    return judged.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", F.when(F.col("listed"), BLOCK), F.lit(ALLOW)).alias(
            "verdict"
        ),
        "canonical_url",
        F.isnotnull("listed").alias("listed"),
    )


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs that name the same page; null if there is no host.

    It leaves out the scheme, user, default port, ``www.``, fragment, tracking parameters, doubled
    and trailing slashes and a final index page, and sorts the other parameters.
    """
    host = F.regexp_replace(
        _extract_host(url), r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443))?\z", ""
    )
    single_slashes = F.regexp_replace(_extract_url_part(url, 2), "//+", "/")
    path = F.regexp_replace(single_slashes, r"/(?:index\.html?)?\z", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(
        _extract_url_part(url, 1) != "", F.concat_ws("?", F.concat(host, path), query)
    )


def _extract_url_part(url: Column, number: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, number)


def _extract_host(url: Column) -> Column:
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")

    def precedence(rule: UrlRule) -> tuple:
        return -len(rule.host + rule.path), -len(rule.host), rule.verdict != BLOCK

    def outcome(rule: UrlRule) -> Column:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        return F.when(fits, F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)))

    first_fit = F.coalesce(*map(outcome, sorted(rules, key=precedence)), F.lit(None))
    return first_fit.cast("struct<rule: string, verdict: string>")
