"""URL filters: rules for hosts and paths, and a list of blocked addresses.

Addresses are compared in a canonical form. A blocked Bloom filter holds the
listed ones: the hash of an address picks one 64-bit block, and four bits in it.
Most addresses fail that test and need no join; possible hits go on to an exact
join with the list, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most blocks of a filter. At 16 bytes each, it can be sent to every executor; a longer list only lets more false positives through to the join.
MAX_BLOCKS = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """Host without ``www.``, path without closing slashes, and the query without tracking parameters; null for no address."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, r"(^|&)(utm_[^=&]*|ref|gclid|fbclid)(=[^&]*)?(?=&|$)", ""), "^&", "")
    page = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(host_of(url) != "", F.concat(page, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query))))


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: str) -> Column:
    """Four bits of 64, each at a place that six bits of a second hash give."""
    places = [F.shiftrightunsigned(F.xxhash64(key, F.lit(1)), 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(4)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("bigint"), place) for place in places]
    return reduce(Column.bitwiseOR, bits)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame) -> DataFrame:
    """Judges the addresses of ``pages`` (page_id, url, any other columns).

    The longest fitting rule decides; without one, an address is blocked if it
    equals one of ``listed`` (url, any other columns) in canonical form, and else allowed.
    Returns page_id, host, path, rule (null if none fits) and verdict, one row per
    input row. Null or empty addresses, and those without ``://``, fit no rule and equal no listed one.
    """
    keys = listed.select(canonical(F.col("url")).alias("key")).where("key is not null").distinct()
    blocks = 64
    while blocks < min(keys.count() // 5, MAX_BLOCKS):
        blocks *= 2
    bloom = keys.groupBy(_block("key", blocks).alias("block")).agg(F.bit_or(_bits("key")).alias("filled"))

    host, path = F.col("host"), F.col("path")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest comes last and is asked first
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("ruled"), canonical(F.col("url")).alias("key"))

    rows = rows.withColumn("block", _block("key", blocks)).join(F.broadcast(bloom), "block", "left")
    may_be_listed = F.col("ruled").isNull() & F.col("key").isNotNull() & (
        F.coalesce("filled", F.lit(0)).bitwiseAND(_bits("key")) == _bits("key")
    )
    columns = ["page_id", "host", "path", "rule"]
    others = rows.where(~may_be_listed).select(*columns, F.coalesce("ruled", F.lit("allow")).alias("verdict"))
    hits = rows.where(may_be_listed).join(keys.withColumn("is_listed", F.lit(True)), "key", "left")
    return others.union(hits.select(*columns, F.when(F.col("is_listed"), "block").otherwise("allow")))
