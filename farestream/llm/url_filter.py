"""Allowing or blocking web addresses by rules and by a list of addresses.

Rules name a host and the beginning of a path; the longest fitting rule decides.
Other addresses are blocked if their canonical form is on a list.  A blocked Bloom
filter of the list goes first: it is small enough to reach every task in most
cases, each address looks at a single 256-bit block of it, and only possible hits
are joined with the list itself, which removes the false ones.

A null address, or one without ``://``, has an empty host and path, fits no rule and
is allowed.  Repeated addresses are judged alike; repeated list entries change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farestream.llm.tables import stored

# Addresses for each block of four 64-bit words: about 16 bits an address, 1 in 1000 passes falsely.
PER_BLOCK = 16
WORDS = ["w0", "w1", "w2", "w3"]
TRACKING = r"(?i)^(utm_[^=]*|ref|fbclid|gclid)(=.*)?$"


@dataclass(frozen=True)
class Rule:
    """``where`` is a host, then the beginning of a path: ``example.org/news/``."""

    verdict: str
    where: str


def host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), *UPPER_LOWER)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


UPPER_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def canonical(url: Column) -> Column:
    """Host without ``www.``, path without a closing slash, sorted parameters without
    those that only track visits; null for what is no address."""
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(query, lambda x: (x != "") & ~x.rlike(TRACKING)))
    where = F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), "/+$", ""))
    return F.when(url.contains("://"), F.concat_ws("?", where, F.when(F.size(kept) > 0, F.array_join(kept, "&"))))


def rule_column(rules: list[Rule], value: str) -> Column:
    """``where`` or ``verdict`` of the longest rule that fits the columns host and path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.where), r.where)):
        name, slash, start = rule.where.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + start)
        found = F.when(fits, getattr(rule, value)).otherwise(found)
    return found


def _block(address: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(blocks))


def _bit(address: Column, word: int) -> Column:
    """One bit of each word, taken from a second hash."""
    place = F.shiftright(F.xxhash64(address, F.lit("bits")), 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def bloom(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter of column ``address``: a row for each block that holds any bit."""
    a = F.col("address")
    return listed.groupBy(_block(a, blocks).alias("bloom_block")).agg(*[F.bit_or(_bit(a, i)).alias(w) for i, w in enumerate(WORDS)])


def judge(pages: DataFrame, rules: list[Rule], listed: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.  ``listed``
    has the addresses to block in column ``url``."""
    addresses = stored(listed.select(canonical(F.col("url")).alias("address")).dropna().distinct(), "listed")
    blocks = addresses.count() // PER_BLOCK + 1
    bits = stored(bloom(addresses, blocks), "bloom")

    url = F.col("url")
    judged = pages.select("page_id", "url", host(url).alias("host"), path(url).alias("path"), canonical(url).alias("address"))
    judged = judged.withColumns({"rule": rule_column(rules, "where"), "verdict": rule_column(rules, "verdict")})
    judged = judged.withColumn("bloom_block", _block(F.col("address"), blocks)).join(bits, "bloom_block", "left")
    maybe = F.col("verdict").isNull() & F.col("address").isNotNull()
    for i, w in enumerate(WORDS):
        maybe &= F.coalesce(F.col(w).bitwiseAND(_bit(F.col("address"), i)) != 0, F.lit(False))
    result = ["page_id", "url", "host", "path", "rule"]
    hits = judged.where(maybe).join(addresses.withColumn("on_list", F.lit(True)), "address", "left")
    return judged.where(~maybe).select(*result, F.coalesce("verdict", F.lit("allow")).alias("verdict")).unionByName(
        hits.select(*result, F.when(F.col("on_list"), "block").otherwise("allow").alias("verdict"))
    )
