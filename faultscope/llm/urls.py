"""URL filtering: host and path rules first, then a list of known URLs.

The listed canonical URLs are held in a blocked Bloom filter: a table with one row per block of
256 bits. A page's URL touches a single block. URLs that miss a bit are surely not listed; the
possible hits go on to an exact join with the list, which removes the false positives, so the
result never depends on the filter.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.llm.shared import broadcast_if_small, keep, lower_ascii

# (host, path, verdict): a rule fits its host and all subdomains if the URL's path starts with
# the rule's path; of several fitting rules the longest wins.
Rule = tuple[str, str, str]

WORDS_PER_BLOCK, BITS_PER_WORD = 4, 2
_TRACKING = r"(?<=[?&])(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(&|$)"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """The form in which URLs are listed and looked up: no scheme, leading ``www.``, fragment,
    tracking parameters or trailing slash. NULL or no ``://`` gives the empty text."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1), F.lit(""))
    query = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), r"[?&]+$", "")
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), r"/+$", ""), query)


def match_rules(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest fitting rule's text and verdict, both NULL where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, decision in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.when(fits, F.lit(rule_host + rule_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _bit_masks(key: Column) -> list[Column]:
    """The bits that a URL sets in each 64-bit word of its block."""
    bits = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("long")

    def bit(i: int) -> Column:
        return F.call_function("shiftleft", one, F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int"))

    return [bit(BITS_PER_WORD * w).bitwiseOR(bit(BITS_PER_WORD * w + 1)) for w in range(WORDS_PER_BLOCK)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def blocked_bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """One row per used block (``block, w0 .. w3``) for the canonical URLs in column ``key``."""
    masks = [m.alias(f"w{i}") for i, m in enumerate(_bit_masks(F.col("key")))]
    rows = listed.select(_block(F.col("key"), blocks).alias("block"), *masks)
    return rows.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS_PER_BLOCK)])


def with_possible(rows: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """``rows`` (with ``key``) and ``possible``: false only where a key is surely not in the filter."""
    masks = {f"m{i}": m for i, m in enumerate(_bit_masks(F.col("key")))}
    hit = F.lit(True)
    for i in range(WORDS_PER_BLOCK):
        hit = hit & (F.col(f"w{i}").bitwiseAND(F.col(f"m{i}")) == F.col(f"m{i}"))
    probed = rows.withColumns({"block": _block(F.col("key"), blocks)} | masks).join(bloom, "block", "left")
    return probed.withColumn("possible", F.coalesce(hit, F.lit(False))).select(*rows.columns, "possible")


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = (), bits_per_url: int = 16) -> DataFrame:
    """Judge each row of ``pages`` (``page_id, url``) by rules, else by the list ``listed`` (``url``).

    Returns ``page_id, host, path, rule, verdict, listed``; ``verdict`` is ``allow`` or ``block``.
    One row per input row, repeated rows included. A NULL URL or one without ``://`` has an empty
    host and path, fits no rule and is never listed, so it is allowed. An empty list blocks
    nothing. Other columns of ``pages`` are ignored.
    """
    keys = keep(listed.select(canonical_url(F.col("url")).alias("key")).where("key <> ''").distinct(), "listed-urls")
    blocks = max(1, -(-keys.count() * bits_per_url // (64 * WORDS_PER_BLOCK)))
    bloom = broadcast_if_small(keep(blocked_bloom_filter(keys, blocks), "url-filter"), 8 * (WORDS_PER_BLOCK + 1))

    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rule, decided = match_rules(F.col("host"), F.col("path"), rules)
    judged = (
        pages.select("page_id", host.alias("host"), path.alias("path"), canonical_url(F.col("url")).alias("key"))
        .withColumns({"rule": rule, "decided": decided})
    )
    probed = with_possible(judged, bloom, blocks)
    columns = ["page_id", "host", "path", "rule", "decided"]
    missed = probed.where(~F.col("possible")).select(*columns, F.lit(False).alias("listed"))
    exact = probed.where("possible").join(keys.withColumn("found", F.lit(True)), "key", "left")
    found = exact.select(*columns, F.coalesce("found", F.lit(False)).alias("listed"))
    verdict = F.coalesce("decided", F.when(F.col("listed"), "block").otherwise("allow"))
    return missed.unionByName(found).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "listed")
