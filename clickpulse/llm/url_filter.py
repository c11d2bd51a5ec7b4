"""Allow and block lists for page addresses.

A blocked Bloom filter of the listed addresses runs first; only possible hits
reach the exact hash join, which removes its false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words in a block of the filter; a key sets one bit in each.
WORDS = 4
#: Blocks at most, 32 MB of filter.  Beyond some 20 million keys it lets ever more through to the exact join.
MAX_BLOCKS = 1 << 20
KEYS_PER_BLOCK = 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and its bit in each word of that block."""
    values = hashes.view(np.uint64)
    places = values[:, None] >> np.arange(0, 6 * WORDS, 6, dtype=np.uint64) & np.uint64(63)
    return (values >> np.uint64(32)) % np.uint64(blocks), np.uint64(1) << places


def bloom_filter(keys: DataFrame, hashed: Column) -> np.ndarray:
    """A blocked Bloom filter of ``hashed``, a 64-bit hash of each key: at most ``MAX_BLOCKS`` rows of ``WORDS`` words."""
    count = keys.count()
    blocks = min(MAX_BLOCKS, max(1, count // KEYS_PER_BLOCK))
    words = [F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(value, {6 * word}) & 63 AS INT))")).alias(f"w{word}")
             for word in range(WORDS)]
    rows = (keys.select(hashed.alias("value"))
            .groupBy(F.expr(f"shiftrightunsigned(value, 32) % {blocks}").alias("block")).agg(*words).toPandas())
    table = np.zeros((blocks, WORDS), dtype=np.uint64)
    table[rows["block"]] = rows.drop(columns="block").to_numpy(np.int64).view(np.uint64)
    return table


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    block, bits = _bits(hashes, len(table))
    return ((table[block] & bits) == bits).all(axis=1)


def match_urls(pages: DataFrame, rules: DataFrame, url: str = "url", unlisted: str = "allow") -> DataFrame:
    """``pages`` with the longest rule that fits each address.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    every subdomain if the address's path starts with the rule's path.  Adds
    ``host``, ``path``, ``rule`` (host and path of the rule, null without one)
    and ``verdict`` (``unlisted`` without one).  If the list holds an address
    twice with different verdicts, ``block`` wins.  Columns of ``pages`` with
    these names are replaced.  An address that is null or has no ``://`` has an
    empty host and path; no rule fits it.
    """
    listed = (rules.filter("host IS NOT NULL AND path IS NOT NULL AND host <> ''")
              .groupBy(F.concat("host", "path").alias("rule"))
              .agg(F.max("verdict").alias("verdict"), F.max(F.length("path")).alias("cut"),
                   F.max(F.size(F.split("host", r"\."))).alias("labels")))
    shape = listed.agg(F.collect_set("cut"), F.max("labels")).first()  # distinct path lengths: a few dozen
    lengths, labels = sorted(shape[0]), shape[1] or 1
    table = bloom_filter(listed, F.xxhash64("rule"))

    @F.arrow_udf("array<boolean>")
    def possible(keys: pa.Array) -> pa.Array:
        found = may_contain(table, np.asarray(keys.flatten().to_numpy(zero_copy_only=False), dtype=np.int64))
        return pa.ListArray.from_arrays(pa.array(np.asarray(keys.offsets) - keys.offsets[0].as_py(), pa.int32()),
                                        pa.array(found))

    kept = [name for name in pages.columns if name == url or name not in ("host", "path", "rule", "verdict")]
    split = pages.select(F.struct(*kept).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    split = split.withColumn("deal", F.when(F.col("host") == "", F.monotonically_increasing_id()).otherwise(-1))  # these have no partner
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(labels))),
                           lambda count: F.call_function("substring_index", F.col("host"), F.lit("."), -count))
    cuts = F.filter(F.array(*[F.lit(length) for length in lengths]).cast("array<int>"),
                    lambda length: length <= F.length("path"))
    keys = F.flatten(F.transform(suffixes, lambda host: F.transform(
        cuts, lambda length: F.concat(host, F.substring("path", F.lit(1), length)))))
    asked = (split.select("host", "path").filter("host <> ''").distinct().withColumn("keys", keys)
             .withColumn("hit", possible(F.transform("keys", lambda key: F.xxhash64(key)))))
    hits = (asked.select("host", "path", F.explode(F.filter("keys", lambda key, place: F.get("hit", place))).alias("rule"))
            .join(listed.select("rule", "verdict"), "rule")
            .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("found"))
            .withColumn("deal", F.lit(-1).cast("long")))
    return (split.join(hits, ["host", "path", "deal"], "left")
            .select("page.*", *[name for name in ("host", "path") if name not in kept], F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.lit(unlisted)).alias("verdict")))
