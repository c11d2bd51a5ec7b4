"""Draws the documents that are most like a target collection, by importance resampling.

Word runs are hashed into buckets.  A bucket's gain is the logarithm of how much
more frequent it is in the target than in the documents, and a document's weight
the mean gain of its features, looked up in one array.  Gumbel noise on the
weights turns "take the highest scores" into a random draw in proportion to them.

The last score drawn is found exactly without sorting all of them.  Every
partition names its median; the median of these, weighted by how many rows each
stands for, has a fixed share of all rows on either side, and one side is
discarded.  Only what is drawn is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clickpulse.llm.tables import bound_batches, stored

#: So few candidates for the last place are sorted at once.
FEW = 1 << 13
#: A-Z become a-z, and ASCII characters other than letters and digits become spaces.
_WORD_BYTES = bytes(ord(chr(byte).lower()) if chr(byte).isalnum() else 0x20 for byte in range(0x80)) + bytes(range(0x80, 0x100))


def word_run_buckets(text: str | None, buckets: int, longest: int = 2) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``longest`` words joined by one space."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    runs = [list(map(crc32, words))]
    for length in range(2, longest + 1):
        runs.append(list(map(crc32, words[length - 1:], map(crc32, repeat(b" "), runs[-1]))))
    return len(words), np.fromiter(chain(*runs), np.uint32) % np.uint32(buckets)


def count_buckets(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (one column) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(word_run_buckets(text.as_py(), buckets)[1], minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array(counts[filled])], ["bucket", "n"])

    bound_batches(texts.sparkSession)
    found = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in the target and in the source, one added to every count."""
    ratio = (target + 1.0) * (source.sum() + len(source)) / ((source + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_text(text: Column, gains: np.ndarray) -> Column:
    """A struct of ``n_words``, ``n_features`` and ``weight``, the mean gain of all features, rounded down; 0 without any."""
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            n_words, found = word_run_buckets(text.as_py(), len(gains))
            rows.append((n_words, len(found), int(gains[found].sum()) // max(len(found), 1)))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(column) for column in columns], ["n_words", "n_features", "weight"])

    return F.arrow_udf(weigh, "n_words long, n_features long, weight long")(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times standard Gumbel noise, rounded down; the same for a key in every run."""
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


_ORDER = ["score", "key", "row"]


def _middle(rows: pd.DataFrame) -> pd.DataFrame:
    """The weighted median of ``rows``, standing for all that they stand for."""
    rows = rows.sort_values(_ORDER, ascending=[False, True, True], ignore_index=True)
    reached = rows["size"].cumsum()
    return rows.iloc[[int(np.searchsorted(reached, reached.iloc[-1] / 2))]].assign(size=reached.iloc[-1])


def _medians(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One median for the partition, from those of its batches, so that no task holds more than a batch."""
    medians = [_middle(batch) for batch in batches if len(batch)]
    if medians:
        yield _middle(pd.concat(medians))


def _until(last: Row) -> Column:
    """Rows up to ``last`` in the order of the draw."""
    score, key, row = F.col("score"), F.col("key"), F.col("row")
    return (score > last["score"]) | ((score == last["score"]) & ((key < F.lit(last["key"])) | ((key == F.lit(last["key"])) & (row <= last["row"]))))


def find_last(rows: DataFrame, wanted: int) -> Row:
    """The row in place ``wanted``, from 1, by falling ``score``, then rising ``key`` and ``row``."""
    rest, left = rows.select(_ORDER), rows.count()
    while left > FEW:
        sized = rest.withColumn("size", F.lit(1).cast("long"))
        medians = sized.mapInPandas(_medians, sized.schema).toPandas()  # a row for each partition
        number = int(_middle(medians)["row"].iloc[0])
        pivot = rest.filter(F.col("row") == number).first()
        until = rest.filter(_until(pivot)).count()
        if until >= wanted:
            rest, left = rest.filter(_until(pivot)), until
        else:
            rest, left, wanted = rest.filter(~_until(pivot)), left - until, wanted - until
        rest = stored(rest, "candidates")
    return rest.orderBy(F.desc("score"), "key", "row").collect()[wanted - 1]


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000,
                     seed: int = 7, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Scores all ``docs`` by their likeness to ``target`` and ranks those drawn.

    ``percent`` per cent (rounded down) of the documents with at least
    ``least_words`` words are drawn, the highest scores first; of equal scores, the
    smaller key.  Both frames have a column ``text``.  Returns for each row of
    ``docs`` its ``key``, ``n_features``, ``weight``, ``score`` and ``rank``, null if
    not drawn.  Null and empty texts have no features and a weight of 0.  A row
    without key has no score and is never drawn; rows that repeat a key count
    each.  An empty target or no documents at all are no error.
    """
    gains = bucket_gains(count_buckets(docs.select(text), buckets), count_buckets(target.select(text), buckets))
    scored = stored(docs.select(F.col(key).alias("key"), weigh_text(F.col(text), gains).alias("found"))
                    .select("key", "found.*", (F.col("found.weight") + gumbel_noise(F.col("key"), seed)).alias("score"),
                            F.monotonically_increasing_id().alias("row")), "scored-documents")
    eligible = (F.col("n_words") >= least_words) & F.col("key").isNotNull()
    drawn = scored.filter(eligible).count() * percent // 100
    if not drawn:
        return scored.select(F.col("key").alias(key), "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    chosen = eligible & _until(find_last(scored.filter(eligible), drawn))
    winners = stored(scored.filter(chosen).repartitionByRange(F.desc("score"), "key", "row")
                     .sortWithinPartitions(F.desc("score"), "key", "row")
                     .withColumn("place", F.monotonically_increasing_id()), "drawn-documents")
    part = F.shiftright("place", 33)  # the number of the sorted partition; the place in it is below
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (winners.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))  # a row for each partition
    ranked = winners.withColumn("part", part).join(F.broadcast(starts), "part").select(
        "key", "n_features", "weight", "score", (F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).alias("rank"))
    others = scored.filter(~F.coalesce(chosen, F.lit(False))).select("key", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    return ranked.union(others).withColumnRenamed("key", key)
