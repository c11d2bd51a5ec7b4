"""Finds secrets in texts and tells live-looking ones from widely copied examples.

Patterns propose candidates.  The hash of each candidate's value is then counted
over the whole corpus by distinct repositories and owners: a value that many
owners publish is an example from some manual, one that few have looks like a
working credential.  Copies of one text count for one owner, because whoever
copies a document also copies the credentials in it.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.tables import stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "token")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_PATTERNS = ((1, re.compile("AKIA[A-Z0-9]{16,}")), (2, re.compile("[0-9a-f]{24,}")))
#: Long runs of token characters; only those with digits, capitals and small letters are candidates.
_TOKEN = re.compile("[A-Za-z0-9_+/=-]{20,}")
_MIXED = re.compile("(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])")

#: A value that more owners than these publish, each in a text of its own, is an example.
MAX_OWNERS = 5

_SPAN = "array<struct<start:int,kind:int,stop:int,value:string>>"


def _hashed(value: str) -> str:
    return hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


def find_candidates(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, hash of the value) of every candidate, sorted; offsets in code points."""
    if not text:
        return []
    found = [(m.start(), 0, m.end(), _hashed(m[1])) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    for kind, pattern in _PATTERNS:
        found += [(m.start(), kind, m.end(), _hashed(m[0])) for m in pattern.finditer(text)]
    taken = sorted((start, stop) for start, _, stop, _ in found)
    for m in _TOKEN.finditer(text):
        if _MIXED.match(m[0]) and not any(start < m.end() and m.start() < stop for start, stop in taken):
            found.append((m.start(), 3, m.end(), _hashed(m[0])))
    return sorted(found)


def _candidates(texts: pd.Series) -> pd.Series:
    return pd.Series([find_candidates(text) for text in texts], dtype=object)


def scan_secrets(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source",
                 max_owners: int = MAX_OWNERS, keep_text: bool = False) -> DataFrame:
    """All columns of ``docs``, the text only with ``keep_text``, and ``secrets``, the candidates of each row.

    A secret has ``start``, ``stop`` (code points, end exclusive), ``kind`` (an
    index of ``KINDS``), ``repositories`` (how many publish its value),
    ``owners`` (how many do, where equal texts count for one of their owners)
    and ``live`` (``owners`` is at most ``max_owners``).  Candidates of kind
    ``token`` that are not live are left out.  Null or empty texts have no
    secrets; rows without owner count as one owner.
    """
    row, copy, spans = "_row", "_copy", "secrets"
    found = stored(docs.withColumn(spans, F.pandas_udf(_candidates, _SPAN)(text)).withColumn(copy, F.xxhash64(text))
                   .drop(*[] if keep_text else [text])
                   .withColumn(row, F.monotonically_increasing_id()), "secret-candidates")
    single = found.select(row, copy, F.col(repository).alias("repository"), F.col(owner).alias("owner"),
                          F.explode(spans).alias("span")).select("*", F.col("span.value").alias("value"))
    repositories = (single.select("value", "owner", "repository").distinct()
                    .groupBy("value").agg(F.count("*").alias("repositories")))
    owners = (single.groupBy("value", copy).agg(F.max("owner").alias("owner")).select("value", "owner").distinct()
              .groupBy("value").agg(F.count("*").alias("owners")))
    judged = (single.select(row, "span", "value").join(repositories, "value").join(owners, "value")
              .withColumn("live", F.col("owners") <= max_owners)
              .filter(F.col("live") | (F.col("span.kind") < KINDS.index("token")))
              .groupBy(row).agg(F.sort_array(F.collect_list(F.struct(
                  "span.start", "span.kind", "span.stop", "repositories", "owners", "live"))).alias(spans)))
    return found.drop(spans, copy).join(judged, row, "left").drop(row)


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined; empty without any."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.coalesce(F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(kinds, span["kind"]), span["start"].cast("string"), span["stop"].cast("string"))), ","), F.lit(""))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced; overlapping spans become one mask."""
    done = F.aggregate(
        spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda so_far, span: F.struct(
            F.when(span["start"] >= so_far["at"], F.concat(
                so_far["text"], F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"]), F.lit(mask)))
            .otherwise(so_far["text"]).alias("text"),
            F.greatest(so_far["at"], span["stop"]).alias("at")))
    return F.when(F.size(spans) > 0, F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))).otherwise(text)
