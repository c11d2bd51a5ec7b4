"""Web archives with one gzip member for each record, and an index of their offsets.

Crawlers often deliver an archive as one gzip stream, which can only be read from
its start.  :func:`normalise` inflates each such file once, from beginning to end,
writes every record again as a gzip member of its own, and writes an index beside
the file, so that :func:`read_records` can fetch single records.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.tables import stored

#: What ends a WARC record.
BREAK = "\r\n\r\n"
#: The standard's name for revisits that found the same payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Smaller payloads are always stored in full: a reference to them would save nothing.
SMALLEST_REVISITED = 100
#: Records in an archive file; bounds what one task inflates.
RECORDS_PER_FILE = 5_000
#: Compressed bytes handed to zlib, and rows of the index handed to Spark, at a time.
_STEP, ROWS_TOGETHER = 1 << 16, 1000


def find_revisits(pages: DataFrame, payload: Column, key: str) -> DataFrame:
    """``pages`` with ``digest`` (SHA-256), ``n_bytes`` and ``refers_to``.

    ``refers_to`` is the smallest ``key`` of the rows with the same payload, or
    null for that row itself and for payloads under ``SMALLEST_REVISITED``
    bytes; a null payload is empty.  The pages themselves are not shuffled if the repeated payloads are few.
    """
    payload = F.coalesce(payload.cast("binary"), F.lit("").cast("binary"))
    sized = pages.withColumn("n_bytes", F.length(payload).cast("long")).withColumn("digest", F.sha2(payload, 256))
    repeated = stored(sized.filter(F.col("n_bytes") >= SMALLEST_REVISITED).groupBy("digest")
                      .agg(F.min(key).alias("first_key"), F.count("*").alias("n")).filter("n > 1").drop("n"), "repeated-pages")
    first = F.col("first.first_key")
    return (sized.alias("page").join(repeated.alias("first"), F.col("page.digest") == F.col("first.digest"), "left")
            .select(*[F.col(f"page.`{name}`") for name in sized.columns if name != "refers_to"],
                    F.when(first != F.col(f"page.`{key}`"), first).alias("refers_to")))


def write_archives(pages: DataFrame, path: str, payload: str, key: str, url: str, fetched: Column | None = None) -> None:
    """Write ``pages`` (from :func:`find_revisits`) as gzipped WARC files under ``path``.

    Spark's text writer makes each file one gzip stream.  A row with
    ``refers_to`` becomes a revisit record without payload.  ``fetched`` is the
    time of each page, or else now.
    """
    date = F.coalesce(*[F.to_utc_timestamp(moment, F.current_timezone()) for moment in (fetched, F.current_timestamp()) if moment is not None])
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, "").otherwise(F.coalesce(payload, F.lit("")))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))

    record = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Date", F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", " ")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(header("WARC-Profile", F.lit(SAME_PAYLOAD)), header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
                                 header("X-Payload-Length", F.col("n_bytes")))).otherwise(""),
        header("Content-Length", F.octet_length(body)), F.lit("\r\n"), body)
    (pages.select(record.alias("value")).write.option("lineSep", BREAK).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def inflate(source: BinaryIO) -> Iterator[bytes]:
    """The bytes of a gzip file of one or more members, a piece at a time; ``EOFError`` if it is cut off."""
    stream, started = zlib.decompressobj(31), False
    while piece := source.read(_STEP):
        while piece:
            started = True
            yield stream.decompress(piece)
            piece = stream.unused_data
            if stream.eof:
                stream, started = zlib.decompressobj(31), False
    if started:
        raise EOFError("the gzip stream is cut off")


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """(header, payload) of each record in a stream of WARC records."""
    held = bytearray()

    def fill(until: int) -> None:
        while len(held) < until and (piece := next(pieces, None)) is not None:
            held.extend(piece)

    end_mark = BREAK.encode()
    while True:
        searched = 0
        while (end := held.find(end_mark, searched)) < 0:
            searched = max(0, len(held) - len(end_mark))
            before = len(held)
            fill(before + 1)
            if len(held) == before:
                return
        start = end + len(end_mark)
        found = re.search(rb"(?i)\r\nContent-Length: *(\d+)", held[:end])
        if not found:
            raise ValueError("a record has no Content-Length")
        length = int(found[1])
        fill(start + length + len(end_mark))
        if len(held) < start + length:
            raise EOFError("the last record is cut off")
        yield bytes(held[:end]), bytes(held[start:start + length])
        del held[:start + length + len(end_mark)]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def _rewrite(archive: str, file: str) -> Iterator[tuple[str, int | None, int | None, str | None, str | None]]:
    """Write ``archive`` as ``file`` with a member for each record, and its index; yields the rows of the index.

    Both are read and written as streams.  They appear at once and whole, also if two
    attempts of a task write them.  What keeps the rest from being read ends the index.
    """
    system, place_of = _open(file)
    system.create_dir(place_of.rsplit("/", 1)[0], recursive=True)
    partial, place, mark = f"{place_of}.{uuid.uuid4().hex}.partial", 0, BREAK.encode()
    reader, source = _open(archive)
    with (reader.open_input_stream(source, compression=None) as data, system.open_output_stream(partial, compression=None) as out,
          system.open_output_stream(f"{partial}.index", compression=None) as index):
        def listed(length: int | None, header: str | None, problem: str | None) -> tuple:
            at = None if problem else place
            index.write((json.dumps({"place": at, "length": length, "header": header, "problem": problem}) + "\n").encode())
            return file, at, length, header, problem

        try:
            for header, payload in split_records(inflate(data)):
                stream = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = stream.compress(header + mark + payload + mark) + stream.flush()
                out.write(member)
                yield listed(len(member), header.decode("utf-8", "replace"), None)
                place += len(member)
        except (EOFError, ValueError, zlib.error) as problem:
            yield listed(None, None, f"{archive}: {problem}")
    system.move(partial, place_of)
    system.move(f"{partial}.index", f"{place_of}.index")


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives under ``source`` with a gzip member for each record; returns the index.

    Each file keeps its name, in a folder of ``target`` for each folder it may come
    from, and gets an index beside it with a line of JSON for each record.  The index has
    ``file``, ``place`` and ``length`` of the member, and the record's ``header``.  A
    file that is cut off or damaged keeps the records before that, and its last row
    has a ``problem`` and nothing else.  Both folders must be in file systems that
    pyarrow can use.
    """
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["path"]:
                folder, name = archive.rsplit("/", 1)
                rows = _rewrite(archive, f"{target}/{hashlib.sha256(folder.encode()).hexdigest()[:12]}/{name}")
                while some := list(islice(rows, ROWS_TOGETHER)):
                    yield pd.DataFrame(some, columns=["file", "place", "length", "header", "problem"]).astype({"place": "Int64", "length": "Int64"})

    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").option("recursiveFileLookup", "true").load(source)
                .select("path"))
    return stored(archives.mapInPandas(rewrite, "file string, place long, length long, header string, problem string"), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Fetch every record that ``index`` lists: ``header`` fields and payload facts.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``payload`` (empty for
    revisits), ``payload_bytes`` and ``payload_digest``.  The last two are worked
    out from the payload, or for revisits taken from the header.
    """
    def field(header: str, name: str) -> str | None:
        found = re.search(rf"(?i)\r\n{name}: *([^\r\n]*)", header)
        return found[1] if found else None

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened, source = None, None
        for batch in batches:
            rows = []
            for file, place, length in zip(batch["file"], batch["place"], batch["length"], strict=True):
                if file != opened:
                    system, path = _open(file)
                    opened, source = file, system.open_input_file(path)
                source.seek(place)
                header, payload = next(split_records(iter([zlib.decompress(source.read(length), 31)])))
                header = header.decode("utf-8", "replace")
                kind, digest = field(header, "WARC-Type"), hashlib.sha256(payload).hexdigest()
                size = len(payload)
                if kind == "revisit":
                    size, digest = int(field(header, "X-Payload-Length")), field(header, "WARC-Payload-Digest").split(":")[1]
                rows.append((field(header, "WARC-Record-ID")[10:-1], kind,
                             (field(header, "WARC-Refers-To") or "")[10:-1] or None, payload, size, digest))
            yield pd.DataFrame(rows, columns=["record_id", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"])

    return index.filter("problem IS NULL").select("file", "place", "length").mapInPandas(
        fetch, "record_id string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string")
