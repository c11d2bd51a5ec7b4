"""Archives from elsewhere: names, folders, damage and odd headers; and grades without a rated text."""

from __future__ import annotations

import gzip

from clickpulse.llm import quality_grades, warc
from clickpulse.llm.tables import new_folder


def record(key: str, payload: bytes, extra: bytes = b"") -> bytes:
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:" + key.encode() + b">\r\n" + extra
    return head + b"Content-Length: " + str(len(payload)).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def test_every_archive_keeps_its_records(spark, tmp_path):
    for folder in ("a", "b"):
        (tmp_path / "crawl" / folder).mkdir(parents=True)
    whole = {"a/crawl.0001.warc.gz": "1", "a/crawl.0002.warc.gz": "2", "b/crawl.0001.warc.gz": "3"}
    for name, key in whole.items():
        (tmp_path / "crawl" / name).write_bytes(gzip.compress(record(key, key.encode() * 300, b"X-Made-Up: \xff\xfe\r\n")))
    damaged = gzip.compress(record("4", b"first") + record("5", bytes(range(256)) * 800), 0)
    (tmp_path / "crawl" / "b" / "cut.warc.gz").write_bytes(damaged[:100_000])
    index = warc.normalise(spark, str(tmp_path / "crawl"), new_folder(spark, "archives"))
    assert {row.record_id: row.payload for row in warc.read_records(index).collect()} == {
        "1": b"1" * 300, "2": b"2" * 300, "3": b"3" * 300, "4": b"first"}
    problems = [row.problem for row in index.filter("problem IS NOT NULL").collect()]
    assert len(problems) == 1 and "cut.warc.gz" in problems[0] and "cut off" in problems[0]


def test_written_records_have_the_mandatory_fields_and_clashing_columns_stay(spark):
    pages = spark.createDataFrame([(1, "x" * 200, "mine"), (2, "x" * 200, "mine"), (3, None, None)], "page_id long, html string, first_key string")
    found = warc.find_revisits(pages, pages["html"].cast("binary"), "page_id")
    assert {row.page_id: (row.refers_to, row.first_key) for row in found.collect()} == {1: (None, "mine"), 2: (1, "mine"), 3: (None, None)}
    crawled = new_folder(spark, "crawled")
    warc.write_archives(found.withColumn("digest", found["digest"]), crawled, payload="html", key="page_id", url="first_key")
    headers = [row.header for row in warc.normalise(spark, crawled, new_folder(spark, "archives")).collect()]
    for header in headers:
        names = {line.split(":")[0] for line in header.split("\r\n")[1:]}
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= names
        assert ("WARC-Profile" in names) == ("WARC-Type: revisit" in header)


def test_ratings_of_other_texts_teach_nothing(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    model = quality_grades.learn_grades(docs, spark.createDataFrame([(9, 1)], "doc_id long, grade int"), n_grades=3)
    assert len({row[0] for row in docs.select(quality_grades.grade_text(docs["text"], model)["expected_grade"]).collect()}) == 1
