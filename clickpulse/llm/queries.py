"""The text operators applied to a folder of tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import (byte_bpe, decision_list, importance, language_id, packing, pair_bpe, periodic_runs, quality_grades,
                            secret_scan, shingle_join, url_filter, vector_dedup, warc)
from clickpulse.llm.tables import new_folder, read, stored

#: (host, path, verdict) of the listed addresses.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the address lists allow or block, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read(spark, folder, "pages").select("page_id", "url")
    return url_filter.match_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and how many of them look live."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    found = secret_scan.scan_secrets(docs)
    spans = F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType))
    base = F.filter(spans, lambda span: span["kind"] < secret_scan.KINDS.index("token"))

    def count(kind: str):
        return F.size(F.filter(spans, lambda span: span["kind"] == secret_scan.KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.listing(base), 256).alias("base_sha256"), secret_scan.listing(spans).alias("spans"),
        F.size(F.filter(spans, lambda span: span["live"])).cast("long").alias("n_live"))


def held_out(key: str) -> Column:
    """A fixed quarter of the rows, kept from training."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the three quarters that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    prototypes = language_id.learn_languages(docs.filter(~held_out("doc_id")))
    found = language_id.identify_language(F.col("text"), prototypes)
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document, with digests of its ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (docs.select("doc_id", byte_bpe.encode_bytes(F.col("text"), path).alias("ids"))
            .select("doc_id", "ids", byte_bpe.decode_bytes(F.col("ids"), path).alias("decoded"))
            .select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, rewrite the archives for random access, and read every record back."""
    pages = warc.find_revisits(read(spark, folder, "pages").select("page_id", "url", "html"),
                               F.encode(F.coalesce("html", F.lit("")), "UTF-8"), "page_id")
    crawled = new_folder(spark, "crawled-archives")
    warc.write_archives(pages, crawled, payload="html", key="page_id", url="url")
    index = warc.normalise(spark, crawled, new_folder(spark, "archives"))
    return warc.read_records(index).select(
        F.expr("try_cast(record_id AS BIGINT)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(refers_to AS BIGINT)").alias("refers_to"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return digested_pieces(packing.pack_documents(read(spark, folder, "documents"), path))


def digested_pieces(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_grades_model(spark: SparkSession, folder: str) -> quality_grades.GradeModel:
    """A model of three grades: toxic (0), poor (1) and good (2)."""
    rated = read(spark, folder, "labels").withColumn("grade", F.expr(
        "CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 WHEN quality = 1 THEN 2 END"))
    return quality_grades.learn_grades(read(spark, folder, "documents"), rated, n_grades=3)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document, the probability that it is good, and whether it is kept."""
    model = document_grades_model(spark, folder)
    return (read(spark, folder, "documents").select("doc_id", quality_grades.grade_text(F.col("text"), model).alias("found"))
            .select("doc_id", "found.expected_grade", F.get("found.tails", F.lit(1)).alias("p_good"))
            .withColumn("kept", F.col("p_good") >= 0.5))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether fixed limits and learned rules keep it."""
    statistics = stored(
        decision_list.text_statistics(read(spark, folder, "documents").select("doc_id", "text"))
        .withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")), "text-statistics")
    poor = read(spark, folder, "labels").filter("quality IS NOT NULL").select("doc_id", (F.col("quality") == 0).alias("poor"))
    rules = decision_list.learn_rules(statistics.filter("NOT base_failed").join(poor, "doc_id"), bad="poor", key="doc_id")
    return (statistics.withColumn("rule", decision_list.first_rule(rules))
            .withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 75 per cent alike."""
    return shingle_join.link_similar_texts(read(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked with others at a cosine of 0.95 or more, in groups of which one is kept."""
    return vector_dedup.link_near_vectors(read(spark, folder, "embeddings"))


def document_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document by the vocabulary with special tokens, with digests of its ids and of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (docs.select("doc_id", pair_bpe.encode_text(F.col("text"), path).alias("ids"))
            .select("doc_id", "ids", pair_bpe.decode_text(F.col("ids"), path).alias("decoded"))
            .select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """How like the benchmark texts each document is, and the quarter of the longer ones drawn for it."""
    return importance.draw_like_target(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def collapsed_documents(docs: DataFrame) -> DataFrame:
    """The strongest run of repeated words of each document, with digests of all its runs and of its text without repetitions."""
    found = docs.select("doc_id", periodic_runs.find_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    listing = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return (found.withColumn("run", periodic_runs.strongest_run(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "run.start", "run.length", "run.period",
                    F.expr("1000 * run.length DIV run.period").alias("exponent_milli"),
                    F.sha2(listing, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
