"""The text operators on small odd tables: nulls, empty and long texts, repeated rows, empty inputs, clashing columns."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickpulse.llm import (byte_bpe, components, decision_list, language_id, packing, quality_grades, queries, secret_scan,
                            shingle_join, url_filter, vector_dedup)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, set string, id string, component string"


def words(seed: int, count: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choice("abcdefghij") for _ in range(4)) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 200)
    made = [base, [*base[:150], "x", *base[151:]], base[:170], words(2, 12), words(2, 12), words(3, 3), words(3, 3), words(4, 5000)]
    rows = [(number, " ".join(text)) for number, text in enumerate(made)]
    rows += [(20, None), (21, ""), (22, " \n\t"), (None, " ".join(base)), (3, " ".join(made[3])), (23, "123 456 !!")]
    return spark.createDataFrame([(*row, "en", None if row[0] == 20 else "s", 1, "a", "b", "c") for row in rows], DOCS)


def similar(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for key, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(found[i:i + 5]) for i in range(len(found) - 4)} if len(found) > 4 else {tuple(found)} - {()}
    heads = {key: key for key in texts}
    for _ in texts:
        for one, other in itertools.permutations(texts, 2):
            if sets[one] and 100 * len(sets[one] & sets[other]) >= 75 * len(sets[one] | sets[other]):
                heads[one] = min(heads[one], heads[other])
    return heads


def test_similar_texts_match_all_pairs(docs):
    rows = shingle_join.link_similar_texts(docs).collect()
    expected = similar({row.doc_id: row.text for row in docs.collect() if row.doc_id is not None})
    assert len(rows) == docs.count()
    assert {row.doc_id: row.component_id for row in rows if row.doc_id is not None} == expected
    assert [row.component_id for row in rows if row.doc_id is None] == [None]


def test_trees_find_all_pairs_on_random_sets():
    chosen = random.Random(3)
    base = [np.array(sorted(chosen.sample(range(60), 30)), np.uint64) for _ in range(6)]
    sets = [np.array(sorted({*map(int, one)} ^ set(chosen.sample(range(60), chosen.randint(0, 5)))), np.uint64) for one in base * 12]
    links = shingle_join.link_sets(list(range(len(sets))), sets, list(map(len, sets)), list(range(len(sets))), 75)
    heads, expected = {key: key for key in range(len(sets))} | dict(links), {key: key for key in range(len(sets))}
    for _ in sets:
        for one, other in itertools.permutations(range(len(sets)), 2):
            if 100 * len(np.intersect1d(sets[one], sets[other])) >= 75 * len(np.union1d(sets[one], sets[other])):
                expected[one] = min(expected[one], expected[other])
    assert heads == expected


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = {row.node: row.component for row in components.connected_components(links).collect()}
    assert found == {node: 0 for node in range(1, 41)}


def test_vectors_match_all_pairs(spark):
    random_rows = np.random.default_rng(1).standard_normal((60, 16))
    near = random_rows[:20] + 0.05 * np.random.default_rng(2).standard_normal((20, 16))
    rows = [(key, vector.tolist()) for key, vector in enumerate([*random_rows, *near, random_rows[0]])]
    odd = [(100, None), (101, []), (102, [0.0] * 16), (103, [float("nan")] * 16), (104, [None] * 16), (105, [1.0, 2.0]), (None, [1.0] * 16)]
    found = vector_dedup.link_near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    units = np.array([vector for _, vector in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    assert {row.vec_id: row.n_links for row in found if row.vec_id is not None} == dict(enumerate(links.tolist())) | dict.fromkeys(range(100, 106), 0)
    assert {row.vec_id for row in found if row.vec_id is not None and not row.kept} == {*range(60, 81)}


def test_longest_rule_wins(spark):
    urls = {"http://a.EXAMPLE.com/en/x": ("example.com/en/", "block"), "https://www.example.com/en/": ("www.example.com/en/", "allow"),
            "http://b.com/": ("com/", "allow"), "http://b.com": (None, "allow"), "http://xexample.net/fr/?a": ("net/fr/", "block"),
            "http://b.com?x=/en/": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"), "x://net/es/": ("net/es/", "block")}
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(url, "mine") for url in urls] * 2, "url string, rule string").withColumn("found", F.lit("kept"))
    found = url_filter.match_urls(pages, rules).collect()
    assert {row.found for row in found} == {"kept"}
    assert len(found) == 2 * len(urls) and {row.url: (row.rule, row.verdict) for row in found} == urls
    assert {row.verdict for row in url_filter.match_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_secrets_of_few_owners_are_live(spark):
    # made-up credentials
    shared, own = "Zx9" + "aB" * 10, "Qw7" + "cD" * 10
    rows = [(key, f"see {shared}" + "!" * key, f"owner {key}") for key in (1, 2, *range(10, 18))]
    rows += [(3, f"é {own} {own}", "a"), (3, f"é {own} {own}", "a"), (4, None, None)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), keep_text=True)
    masked = found.select("doc_id", secret_scan.masked(F.col("text"), F.col("secrets")).alias("text"), secret_scan.listing(F.col("secrets")).alias("spans"))
    assert sorted(map(tuple, masked.collect())) == sorted([
        *[(key, text, "") for key, text, _ in rows if key not in (3, 4)], *[(3, "é [secret] [secret]", "token:2:25,token:26:49")] * 2, (4, None, "")])


def test_copied_documents_keep_their_secrets_live(spark):
    # made-up credentials
    copied, moved = "Zx9" + "aB" * 10, "Qw7" + "cD" * 10
    rows = [(key, f"see {copied}", f"owner {key}") for key in range(12)] + [(20, f"a {moved}", "a"), (21, f"b {moved}", "b")]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), keep_text=True)
    assert found.columns == ["doc_id", "text", "source", "secrets"]
    judged = found.select("doc_id", secret_scan.masked(F.col("text"), F.col("secrets")), F.expr("secrets[0].repositories"), F.expr("secrets[0].owners"))
    assert sorted(map(tuple, judged.collect())) == [*[(key, "see [secret]", 12, 1) for key in range(12)], (20, "a [secret]", 2, 2), (21, "b [secret]", 2, 2)]


def test_statistics_match_a_plain_version(spark):
    chosen = random.Random(9)
    texts = [None, "", "a b c d e a b c d e", "a b c d e f\n" * 3, *(" ".join(chosen.choice("ab#") for _ in range(30)) for _ in range(20)), "x\n\n x\nx\n"]
    rows = decision_list.text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        covered = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (
            len(found), len(covered), len(lines) - len(set(lines)), text.count("#"))


def test_rules_find_the_bad_rows(spark):
    rows = [(key, 100, 500, 80 if key % 5 == 0 else key % 3, 0, 0, 0, key % 5 == 0) for key in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_capitals long, n_dup_lines long, "
                                           "n_repeat_words long, poor boolean")
    rules = decision_list.learn_rules(labelled, "poor", "doc_id")
    assert labelled.filter(decision_list.first_rule(rules).isNotNull() != F.col("poor")).count() == 0
    assert decision_list.learn_rules(labelled.limit(0), "poor", "doc_id") == []


def test_grades_and_languages_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = queries.document_languages(spark, sf001).filter("held_out").join(docs, "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count()
    rated = spark.read.parquet(f"{sf001}/labels.parquet").withColumn("grade", F.expr("CASE WHEN quality = 1 THEN 1 ELSE 0 END"))
    model = quality_grades.learn_grades(docs, rated.filter("doc_id % 3 > 0"), n_grades=2)
    judged = docs.join(rated.filter("doc_id % 3 = 0"), "doc_id").select("grade", quality_grades.grade_text(F.col("text"), model)["tails"][0].alias("p"))
    assert judged.filter("(p >= 0.5) = (grade = 1)").count() >= 0.85 * judged.count()


def test_texts_without_letters_have_no_language(docs):
    prototypes = language_id.learn_languages(docs)
    rows = docs.select("doc_id", language_id.identify_language(F.col("text"), prototypes).alias("found")).collect()
    assert {row.doc_id for row in rows if row.found.lang == "und"} == {20, 21, 22, 23}
    assert language_id.learn_languages(docs.limit(0)) == {}


def test_rare_languages_are_learned(spark):
    common = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("the common words").alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([(5000, "žluťoučký kůň", "cs"), (5001, "wysoki dąb", "pl")], common.schema)
    prototypes = language_id.learn_languages(common.union(rare), max_rows=20)
    assert sorted(prototypes) == ["cs", "en", "pl"]
    # texts of one language are alike here, so the prototype's length is the number of texts learned
    assert 0 < np.linalg.norm(prototypes["en"]) < 100


def test_documents_without_labels_pass_the_language_stage(spark, docs, sf001):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = [sorted(str(row.doc_id) for row in corpus_pipeline.drop_undetermined_language(spark, rows, sf001).collect()) for rows in (docs, unlabelled)]
    assert kept[0] == kept[1] == sorted(map(str, [*range(8), 3, None]))


def test_a_repeated_id_does_not_remove_another_text(spark, sf001):
    one, other, third, fourth = (" ".join(words(seed, 30)) for seed in range(4))
    rows = [(2, one), (2, other), (1, one), (9, third), (8, third + " x"), (7, fourth), (7, fourth + " x"), (None, one)]
    kept = corpus_pipeline.drop_similar_documents(spark, spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), sf001).collect()
    assert len(kept) == 5 and {(row.doc_id, row.text) for row in kept} == {(1, one), (2, other), (8, third + " x"), (7, fourth), (None, one)}


def test_packing_keeps_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, size=64).toPandas()
    assert pieces["length"].sum() == pieces.drop_duplicates(["doc_id", "doc_tokens"])["doc_tokens"].sum() + pieces[pieces.doc_id == 3]["doc_tokens"].iloc[0]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 64
    forgetful = packing.pack_documents(docs, path, size=64, remembered=1).toPandas()
    cut, again = (sorted(zip(found.doc_id.fillna(-1), found.start, found.ids)) for found in (pieces, forgetful))
    assert cut == again
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_archives_read_back(spark, tmp_path):
    long = "<p>é\r\n\r\n</p>" * 20
    rows = [(1, "u", None), (2, "u", "short"), (3, "u\r\nX: y", "short"), (5, None, long), (4, "u", long), (6, "u", long)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {row.page_id: (row.payload_bytes, row.record_type, row.refers_to) for row in queries.page_archives(spark, str(tmp_path)).collect()}
    size = len(long.encode())
    assert found == {1: (0, "response", None), 2: (5, "response", None), 3: (5, "response", None), 4: (size, "response", None),
                     5: (size, "revisit", 4), 6: (size, "revisit", 4)}


def test_bpe_columns(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    back = docs.withColumn("ids", byte_bpe.encode_bytes(F.col("text"), path)).withColumn("back", byte_bpe.decode_bytes(F.col("ids"), path).cast("string"))
    assert back.filter("NOT (back <=> text)").count() == 0


def test_pipeline_stages_on_odd_and_empty_tables(spark, docs, sf001):
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, sf001)
            assert rows.columns == docs.columns
        assert corpus_pipeline.STAGES[-1][1](spark, rows, sf001).count() >= 0


def test_similar_texts_survive_small_regions_and_slices(spark, monkeypatch):
    for name, value in {"SHINGLES_TOGETHER": 500, "SETS_TOGETHER": 7, "TREE_TEXTS": 3, "HOT_SHARE": 20, "TEXTS_PACKED": 5}.items():
        monkeypatch.setattr(shingle_join, name, value)
    chosen = random.Random(8)
    texts: dict[int, str | None] = {}
    passage = words(90, 25)  # made up for the test: a passage that many texts share, copies, and edits around the limit
    for group in range(12):
        base = words(100 + group, chosen.randint(4, 90))
        for _ in range(chosen.randint(1, 9)):
            one = list(base)
            for _ in range(chosen.choice([0, 0, 1, 1, 2, 3])):
                one[chosen.randrange(len(one))] = f"edit{chosen.randrange(3)}"
            if chosen.random() < 0.4:
                one += passage
            texts[len(texts)] = " ".join(one[:chosen.choice([len(one), len(one), len(one) * 9 // 10])])
    texts |= {1000 + number: "one text in many copies " * 2 for number in range(30)} | {2000 + number: "" for number in range(20)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    found = {row.doc_id: row.component_id for row in shingle_join.link_similar_texts(docs).collect()}
    assert found == similar(texts)
