"""Importance resampling against a plain version that sorts everything."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from clickpulse.llm import importance

BUCKETS = 50


def plain_features(text: str | None) -> list[int]:
    lowered = "".join(letter.lower() if letter.isascii() else letter for letter in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return [crc32(run.encode()) % BUCKETS for run in runs]


def plain_draw(docs: list[tuple], target: list[str | None], percent: int, least: int) -> dict:
    source = Counter(bucket for _, text in docs for bucket in plain_features(text))
    wanted = Counter(bucket for text in target for bucket in plain_features(text))
    total, goal = sum(source.values()), sum(wanted.values())
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (total + BUCKETS) / ((source[b] + 1) * (goal + BUCKETS)))) for b in range(BUCKETS)]
    rows = {}
    for number, text in docs:
        found = plain_features(text)
        weight = sum(gains[bucket] for bucket in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{number}".encode()).hexdigest()[:8], 16)
        rows[number] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = [number for number in rows if (rows[number][0] + 1) // 2 >= least]
    best = sorted(eligible, key=lambda number: (-rows[number][2], number))[:percent * len(eligible) // 100]
    for rank, number in enumerate(best, 1):
        rows[number][3] = rank
    return {number: tuple(row) for number, row in rows.items()}


@pytest.mark.parametrize("few", [4, 1 << 13])
def test_the_draw_equals_sorting_all_scores(spark, monkeypatch, few):
    monkeypatch.setattr(importance, "FEW", few)
    chosen = random.Random(2)
    words = ["Sea", "sky", "été", "a1", "ÉTÉ", "x-y", "#", "中文", "\x00", "k_2", "…"]
    docs = [(number, " ".join(chosen.choice(words) for _ in range(chosen.randint(0, 20)))) for number in range(900)]
    docs += [(1000, None), (1001, ""), (1002, "sky " * 5000)]
    target = ["Sea sky sea", None, "été a1"]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    found = importance.draw_like_target(frame, spark.createDataFrame([(text,) for text in target], "text string"),
                                        percent=30, least_words=5, buckets=BUCKETS)
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == plain_draw(docs, target, 30, 5)


def test_repeated_rows_rows_without_key_and_clashing_columns(spark, monkeypatch):
    monkeypatch.setattr(importance, "FEW", 2)
    text = "one two three four five six"
    frame = spark.createDataFrame([(1, text, 0, None)] * 10 + [(None, text, 0, "x")] * 3,
                                  "doc_id int, text string, score int, row string")
    empty = spark.createDataFrame([], "text string")
    rows = importance.draw_like_target(frame, empty, percent=50, least_words=5).collect()
    assert sorted(row["rank"] for row in rows if row["rank"]) == [1, 2, 3, 4, 5]
    assert [row["rank"] for row in rows if row["doc_id"] is None] == [None] * 3
    assert importance.draw_like_target(frame.limit(0), empty).columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert importance.draw_like_target(frame.limit(0), empty).count() == 0
