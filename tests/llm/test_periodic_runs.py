"""Runs of repeated words against trying every start and period."""

from __future__ import annotations

import random
import re

import pytest

from clickpulse.llm import periodic_runs


def plain_runs(words: list[str], repeats: int, least: int) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, repeats * period) and (start, length) not in found:
                found[start, length] = period  # periods rise, so the smallest stays
            start = max(end, start) + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def plain_collapse(text: str, repeats: int, least: int) -> tuple[list, str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = plain_runs(words, repeats, least)
    repeated = {place for start, length, period in runs for place in range(start + period, start + length)}
    return runs, " ".join(word for place, word in enumerate(words) if place not in repeated)


@pytest.mark.parametrize("repeats, least", [(4, 6), (3, 3), (5, 1)])
def test_runs_equal_trying_every_period(repeats, least):
    chosen = random.Random(repeats)
    for number in range(4000):
        words = [chosen.choice("abcdefgh"[:chosen.randint(1, 8)]) for _ in range(chosen.randint(0, 40))]
        for _ in range(chosen.randint(0, 3)):  # made up for the test: copy a stretch several times
            start = chosen.randint(0, len(words))
            words[start:start] = words[start:start + chosen.randint(1, 6)] * chosen.randint(1, 6)
        text = chosen.choice([" ", "\n", "  ", "\t\r\x0b"]).join(words)
        assert periodic_runs.collapse(text, repeats, least) == plain_collapse(text, repeats, least), (number, text)


def test_odd_texts_and_the_strongest_run(spark):
    texts = [None, "", " \n", "\x1c" + " a" * 5, "a " * 6, "x y " * 5 + "z " * 7, "\u00e9 e\u0301 " * 4, "b " * 30_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = rows.select("doc_id", periodic_runs.find_runs(rows["text"]).alias("found")).select(
        "doc_id", "found.*", periodic_runs.strongest_run("found.runs").alias("strongest")).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        assert ([tuple(run) for run in row["runs"]], row["collapsed"]) == plain_collapse(text or "", 4, 6)
    assert [row["strongest"] and tuple(row["strongest"]) for row in found] == [
        None, None, None, None, (0, 6, 1), (10, 7, 1), (0, 8, 2), (0, 30_000, 1)]
    with pytest.raises(ValueError, match="three times"):
        periodic_runs.find_runs(rows["text"], repeats=2)
