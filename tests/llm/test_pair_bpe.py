"""Byte-pair encoding through the pair index, against the tokenizers library and exact round trips."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickpulse.llm import pair_bpe

LETTERS = ["a", "a", "a", "b", "c", "A", " ", " ", "\n", "\t", "'", "'s", ".", ",", "!", "1", "é", "中", "ß", "\x1c", "\x85", "　",
           "İ", "՘", "Ᲊ", "\U0003d000", "٣", "½", "é", "😀", "<|endoftext|>", "<|", "|>", "the", " of", "tion"]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def invented_texts(count: int) -> list[str]:
    """Made up for the test: random letters, marks, spaces and special tokens."""
    chosen = random.Random(11)
    return ["".join(chosen.choice(LETTERS) for _ in range(chosen.randint(0, 50))) for _ in range(count)]


def test_ids_and_decoded_texts_equal_the_library_s(path, monkeypatch):
    known, coder = Tokenizer.from_file(path), pair_bpe.PairBpe(path)
    monkeypatch.setattr(pair_bpe, "REMEMBERED", 500)
    monkeypatch.setattr(pair_bpe, "INDEXED_TOGETHER", 300)
    texts = [*invented_texts(20_000), "", "a" * 30_001, "=-" * 5000, " " * 999 + "x", "ab" * 700 + "  " + "ba" * 900]
    for start in range(0, len(texts), 250):
        batch = texts[start:start + 250]
        found = coder.encode_batch(batch)
        expected = [one.ids for one in known.encode_batch(batch, add_special_tokens=False)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected
        assert list(map(coder.decode, found)) == [known.decode(ids, skip_special_tokens=False) for ids in expected] == batch


def test_decoding_part_of_a_letter_equals_the_library(path):
    known, coder = Tokenizer.from_file(path), pair_bpe.load(path)
    chosen = random.Random(3)
    for _ in range(3000):
        ids = [chosen.randrange(50257) if chosen.random() < 0.5 else chosen.randrange(256) for _ in range(chosen.randint(0, 9))]
        assert coder.decode(np.array(ids, "<u4").tobytes()) == known.decode(ids, skip_special_tokens=False)


def test_merges_out_of_order_are_refused(path, tmp_path):
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    stored["model"]["merges"].reverse()
    with open(tmp_path / "reversed.json", "w", encoding="utf-8") as file:
        json.dump(stored, file)
    with pytest.raises(ValueError, match="later merge"):
        pair_bpe.PairBpe(str(tmp_path / "reversed.json"))


def test_columns_keep_nulls_and_other_columns(spark, path):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, "two words", "x"), (3, "two words", "x")],
                                 "doc_id int, text string, ids string")
    found = rows.select("*", pair_bpe.encode_text(rows["text"], path).alias("encoded"))
    found = found.select("*", pair_bpe.decode_text(found["encoded"], path).alias("decoded")).orderBy("doc_id").collect()
    assert [row["decoded"] for row in found] == [None, "", "two words", "two words"]
    assert [row["encoded"] and len(row["encoded"]) for row in found] == [None, b"", 8, 8]
