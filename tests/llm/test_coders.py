"""Hashing, tokenizers, archives and profiles without Spark: against plain versions and exact round trips."""

from __future__ import annotations

import base64
import gzip
import io
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from clickpulse.llm import byte_bpe, hashing, packing, secret_scan, warc

LETTERS = "aaaabbcA  \n\t'.,!s1é中ß\x1cİ"


def texts(count: int, longest: int = 60) -> list[str]:
    chosen = random.Random(5)
    return ["".join(chosen.choice(LETTERS) for _ in range(chosen.randint(0, longest))) for _ in range(count)]


@pytest.fixture(scope="module")
def tokenizers_dir():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


def test_words_and_shingles_match_a_plain_version():
    rows = [None, *texts(300), "x" * 2_000_000 + " a b c d e"]
    _, bounds = hashing.word_hashes(pa.array(rows))
    plain = [re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in row or "")) for row in rows]
    assert np.diff(bounds).tolist() == [len(words) for words in plain]
    by_set: dict = {}
    for words, found in zip(plain, hashing.shingle_sets(pa.array(rows), 5), strict=True):
        shingles = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}
        assert len(found) == len(shingles)
        assert by_set.setdefault(found.tobytes(), shingles) == shingles


def test_bpe_equals_tiktoken_and_decodes_exactly(tokenizers_dir):
    import tiktoken
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = byte_bpe.load(path)
    for text in [*texts(3000), "a" * 50_000, "=-" * 2000, " " * 999 + "x", "<|endoftext|>", "misunderstandings uncharacteristically"]:
        ids = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_bpe_merges_each_token_once_and_not_each_pair(tokenizers_dir, monkeypatch):
    with open(os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        coder = byte_bpe.ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})
    merged, plain = [], coder.merged
    monkeypatch.setattr(coder, "merged", lambda data, *below: merged.append(data) or plain(data, *below))
    chosen = random.Random(6)
    for _ in range(2000):
        coder.encode("".join(chosen.choice("aehinorst") for _ in range(12)))
    assert len(merged) == len(set(merged)) and set(merged) <= coder.ranks.keys()
    tokens = [*range(2000), *chosen.sample(range(len(coder.ranks)), 2000)]
    for left, right in zip(chosen.choices(tokens, k=5000), chosen.choices(tokens, k=5000), strict=True):
        assert coder.compatible(left, right) == (plain(coder.tokens[left] + coder.tokens[right]) == [left, right])


def test_words_looked_up_one_by_one_give_the_tokenizer_s_ids(tokenizers_dir):
    coder = packing.load(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    for text in [*texts(3000), "<|endoftext|> a <|ENDOFTEXT|>"]:
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fit_picks_the_tightest_sequence():
    sequences, offsets = packing.best_fit_decreasing(np.array([6, 7, 3, 4, 2, 10]), 10)
    assert sequences.tolist() == [2, 1, 1, 2, 3, 0]
    assert offsets.tolist() == [0, 0, 7, 6, 0, 0]


def test_records_of_one_stream_are_split_at_their_lengths():
    records = [(b"WARC/1.1\r\nContent-Length: %d" % len(body), body) for body in (b"", b"a\r\n\r\nb", b"x" * 200_000)]
    stream = b"".join(head + b"\r\n\r\n" + body + b"\r\n\r\n" for head, body in records)
    for data in (gzip.compress(stream), gzip.compress(stream[:50]) + gzip.compress(stream[50:])):
        assert list(warc.split_records(warc.inflate(io.BytesIO(data)))) == records


def test_secret_patterns():
    # all credentials here are made up for the test
    text = 'é API_KEY = "abc123" passwd:short AKIA' + "Q" * 16 + " " + "0f" * 12 + " x9" + "Ab" * 10 + " tokens=ab"
    found = [(secret_scan.KINDS[kind], text[start:stop]) for start, kind, stop, _ in secret_scan.find_candidates(text)]
    assert found == [("assign", 'API_KEY = "abc123'), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12), ("token", "x9" + "Ab" * 10)]
    assert secret_scan.find_candidates(None) == secret_scan.find_candidates("") == []
