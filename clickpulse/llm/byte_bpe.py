"""Byte-level BPE encoding and decoding in linear time.

A sequence of tokens is the BPE encoding of its text exactly if every two
neighbours are, by themselves, the encoding of their joined bytes.  So instead of
replaying merges over a whole word, the encoder walks from left to right, takes
the longest token that is compatible with the one before it, and steps back where
none is.  An Aho-Corasick automaton over the vocabulary, with bytes written as
Latin-1 characters, finds the longest tokens.  Whether two tokens are compatible
shows when the merges that made them are undone one by one; the longest token that
may follow another is remembered.

Every token must be made of two of lower rank, as in any trained vocabulary.
"""

from __future__ import annotations

import base64
import re
import struct
import sys
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Splits a text into the words that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words, pieces and token pairs remembered by each process.
REMEMBERED = 1 << 18
#: Longer words are encoded each time they occur.
LONGEST_REMEMBERED = 64


class ByteBpe:
    """Encoder and decoder for a vocabulary of ``{token bytes: rank}``."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.spelled = np.full(max(ranks.values()) + 1, None, dtype=object)
        self.spelled[list(self.tokens)] = list(self.tokens.values())
        self.findall = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.halves = lru_cache(None)(self._halves)
        self.fitting = lru_cache(REMEMBERED)(self._fitting)
        self.shorter = lru_cache(None)(self._shorter)
        self.piece = lru_cache(REMEMBERED)(self._piece)
        self.spaced = lru_cache(REMEMBERED)(lambda word: self._words(" " + word))

    def merged(self, data: bytes, below: int = sys.maxsize) -> list[int]:
        """Encoding by merging the lowest-ranked neighbours until none can merge ``below`` a rank; for short inputs."""
        parts = [data[place:place + 1] for place in range(len(data))]
        while len(parts) > 1:
            ranked = [self.ranks.get(left + right, sys.maxsize) for left, right in zip(parts, parts[1:], strict=False)]
            lowest = min(ranked)
            if lowest >= below:
                break
            place = ranked.index(lowest)
            parts[place:place + 2] = [parts[place] + parts[place + 1]]
        return [self.ranks[part] for part in parts]

    def _halves(self, token: int) -> list[int]:
        """The two tokens whose merge makes ``token``; itself if it is a single byte."""
        return self.merged(self.tokens[token], token)

    def compatible(self, left: int, right: int) -> bool:
        """May ``right`` follow ``left``?  ``left`` is -1 at the start of a word.

        Undoes the merges of both, latest first.  They may not if the parts that meet
        at their border could have merged before the merge undone last.
        """
        halves, tokens = self.halves, self.tokens
        if len(halves(right)) > 2:
            return False  # no merges lead to this token
        undone = sys.maxsize
        while left >= 0:
            if self.ranks.get(tokens[left] + tokens[right], undone) < undone:
                return False
            before, after = halves(left), halves(right)
            if len(before) == 2 and (left > right or len(after) == 1):
                undone, left = left, before[1]
            elif len(after) == 2:
                undone, right = right + 1, after[0]  # of equal merges the left one comes first
            else:
                break
        return True

    def _fitting(self, left: int, token: int | None) -> int | None:
        """The longest beginning of ``token``, itself included, that may follow ``left``."""
        while token is not None and not self.compatible(left, token):
            token = self.shorter(token)
        return token

    def _piece(self, piece: str) -> bytes:
        """Ids of one match of the split pattern, as little-endian unsigned 32-bit integers."""
        data = piece.encode()
        if data in self.ranks:
            return self.ranks[data].to_bytes(4, "little")
        letters, tokens, fitting = data.decode("latin-1"), self.tokens, self.fitting
        chosen, place, dead = [-1], 0, set()
        found = self.automaton.iter_long(letters)
        longest = next(found)[1]  # there is one at every place, as every byte is a token
        token = fitting(-1, longest)
        while True:
            if token is None:  # no token leads on from here
                dead.add(place)
                token, longest = chosen.pop(), None
                place -= len(tokens[token])
            elif (end := place + len(tokens[token])) not in dead:
                chosen.append(token)
                place = end
                if place == len(data):
                    return struct.pack(f"<{len(chosen) - 1}I", *chosen[1:])
                if token != longest:  # else the search goes on where this token ends
                    found = self.automaton.iter_long(letters, place)
                longest = next(found)[1]
                token = fitting(token, longest)
                continue
            token = fitting(chosen[-1], self.shorter(token))

    def _shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        data = self.tokens[token]
        return next((self.ranks[data[:end]] for end in range(len(data) - 1, 0, -1) if data[:end] in self.ranks), None)

    def _words(self, text: str) -> bytes:
        return b"".join([(self.piece if len(piece) <= LONGEST_REMEMBERED else self._piece)(piece)
                         for piece in self.findall(text)])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        if _SPACES.search(text):
            return self._words(text)
        first, *rest = text.split(" ")  # between single spaces no match of the pattern crosses a space
        if max(map(len, rest), default=0) <= LONGEST_REMEMBERED:
            return self._words(first) + b"".join(map(self.spaced, rest))
        return self._words(first) + b"".join([self._words(" " + word) for word in rest])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self.spelled[np.frombuffer(ids, "<u4")].tolist())


_SPACES = re.compile(r"\s\s")


@lru_cache(2)
def load(path: str) -> ByteBpe:
    """The vocabulary in ``path``: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def _on_rows(change: Callable[[ByteBpe, str | bytes], bytes], path: str, column: Column) -> Column:
    def changed(values: pd.Series) -> pd.Series:
        coder = load(path)
        return pd.Series([None if value is None else change(coder, value) for value in values], dtype=object)

    return F.pandas_udf(changed, "binary")(column)


def encode_bytes(text: Column, path: str) -> Column:
    """Token ids of ``text`` as little-endian unsigned 32-bit integers; null for null.

    ``path`` names the vocabulary, on every executor.  Special tokens in the
    text are ordinary text.
    """
    return _on_rows(ByteBpe.encode, path, text)


def decode_bytes(ids: Column, path: str) -> Column:
    """The UTF-8 bytes that ``ids``, as made by :func:`encode_bytes`, stand for; null for null."""
    return _on_rows(ByteBpe.decode, path, ids)
