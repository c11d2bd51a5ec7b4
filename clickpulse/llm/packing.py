"""Packs tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are first cut into full windows.  The rest is
packed best fit decreasing: from the longest piece to the shortest, each goes into
the open sequence that it leaves the least room in, which a segment tree over the
remaining room finds in a few steps.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clickpulse.llm.tables import stored

#: Pieces packed together by one call; their last sequences are the only loosely filled ones.
PIECES_TOGETHER = 4096
#: Words each process remembers the ids of.
REMEMBERED = 1 << 20
#: Letters before this one have one lower-case form and no other spelling.
WESTERN_END = 0x130
_PUNCTUATION = b".,;:!?*#$%&|"


class WordTokenizer:
    """Ids of whole texts from a tokenizer that splits at white space and drops it.

    Words are looked up one by one and remembered: the library then sees each
    word once and not each text.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.word = lru_cache(remembered)(self._word)
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.normalize, self.tokenize = self.tokenizer.normalizer.normalize_str, self.tokenizer.model.tokenize
        self.western = {point: self.byte_level.pre_tokenize_str(chr(point))[0][0] for point in range(0x80, WESTERN_END)}

    def _ends_in_letter(self, word: str) -> bool:
        """Is the last character a letter, also once it is normalised, which splits marks off some letters?"""
        return word[-1:].isalpha() and (word[-1] < chr(WESTERN_END) or self.normalize(word)[-1:].isalpha())

    def _word(self, word: bytes) -> bytes:
        core = word.rstrip(_PUNCTUATION)
        if len(core) < len(word) and (core[-1:].isalpha() or self._ends_in_letter(core.decode())):  # no token spans a letter and such a mark
            return self.word(core) + self.word(word[len(core):])
        if word.isalpha():  # bytes: a-z alone, which the tokenizer's own steps leave as they are
            return self._model_ids(word.decode())
        text = word.decode()
        if text.isalpha() and ord(max(text)) < WESTERN_END:  # normalising only lower-cases these
            return self._model_ids(text.lower().translate(self.western))
        plain = self.normalize(text)
        if plain.isalpha():
            return self._model_ids(self.byte_level.pre_tokenize_str(plain)[0][0])
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _model_ids(self, piece: str) -> bytes:
        ids = [token.id for token in self.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        data = text.encode()
        if b"<|" in data:  # special tokens are told apart by case
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.word, data.lower().split()))


@lru_cache(2)
def load(path: str, remembered: int = REMEMBERED) -> WordTokenizer:
    return WordTokenizer(path, remembered)


class OpenSequences:
    """Open sequences by remaining room, in a segment tree that counts them."""

    def __init__(self, length: int) -> None:
        self.width = 1 << length.bit_length()
        self.counts = [0] * (2 * self.width)
        self.ids: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self.ids[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room of at least ``needed``."""
        node = needed + self.width
        while not self.counts[node]:  # up, to the first subtree on the right that holds one
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.width
        self._count(room, -1)
        return self.ids[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece; no sequence holds more than ``size``."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, tree = 0, OpenSequences(size)
    for place in np.argsort(-lengths, kind="stable"):
        length = int(lengths[place])
        found = tree.take_tightest(length)
        if found is None:
            found, opened = (opened, size), opened + 1
        sequences[place], room = found
        offsets[place] = size - room
        if room > length:
            tree.add(found[0], room - length)
    return sequences, offsets


def pack_documents(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id", size: int = 2048,
                   end_id: int = 1, remembered: int = REMEMBERED) -> DataFrame:
    """Pieces of ``docs`` in sequences of at most ``size`` tokens, one row for each piece.

    Every row of ``docs`` gives its text's ids by the tokenizer in ``path``, then
    ``end_id``; a null or empty text gives ``end_id`` alone.  Returns ``key``,
    ``start`` (ids of the document before the piece), ``length``, ``ids`` (little-
    endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset``, where the piece starts in its sequence.  Fewer ``remembered`` words take
    less memory and more time, and give the same ids.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, end = load(path, remembered), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for name, words in zip(batch["key"], batch["text"], strict=True):
                ids = coder.encode(words or "") + end
                rows += [(name, start // 4, ids[start:start + 4 * size], len(ids) // 4)
                         for start in range(0, len(ids), 4 * size)]
            yield pd.DataFrame(rows, columns=["key", "start", "ids", "doc_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    pieces = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                    .mapInPandas(cut, f"key {kind}, start long, ids binary, doc_tokens long")
                    .withColumn("piece", F.monotonically_increasing_id()), "pieces")
    lengths = pieces.select("piece", (F.length("ids") / 4).cast("long").alias("length"))
    return place_pieces(lengths, size).join(pieces, "piece").select(
        F.col("key").alias(key), "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` (``piece`` and ``length``) with ``sequence_id`` and ``offset``."""
    groups = max(1, -(-pieces.count() // PIECES_TOGETHER))

    def pack(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("piece", ignore_index=True)
        sequences, offsets = best_fit_decreasing(rows["length"].to_numpy(), size)
        return rows[["piece", "length"]].assign(sequence_id=key[0] * (1 << 32) + sequences, offset=offsets)

    return (pieces.withColumn("together", F.pmod(F.xxhash64("piece"), F.lit(groups)))
            .groupBy("together").applyInPandas(pack, "piece long, length long, sequence_id long, offset long"))
