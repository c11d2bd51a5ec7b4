"""Byte-pair encoding of many words at once through an index of pair occurrences.

The new words and marks of a batch are laid out one after another.  An index maps every
mergeable pair to all its positions.  The pairs are then merged in ascending
order of rank, each at all its positions together, and only the lists of the pairs
beside a merge change.  A merge can only make pairs of a higher rank, so no rank
comes twice and a piece of any length costs time in proportion to its merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

#: Splits a text into the pieces that are encoded separately; words, the most frequent, are tried first.
PIECES = regex.compile(r""" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pieces each process remembers the ids of, and the longest of them.
REMEMBERED, LONGEST_REMEMBERED = 1 << 20, 64
#: Letters of new pieces indexed together; a longer piece is indexed alone.
INDEXED_TOGETHER = 1 << 18
_PIECE_END, _MERGED = -1, -2
_END = b"\xff"  # a byte that UTF-8 doesn't use parts the pieces


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {chr(byte if byte in printable else next(others)): byte for byte in range(256)}


@lru_cache(1 << 16)
def _splits_alike(letter: str) -> bool:
    """Do ``PIECES`` and the tokenizers library class ``letter`` alike?  They know different versions of Unicode."""
    probe = f"a{letter}1{letter}!{letter} "
    return [probe[start:end] for _, (start, end) in _SPLITTER.pre_tokenize_str(probe)] == PIECES.findall(probe)


_SPLITTER = ByteLevel(add_prefix_space=False, use_regex=True)


def split_pieces(text: str) -> list[str]:
    """The pieces of ``text`` as the tokenizers library splits it."""
    if text.isascii() or all(map(_splits_alike, set(text))):
        return PIECES.findall(text)
    return [text[start:end] for _, (start, end) in _SPLITTER.pre_tokenize_str(text)]


class PairBpe:
    """Encoder and decoder for a byte-level vocabulary file of the tokenizers library."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, letters = stored["model"]["vocab"], _byte_letters()
        self.tokens = {number: bytes(map(letters.__getitem__, token)) for token, number in vocabulary.items()}
        self.byte_ids = np.array([vocabulary[letter] for letter in sorted(letters, key=letters.__getitem__)])
        self.ranks_before: defaultdict[int, dict[int, int]] = defaultdict(dict)  # by the right token, then the left one
        self.ranks_after: defaultdict[int, dict[int, int]] = defaultdict(dict)
        self.merges: list[tuple[int, int, int]] = []
        made: dict[int, int] = {}
        for rank, (left, right) in enumerate(stored["model"]["merges"]):
            pair, joined = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if any(token not in made and len(self.tokens[token]) > 1 for token in pair):
                raise ValueError(f"merge {rank} in {path} uses a token that only a later merge makes")
            self.ranks_before[pair[1]][pair[0]] = self.ranks_after[pair[0]][pair[1]] = made[joined] = rank
            self.merges.append((*pair, joined))
        byte_of = {int(number): byte for byte, number in enumerate(self.byte_ids)}
        self.byte_ids[_END[0]] = _PIECE_END
        self.byte_ranks = np.full((256, 256), -1, np.int64)
        for rank, (left, right, _) in enumerate(self.merges):
            if left in byte_of and right in byte_of:
                self.byte_ranks[byte_of[left], byte_of[right]] = rank
        self.byte_ranks[_END[0]] = self.byte_ranks[:, _END[0]] = -1
        special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.tokens |= {number: token.encode() for token, number in special.items()}
        self.special = {token: np.array([number], "<u4").tobytes() for token, number in special.items()}
        self.find_special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.known = dict(self.special)

    def _split(self, text: str) -> list[str]:
        """The pieces of ``text``, special tokens among them."""
        if self.find_special and self.find_special.search(text):
            return [piece for part in self.find_special.split(text) if part
                    for piece in ([part] if part in self.special else split_pieces(part))]
        return split_pieces(text)

    def encode_batch(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        split = list(map(self._split, texts))
        if len(self.known) > REMEMBERED:
            self.known = dict(self.special)
        fresh = list(set(chain.from_iterable(split)) - self.known.keys())
        for group in _groups(fresh):
            self.known.update(zip(group, self.encode_pieces(group), strict=True))
        encoded = [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        for piece in fresh:
            if len(piece) > LONGEST_REMEMBERED:
                del self.known[piece]
        return encoded

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, all merged together."""
        letters = np.frombuffer(b"".join([_END + piece.encode() for piece in pieces]) + _END, np.uint8)
        ranks = self.byte_ranks[letters[:-1], letters[1:]]
        order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0):]
        cuts = np.flatnonzero(np.diff(ranks[order], prepend=-1, append=-1)).tolist()
        places = order.tolist()
        positions = defaultdict(list, {int(ranks[places[start]]): places[start:end] for start, end in zip(cuts, cuts[1:], strict=False)})
        symbols = self.byte_ids[letters].tolist()
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        active = list(positions)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, joined = self.merges[rank]
            rank_before, rank_after = self.ranks_before[joined].get, self.ranks_after[joined].get
            for place in sorted(positions.pop(rank)):
                other = after[place]
                if symbols[place] != left or symbols[other] != right:
                    continue  # an earlier merge took one of the two
                symbols[place], symbols[other] = joined, _MERGED
                following, previous = after[other], before[place]
                after[place], before[following] = following, place
                for start, new in ((previous, rank_before(symbols[previous])), (place, rank_after(symbols[following]))):
                    if new is not None:
                        if new not in positions:
                            heapq.heappush(active, new)
                        positions[new].append(start)
        kept = np.array(symbols, np.int64)
        kept = kept[kept != _MERGED]
        ends, ids = np.flatnonzero(kept == _PIECE_END).tolist(), kept.astype("<u4")
        return [ids[start + 1:end].tobytes() for start, end in zip(ends, ends[1:], strict=False)]

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _groups(pieces: list[str]) -> Iterator[list[str]]:
    """``pieces`` in groups of bounded size."""
    start, size = 0, 0
    for place, piece in enumerate(pieces):
        size += len(piece)
        if size > INDEXED_TOGETHER and place > start:
            yield pieces[start:place]
            start, size = place, len(piece)
    if start < len(pieces):
        yield pieces[start:]


@lru_cache(2)
def load(path: str) -> PairBpe:
    return PairBpe(path)


def _on_batches(change: Callable[[PairBpe, list], list], path: str, column: Column, kind: str) -> Column:
    def changed(values: pd.Series) -> pd.Series:
        filled = values.notna().to_numpy()
        found = np.full(len(values), None, dtype=object)
        found[filled] = np.array([*change(load(path), values[filled].tolist()), None], dtype=object)[:-1]
        return pd.Series(found)

    return F.pandas_udf(changed, kind)(column)


def encode_text(text: Column, path: str) -> Column:
    """Token ids of ``text`` as little-endian unsigned 32-bit integers; null for null, none for an empty text.

    ``path`` names the vocabulary, on every executor.  Special tokens written in
    the text become their own ids.
    """
    return _on_batches(PairBpe.encode_batch, path, text, "binary")


def decode_text(ids: Column, path: str) -> Column:
    """The text that ``ids``, as made by :func:`encode_text`, stand for; null for null."""
    return _on_batches(lambda coder, rows: [coder.decode(row) for row in rows], path, ids, "string")
