"""Word and n-gram hashes of whole texts, computed on Arrow buffers without making a string per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; arrays of eight times this size are held meanwhile.
PIECE = 1 << 19
#: Texts whose shingles are worked out at a time.
TEXTS = 256
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.zeros(256, dtype=bool)
_GAP[[32, *range(9, 14)]] = True


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE, 2 * PIECE), _powers(_INVERSE, 2 * PIECE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _next_cut(data: np.ndarray, start: int, end: int) -> int:
    """The first white space at or after ``start``, else ``end``."""
    while start < end:
        found = np.flatnonzero(_GAP[data[start:min(start + 4096, end)]])
        if len(found):
            return start + int(found[0])
        start += 4096
    return end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each text among them.

    A word is a run of characters other than space, tab and the line breaks
    ``\\x0A-\\x0D``; A-Z count as a-z.  A null text has no words.  The words of text
    ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    position, last = int(offsets[0]), int(offsets[-1])
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    while position < last:
        end = _next_cut(data, min(position + PIECE, last), last)
        letters = _LOWER[data[position:end]]
        gap = _GAP[letters]
        fresh = np.zeros(len(letters) + 1, dtype=bool)  # a text starts here, so a word can't go on
        fresh[offsets[np.searchsorted(offsets, position):np.searchsorted(offsets, end, "right")] - position] = True
        before = np.concatenate(([True], gap[:-1])) | fresh[:-1]
        after = np.concatenate((gap[1:], [True])) | fresh[1:]
        first, final = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after)
        long = len(letters) > len(_POWERS)
        powers = _powers(_BASE, len(letters)) if long else _POWERS[:len(letters)]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((letters + np.uint64(1)) * powers, dtype=np.uint64)))
        inverses = _powers(_INVERSE, len(letters)) if long else _INVERSES
        hashes.append(mix((sums[final + 1] - sums[first]) * inverses[first]))
        starts.append(first + position)
        position = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has one shingle, all its words; without words it has none.
    """
    return [one for start in range(0, len(texts), TEXTS) for one in _shingle_sets(texts.slice(start, TEXTS), width)]


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    hashes, bounds = word_hashes(texts)
    scale = np.uint64(_BASE)
    windows = hashes[:max(0, len(hashes) - width + 1)].copy()
    for step in range(1, width):
        windows = windows * scale + hashes[step:step + len(windows)]
    windows = mix(windows)
    spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
    for start, end in spans:
        if end - start >= width:
            windows[start:end - width + 1].sort()
    fresh = np.concatenate(([True], windows[1:] != windows[:-1]))
    sets = []
    for start, end in spans:
        if end - start >= width:
            own = fresh[start:end - width + 1]
            own[0] = True  # the text before may have ended with the same shingle
            sets.append(windows[start:end - width + 1][own])
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for place in range(start, end):
                whole = whole * scale + hashes[place:place + 1]
            sets.append(mix(whole))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def set_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One signed hash for each set of shingles; 0 for an empty one."""
    sizes = np.array([len(one) for one in sets], np.int64)
    found, filled = np.zeros(len(sets), np.int64), np.flatnonzero(sizes)
    if len(filled):
        starts = np.cumsum(sizes[filled]) - sizes[filled]
        sums = np.add.reduceat(mix(np.concatenate(sets)), starts)
        found[filled] = mix(sums + sizes[filled].astype(np.uint64)).view(np.int64)
    return found
