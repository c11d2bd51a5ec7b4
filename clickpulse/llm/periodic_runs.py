"""Finds stretches of a text that repeat the same words over and over, and collapses them.

The words of a text build a suffix automaton, whose suffix links form a tree.  Every
word in turn is an access in a link-cut tree over it: the path from the word's
state to the root becomes one path and takes the word's position as its colour.
The paths that this breaks up still carry the position where their strings
occurred last.  If a string's last occurrence lies no further back than the string is
long, the two form a square, and string and distance together are all of a run
that ends here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_NONE = -1
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixTree:
    """The suffix automaton of a sequence; its links are kept as a link-cut tree of last occurrences."""

    def __init__(self, words: list[int]) -> None:
        self.length, self.link, self.prefixes = [0], [_NONE], []
        moves: list[dict[int, int]] = [{}]
        last = 0
        for word in words:
            state = self._add(moves, {}, self.length[last] + 1)
            place = last
            while place != _NONE and word not in moves[place]:
                moves[place][word] = state
                place = self.link[place]
            if place == _NONE:
                self.link[state] = 0
            else:
                target = moves[place][word]
                if self.length[target] != self.length[place] + 1:  # only its shorter strings end here too
                    shorter = self._add(moves, dict(moves[target]), self.length[place] + 1)
                    self.link[shorter], self.link[target] = self.link[target], shorter
                    while place != _NONE and moves[place].get(word) == target:
                        moves[place][word] = shorter
                        place = self.link[place]
                    target = shorter
                self.link[state] = target
            last = state
            self.prefixes.append(state)
        # every state starts as a path of its own; ``above`` leads up within a splay tree and from its root to the next path
        self.above, self.left, self.right = self.link, [_NONE] * len(self.link), [_NONE] * len(self.link)
        self.colour = [_NONE] * len(self.link)  # kept at the root of each splay tree

    def _add(self, moves: list[dict[int, int]], move: dict[int, int], length: int) -> int:
        moves.append(move)
        self.length.append(length)
        self.link.append(_NONE)
        return len(moves) - 1

    def _rotate(self, node: int, top: int, over: int) -> None:
        """Lift ``node`` over ``top``, which hangs below ``over``."""
        above, left, right = self.above, self.left, self.right
        if left[top] == node:
            inner = left[top] = right[node]
            right[node] = top
        else:
            inner = right[top] = left[node]
            left[node] = top
        if inner != _NONE:
            above[inner] = top
        above[top], above[node] = node, over
        if over != _NONE:
            if left[over] == top:
                left[over] = node
            elif right[over] == top:
                right[over] = node
            else:
                self.colour[node] = self.colour[top]
        else:
            self.colour[node] = self.colour[top]

    def _splay(self, node: int) -> None:
        """Make ``node`` the root of the splay tree that holds its path."""
        above, left, right = self.above, self.left, self.right
        while (top := above[node]) != _NONE and (left[top] == node or right[top] == node):
            over = above[top]
            if over != _NONE and (left[over] == top or right[over] == top):
                if (left[over] == top) == (left[top] == node):
                    self._rotate(top, over, above[over])
                else:
                    self._rotate(node, top, over)
                self._rotate(node, above[node], above[above[node]])
            else:
                self._rotate(node, top, over)

    def access(self, position: int) -> Iterator[tuple[int, int]]:
        """Colour the path of the prefix that ends at ``position``.

        Yields for each part with one colour that colour, the last occurrence of its
        strings, and the length of the longest of them.
        """
        node, below = self.prefixes[position], _NONE
        while node != _NONE:
            self._splay(node)
            colour, deeper = self.colour[node], self.right[node]
            if colour != _NONE:
                yield colour, self.length[node]
            if deeper != _NONE:
                self.colour[deeper] = colour
            self.right[node] = below
            node, below = self.above[node], node
        self.colour[below] = position


def runs_between(words: list[int], repeats: int, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of ``words``."""
    tree, found = SuffixTree(words), []
    for position in range(len(words)):
        for earlier, length in tree.access(position):
            period = position - earlier
            whole = length + period
            if (length >= (repeats - 1) * period and whole >= least
                    and (position + 1 == len(words) or words[position + 1] != words[position + 1 - period])):
                found.append((position - whole + 1, whole, period))
    return found


def stretches_to_search(words: np.ndarray, repeats: int) -> list[tuple[int, int]]:
    """Bounds of the parts of a text outside of which no run can lie, in order and apart.

    From its second period on, every pair of neighbours in a run has occurred at most
    a period before, and at least ``(repeats - 1) * period - 1`` such pairs follow
    each other.  Most texts have no such stretch.
    """
    pairs = words[:-1] * len(words) + words[1:]
    order = np.argsort(pairs, kind="stable")
    again = np.flatnonzero(pairs[order[1:]] == pairs[order[:-1]])
    back = np.full(len(pairs), len(words))
    back[order[again + 1]] = order[again + 1] - order[again]
    near = back < len(words)
    for _ in range(3):  # each pass only removes pairs that no run needs
        edges = np.flatnonzero(np.diff(near, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        longest = (ends - starts + 1) // (repeats - 1)
        near[near] = back[near] <= np.repeat(longest, ends - starts)
    edges = np.flatnonzero(np.diff(near, prepend=False, append=False))
    bounds: list[tuple[int, int]] = []
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        start, end = max(0, start - (end - start + 1) // (repeats - 1)), end + 1
        while bounds and bounds[-1][1] > start:
            start = min(start, bounds.pop()[0])
        bounds.append((start, end))
    return bounds


def collapse(text: str, repeats: int, least: int) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text by start and period, and its words without their repetitions."""
    words = text.encode().split()  # bytes: at ASCII white space only
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    runs = [] if len(words) < max(least, 2) else sorted(
        ((low + start, length, period) for low, high in stretches_to_search(ids, repeats)
         for start, length, period in runs_between(ids[low:high].tolist(), repeats, least)), key=lambda run: (run[0], run[2]))
    if runs:
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period:start + length] = True
        words = [words[place] for place in np.flatnonzero(~dropped)]
    return runs, b" ".join(words).decode()


def find_runs(text: Column, repeats: int = 4, least: int = 6) -> Column:
    """A struct of ``runs`` and ``collapsed`` for each text.

    A run is a stretch of words with a smallest period that fits into it at least
    ``repeats`` (3 or more) times, of ``least`` or more words, and that neither
    neighbour continues; words are parted by ASCII white space and compared exactly.
    ``runs`` lists ``start`` (the word's number from 0), ``length`` and ``period``, by
    start and period.  ``collapsed`` has the words joined by one space, without
    those that a run repeats.  A null or empty text has no words and no runs.
    """
    if repeats < 3:
        raise ValueError("a run repeats its period at least three times")

    def find(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for value in texts:
            found, rest = collapse(value.as_py() or "", repeats, least)
            runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
            collapsed.append(rest)
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return F.arrow_udf(find, "runs array<struct<start: long, length: long, period: long>>, collapsed string")(text)


def strongest_run(runs: Column) -> Column:
    """The run with the most repetitions, compared exactly; of equal ones the first, then the shortest period; null without any."""
    def order(one: Column, other: Column) -> Column:
        more = one["length"] * other["period"] - other["length"] * one["period"]
        return (F.when(more != 0, -F.signum(more)).when(one["start"] != other["start"], F.signum(one["start"] - other["start"]))
                .otherwise(F.signum(one["period"] - other["period"]))).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))
