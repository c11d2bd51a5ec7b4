"""Finds texts whose sets of five-word shingles are alike, exactly, with prefix trees.

The sets, in one global order of shingles, are stored in a tree in which sets with
the same beginning share a path.  One walk per set works out its overlap with
shared paths once, and leaves a subtree as soon as the lengths that remain cannot
reach the similarity asked for.

Texts are brought together for that in three steps.  First, the beginnings of all sets
are compared, where similar sets must agree in several places; that settles most
texts.  The shingles of the others are put in order of frequency, the rarest first, and
those of one text alone are dropped, with texts that have too many of them.  Texts with one of their four lowest shingle
hashes in common then meet in a tree.  Last, all that share any shingle of the
beginnings where partners must agree, and are not yet connected, meet in trees too,
so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.hashing import set_hashes, shingle_sets
from clickpulse.llm.tables import stored
from clickpulse.llm.url_filter import bloom_filter, may_contain

#: Shingles counted by one task, and sets put together by one.
SHINGLES_TOGETHER, SETS_TOGETHER = 1 << 21, 1 << 14
#: Texts packed at a time; copies among them are sent once.
TEXTS_PACKED = 2048
#: Similar sets agree in this share of their shingles, times the similarity, at their beginnings.
AGREEMENT = 12
#: Texts that one tree holds at most, twice that where two slices of a group meet.
TREE_TEXTS = 512
#: Lowest hashes by which most partners meet.
MEETINGS = 4
#: Texts with more than one in so many copies are looked up apart.
HOT_SHARE = 1000
_HASH, _SIGN = np.uint64((1 << 56) - 1), np.uint64(1 << 63)
_PACKED = "sets binary, sizes binary, counts binary, shingles binary"
_COLUMNS = ["sets", "sizes", "counts", "shingles"]


def _beginning(size: int, percent: int, agreed: int = 1) -> int:
    """How many of the first shingles of a set hold the first ``agreed`` that it shares with any partner."""
    return size - (percent * size + 99) // 100 + agreed


class PrefixTree:
    """Sets of sorted ranks in a tree; sets that begin alike share a path."""

    def __init__(self, sets: list[np.ndarray], sizes: list[int], percent: int, early: int = 0) -> None:
        """``sets`` must be sorted as sequences.

        ``sizes`` may count members that a set shares with no other and that
        ``sets`` leaves out.  Pairs that share a rank below ``early`` are not linked.
        """
        self.sets, self.sizes, self.percent, self.early = sets, sizes, percent, early
        self.parent = list(range(len(sets)))
        self.root = self._build()

    def _build(self) -> dict:
        top: dict = {}
        todo = [(top, 0, len(self.sets), 0)]
        while todo:
            node, low, high, depth = todo.pop()
            first, last = self.sets[low], self.sets[high - 1]
            shared = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:shared] != last[depth:shared])
            end = depth + int(differ[0]) if len(differ) else shared
            sizes = self.sizes[low:high]
            node |= {"low": low, "high": high, "path": first[depth:end], "least": min(sizes), "most": max(sizes),
                     "left": max(map(len, self.sets[low:high])) - end, "joined": high - low == 1, "leaves": [], "below": []}
            start = low
            while start < high and len(self.sets[start]) == end:  # sets that end here come first
                node["leaves"].append(start)
                start += 1
            while start < high:
                stop, token = start + 1, self.sets[start][end]
                while stop < high and self.sets[stop][end] == token:
                    stop += 1
                node["below"].append(child := {})
                todo.append((child, start, stop, end))
                start = stop
        return top

    def find(self, place: int) -> int:
        while self.parent[place] != place:
            self.parent[place] = place = self.parent[self.parent[place]]
        return place

    def join(self, one: int, other: int) -> None:
        one, other = self.find(one), self.find(other)
        self.parent[max(one, other)] = min(one, other)

    def _is_joined(self, node: dict) -> bool:
        """Are all sets under ``node`` known to be connected?"""
        if not node["joined"] and all(child["joined"] for child in node["below"]):
            members = node["leaves"] + [child["low"] for child in node["below"]]
            node["joined"] = len({self.find(place) for place in members}) == 1
        return node["joined"]

    def link(self, place: int) -> None:
        """Join set ``place`` with every earlier set that is similar enough, unless they are connected."""
        wanted, size, percent = self.sets[place], self.sizes[place], self.percent
        todo = [(self.root, 0, 0)]  # node, members shared so far, members of the set passed so far
        while todo:
            node, overlap, passed = todo.pop()
            if (node["low"] >= place or 100 * node["most"] < percent * size or 100 * size < percent * node["least"]
                    or self._is_joined(node) and self.find(node["low"]) == self.find(place)):
                continue
            path = node["path"]
            if len(path) and len(wanted):
                places = wanted.searchsorted(path)
                found = wanted.take(places, mode="clip") == path
                if self.early and path[0] < self.early and (path[found] < self.early).any():
                    continue
                overlap += int(np.count_nonzero(found))
                passed = int(places[-1]) + int(found[-1])
            possible = overlap + min(len(wanted) - passed, node["left"])
            if (100 + percent) * possible < percent * (size + node["least"]):
                continue
            for leaf in node["leaves"]:
                if leaf < place and (100 + percent) * overlap >= percent * (size + self.sizes[leaf]):
                    self.join(leaf, place)
            todo += [(child, overlap, passed) for child in node["below"]]


def link_sets(ids: list, sets: list[np.ndarray], sizes: list[int], groups: list, percent: int,
              key: np.uint64 = np.uint64(0)) -> list[tuple]:
    """(id, id) pairs that connect all similar sets; sets with equal ``groups`` count as connected.

    ``sizes`` may count shingles of one set alone, which ``sets`` leaves out.  Pairs that
    share a shingle before ``key`` are left to another call.  In the tree, shingles
    before ``key`` come first, then those that most sets have, so that similar sets
    share long paths; a shingle that one set has is left out.
    """
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    early = values < key
    ranks = np.empty(len(values), np.int32)
    ranks[np.lexsort((-counts, ~early))] = np.arange(len(values))
    parts = np.split(inverse, np.cumsum([len(one) for one in sets])[:-1])
    ranked = [np.sort(ranks[part[counts[part] > 1]]) for part in parts]
    order = sorted(range(len(sets)), key=lambda place: ranked[place].astype(">i4").tobytes())
    tree = PrefixTree([ranked[place] for place in order], [sizes[place] for place in order], percent, int(early.sum()))
    first: dict = {}
    for place, original in enumerate(order):
        tree.join(first.setdefault(groups[original], place), place)
    for place in range(len(order)):
        tree.link(place)
    heads: dict[int, object] = {}
    for place, original in enumerate(order):
        root = tree.find(place)
        heads[root] = min(heads.get(root, ids[original]), ids[original])
    return [(ids[original], heads[tree.find(place)]) for place, original in enumerate(order)
            if ids[original] != heads[tree.find(place)]]


def _pack(names: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray],
          place_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> list[tuple[int, bytes, bytes, bytes, bytes]]:
    """For each place that ``place_of`` names for (set, shingle): the sets there, their sizes, how many shingles each has there, and these."""
    filled = [place for place, one in enumerate(sets) if len(one)]
    if not filled:
        return []
    names, sizes, lengths = names[filled], sizes[filled].astype("<i4"), [len(sets[place]) for place in filled]
    shingles, owners = np.concatenate([sets[place] for place in filled]), np.repeat(np.arange(len(filled), dtype=np.int32), lengths)
    places = place_of(names[owners], shingles)
    order = np.argsort(places, kind="stable")
    places, shingles, owners = places[order].astype(np.int64), shingles[order], owners[order]
    edges = np.flatnonzero(np.diff(places, prepend=-1, append=-1))
    rows = []
    for start, end in zip(edges, edges[1:], strict=False):
        own = owners[start:end]  # in order
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        rows.append((int(places[start]), names[own[starts]].tobytes(), sizes[own[starts]].tobytes(), np.diff(starts, append=len(own)).astype("<i4").tobytes(),
                     shingles[start:end].tobytes()))
    return rows


def _unpack(rows: pd.DataFrame) -> list[np.ndarray]:
    """The sets, their sizes, their numbers of shingles here and these shingles, of packed rows one after another."""
    return [np.frombuffer(b"".join(rows[name]), kind) for name, kind in zip(_COLUMNS, (np.int64, "<i4", "<i4", np.uint64), strict=True)]


def _shared_shingles(texts: DataFrame, width: int, total: int, n_sets: int, percent: int | None = None,
                     wanted: np.ndarray | None = None) -> DataFrame:
    """For each set of the ``texts`` (one column) the shingles that others have too.

    With ``percent``, only the beginnings of the sets are looked at.  ``wanted`` is a
    Bloom filter of the sets to look at, by hash; it saves sending texts to be joined
    with a list of sets, and the few others that it lets through do no harm.
    ``total`` and ``n_sets`` say how many shingles and sets to expect.

    Returns ``id`` (the hash of the set), ``size`` (how many shingles it has in all) and
    ``shingles`` in the global order: by frequency, then hash.  A shingle's highest byte
    tells its frequency.
    """
    regions, buckets = total // SHINGLES_TOGETHER + 1, n_sets // SETS_TOGETHER + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PACKED):
                sets = shingle_sets(batch.column(0).slice(start, TEXTS_PACKED), width)
                names, chosen = np.unique(set_hashes(sets), return_index=True)
                sizes = np.array([len(one) for one in sets])
                if percent:
                    sets = [one[:_beginning(len(one), percent, -(-len(one) // AGREEMENT))] for one in sets]
                if wanted is not None:
                    passed = may_contain(wanted, names)
                    names, chosen = names[passed], chosen[passed]
                rows = _pack(names, sizes[chosen], [sets[place] for place in chosen], lambda _, shingles: ((shingles & _HASH) % np.uint64(regions)).astype(np.min_scalar_type(regions)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)],
                                                     ["region", *_COLUMNS])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        names, sizes, counts, shingles = _unpack(rows)
        names, first = np.unique(names, return_index=True)  # copies count once
        starts = np.cumsum(counts) - counts
        sets = [shingles[start:start + length] & _HASH for start, length in zip(starts[first], counts[first], strict=True)]
        values, inverse, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        tagged = values | (np.minimum(255, 8 * np.log2(times)).astype(np.uint64) << np.uint64(56))
        parts = np.split(inverse, np.cumsum(counts[first])[:-1])
        shared = [tagged[part[times[part] > 1]] for part in parts]
        return pd.DataFrame(_pack(names, sizes[first], shared, lambda owners, _: owners.view(np.uint64) % np.uint64(buckets)),
                            columns=["bucket", *_COLUMNS])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        names, sizes, counts, shingles = _unpack(rows)
        owners, sizes = np.repeat(names, counts), np.repeat(sizes, counts)
        order = np.lexsort((shingles, owners))
        owners, sizes, shingles = owners[order], sizes[order], shingles[order]
        edges = np.flatnonzero(np.concatenate(([True], owners[1:] != owners[:-1], [True])))
        return pd.DataFrame({"id": owners[edges[:-1]], "size": sizes[edges[:-1]],
                             "shingles": [shingles[start:end].tobytes() for start, end in zip(edges, edges[1:], strict=False)]})

    return (texts.mapInArrow(pack, f"region long, {_PACKED}").groupBy("region").applyInPandas(count, f"bucket long, {_PACKED}")
            .groupBy("bucket").applyInPandas(gather, "id long, size long, shingles binary"))


def _profile(text: Column, width: int) -> Column:
    def profile(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        return pa.StructArray.from_arrays([pa.array([len(one) for one in sets], pa.int64()),
                                           pa.array(set_hashes(sets))], ["n_shingles", "set"])

    return F.arrow_udf(profile, "n_shingles long, set long")(text)


def _keys(shingles: Column, size: Column, percent: int, lowest: int | None) -> Column:
    """Shingles by which a set meets others: the ``lowest`` by hash, or all among which partners must share one."""
    def keys(values: pa.Array, sizes: pa.Array) -> pa.Array:
        chosen = []
        for value, size in zip(values, sizes.to_pylist(), strict=True):
            one = np.frombuffer(value.as_py(), np.uint64)
            alone = size - len(one)  # these come first, and no partner has them
            one = np.sort(one & _HASH)[:lowest] if lowest else one[:max(0, _beginning(size, percent) - alone)]
            chosen.append((one ^ _SIGN).view(np.int64))  # signed numbers in the same order
        return pa.array(chosen, pa.list_(pa.int64()))

    return F.arrow_udf(keys, "array<long>")(shingles, size)


def _meet(sets: DataFrame, percent: int, lowest: int | None) -> DataFrame:
    """Links found in the trees of sets that share a key; ``sets`` has ``id``, ``size``, ``component`` and ``shingles``.

    Keys whose sets are all connected need no tree, and all keys with the same first
    set, the head, have one tree together, so that a set is not sent once for every
    key.  Large groups are cut into slices: in the first meeting each gets the
    head, in the last every two slices meet.
    """
    keyed = sets.select("id", "component", F.explode(_keys(F.col("shingles"), F.col("size"), percent, lowest)).alias("key"))
    heads = (keyed.groupBy("key").agg(F.min("id").alias("head"), F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("key", "head"))
    member = stored(keyed.join(heads, "key").groupBy("head", "id").agg(F.min("key").alias("key")), "meetings")
    trees = member.groupBy("head").agg(F.min("key").alias("key"), F.ceil(F.count("*") / TREE_TEXTS).cast("int").alias("slices"))
    member = member.drop("key").join(trees, "head")
    own = F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")
    every = F.sequence(F.lit(0), F.col("slices") - 1)
    if lowest:
        tiles = F.when(F.col("id") == F.col("head"), F.transform(every, lambda other: F.struct(other.alias("a"), other.alias("b"))))
        tiles = tiles.otherwise(F.array(F.struct(own.alias("a"), own.alias("b"))))
    else:
        tiles = F.transform(every, lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        key = np.uint64(0) if lowest else rows["key"].to_numpy()[:1].view(np.uint64)[0] ^ _SIGN
        found = link_sets(rows["id"].tolist(), [np.frombuffer(one, np.uint64) for one in rows["shingles"]],
                          rows["size"].tolist(), rows["component"].tolist(), percent, key)
        return pd.DataFrame(found, columns=["id", "other"])

    # members grow with the texts; merging plans the same join for them at every size
    return (member.select("head", "key", "id", F.explode(tiles).alias("tile")).join(sets.hint("merge"), "id")
            .groupBy("head", "tile").applyInPandas(link, "id long, other long"))


def link_similar_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of texts connected by a Jaccard similarity of at least ``percent`` per cent.

    Returns for each row of ``docs`` its ``key``, ``n_shingles`` (distinct
    ``width``-word shingles; a shorter text has one) and ``component_id``, the
    smallest key that can be reached over similar texts, itself included.  Texts
    without words, also null ones, are similar to nothing.  Rows that repeat a key
    are linked by each of their texts; a row without key has no component.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    profiles = stored(docs.select("id", _profile(F.col("text"), width).alias("found")).select("id", "found.*"), "shingle-profiles")
    n_rows, total = profiles.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    classes = (profiles.filter("n_shingles > 0 AND id IS NOT NULL").groupBy("set", "n_shingles")
               .agg(F.min("id").alias("first"), F.count("*").alias("copies")))

    known_texts = docs.filter("id IS NOT NULL").select("text")
    beginnings = total * (100 - percent) // 100 + total // AGREEMENT
    agreeing = _shared_shingles(known_texts, width, beginnings, n_rows, percent)
    shared = F.length("shingles") / 8
    promising = stored(agreeing.filter(100 * AGREEMENT * shared >= percent * F.col("size")).select("id", "size"), "promising-sets")
    n_sets, left = promising.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    sets = _shared_shingles(known_texts, width, left, n_sets, wanted=bloom_filter(promising, F.col("id")))
    sets = stored(sets.filter(100 * shared >= percent * F.col("size")), "shingle-sets")

    links = stored(_meet(sets.withColumn("component", F.col("id")), percent, MEETINGS), "first-links")
    known = connected_components(links)
    grouped = (sets.join(known.withColumnRenamed("node", "id"), "id", "left")
               .select("id", "size", F.coalesce("component", "id").alias("component"), "shingles"))
    found = connected_components(known.union(_meet(grouped, percent, None)))
    nodes = found.union(found.select("component", "component").distinct()).withColumnRenamed("node", "set")
    firsts = nodes.join(classes, "set").groupBy("component").agg(F.min("first").alias("head"))
    heads = (classes.join(nodes.join(firsts, "component").select("set", "head"), "set", "left").filter("copies > 1 OR head IS NOT NULL")
             .select("set", "n_shingles", F.coalesce("head", "first").alias("head"), "copies"))
    return _with_heads(profiles, stored(heads, "shared-texts"), n_rows).select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("head", "id")).alias("component_id"))


def _with_heads(profiles: DataFrame, heads: DataFrame, n_rows: int) -> DataFrame:
    """``profiles`` with the ``head`` of their set, if any.

    The few sets that hold a large share of all rows, fewer than ``HOT_SHARE``, are sent
    to every task; their rows, and those without words, are then dealt out by id.
    """
    is_hot = HOT_SHARE * F.col("copies") > n_rows
    hot = heads.filter(is_hot).select("set", "n_shingles", F.col("head").alias("hot_head"))
    dealt = (profiles.join(F.broadcast(hot), ["set", "n_shingles"], "left")
             .withColumn("settled", F.col("hot_head").isNotNull() | (F.col("n_shingles") == 0))
             .select("id", "n_shingles", "hot_head", F.when(F.col("settled"), F.xxhash64("id")).otherwise(F.col("set")).alias("set"),
                     F.when(~F.col("settled"), F.col("n_shingles")).alias("size")))
    others = heads.filter(~is_hot).select("set", F.col("n_shingles").alias("size"), "head")
    return dealt.join(others, ["set", "size"], "left").select("id", "n_shingles", F.coalesce("hot_head", "head").alias("head"))
