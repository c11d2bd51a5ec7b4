"""Near-duplicate vectors, found by counting collisions on one-dimensional projections.

Vectors are sorted along many random projections.  Two vectors collide on one if
each lies in the window around the other.  Similar vectors collide on many
projections, others on few; a pair that collides often enough, by a count that
keeps the wanted share of true pairs, is compared exactly.

A window on a plain projection would hold a fixed share of all vectors, so each
projection is sorted within cells of random half-spaces.  There are more of them
the more vectors there are, which keeps the number of windows' members level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import acos, comb, log2, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.tables import stored

#: Vectors in a cell on average, and in each of the slices that a larger cell is cut into.
CELL_SIZE = 512
#: Half width of a window, in standard deviations of the distance of a pair at the threshold.
WINDOW = 2.0
_IN_WINDOW = 0.9545


@dataclass(frozen=True)
class Projections:
    """How many projections, half-spaces for each, and collisions a pair needs."""

    count: int
    halves: int
    collisions: int
    width: float

    @staticmethod
    def calibrated(vectors: int, cosine: float, recall: float) -> Projections:
        """The fewest projections with which a pair at ``cosine`` collides twice with probability ``recall``."""
        halves = min(40, max(0, round(log2(max(1, vectors) / CELL_SIZE))))
        chance = (1 - acos(cosine) / pi) ** halves * _IN_WINDOW
        count, collisions = 2, 2
        while sum(comb(count, k) * chance ** k * (1 - chance) ** (count - k) for k in range(collisions)) > 1 - recall:
            count += 1
        return Projections(count, halves, collisions, WINDOW * sqrt(2 - 2 * cosine))

    def cells_and_places(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector for each projection, and its place on it."""
        normals, lines = _directions(self.count, self.halves, units.shape[1])
        above = (units @ normals > 0).reshape(len(units), self.count, self.halves)
        cells = above @ (1 << np.arange(self.halves, dtype=np.int64))
        return cells * 65536 + units.shape[1], units @ lines  # vectors of other sizes never share a cell


@lru_cache(8)
def _directions(count: int, halves: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(size)
    return random.standard_normal((size, count * halves)), random.standard_normal((size, count))


def _units(vectors: list[np.ndarray]) -> np.ndarray:
    values = np.array(vectors, dtype=np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def window_pairs(places: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs at most ``width`` apart, once each."""
    order = np.argsort(places, kind="stable")
    ends = np.searchsorted(places[order], places[order] + width, "right")
    counts = ends - np.arange(len(places)) - 1
    left = np.repeat(np.arange(len(places)), counts)
    right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
    return order[left], order[right]


def link_near_vectors(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", cosine: float = 0.95,
                      recall: float = 0.999) -> DataFrame:
    """Links of each vector with others at a cosine of at least ``cosine``.

    Returns for each row of ``vectors`` its ``key``, ``n_links`` (other rows
    linked with it), ``component_id`` (the smallest key that can be reached over
    links, itself included) and ``kept`` (it is that key).  No pair below
    ``cosine`` is linked; of pairs at it, ``recall`` are found, of closer ones
    more.  Vectors that are null or zero, or have a component that is null or not
    finite, and rows without key link with nothing.  Equal vectors are compared
    as one.
    """
    number = "<f4" if "float" in vectors.schema[vector].dataType.simpleString() else "<f8"
    kind = vectors.schema[key].dataType.simpleString()
    usable = F.coalesce(F.forall(vector, lambda value: value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
                        & F.exists(vector, lambda value: value != 0), F.lit(False)) & F.col(key).isNotNull()
    rows = stored(vectors.select(F.col(key).alias("id"), F.when(usable, F.col(vector)).alias("vector")), "vectors")
    distinct = rows.filter("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    distinct = stored(distinct, "distinct-vectors")
    plan = Projections.calibrated(distinct.count(), cosine, recall)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                cells, places = plan.cells_and_places(_units(list(same["vector"])))
                yield pd.DataFrame({"id": same["id"].to_numpy(), "n": same["n"].to_numpy(), "cells": list(cells),
                                    "data": [one.astype(number).tobytes() for one in same["vector"]],
                                    "codes": [one.tobytes() for one in cells], "places": [one.tobytes() for one in places]})

    projected = stored(distinct.mapInPandas(
        project, f"id {kind}, n long, cells array<long>, data binary, codes binary, places binary"), "projected-vectors")
    placed = projected.select("id", F.posexplode("cells").alias("line", "cell"))
    sizes = placed.groupBy("line", "cell").agg(F.ceil(F.count("*") / (2 * CELL_SIZE)).cast("int").alias("slices"), F.count("*").alias("size"))
    own, every = F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"), F.sequence(F.lit(0), F.col("slices") - 1)
    tiles = F.transform(every, lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    met = (placed.join(sizes.filter("size > 1"), ["line", "cell"]).select("line", "cell", "id", own.alias("slice"), F.explode(tiles).alias("tile"))
           .join(projected.drop("cells"), "id"))

    def link(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        line, tile = int(group[0]), group[2]
        codes = np.array([np.frombuffer(one, np.int64) for one in rows["codes"]])
        places = np.array([np.frombuffer(one, np.float64) for one in rows["places"]])
        left, right = window_pairs(places[:, line], plan.width)
        if tile["a"] != tile["b"]:
            slices = rows["slice"].to_numpy()
            across = slices[left] != slices[right]
            left, right = left[across], right[across]
        chosen = []
        for start in range(0, len(left), 1 << 16):
            one, other = left[start:start + (1 << 16)], right[start:start + (1 << 16)]
            hits = (codes[one] == codes[other]) & (np.abs(places[one] - places[other]) <= plan.width)
            # a pair is compared where it first collides, so each is counted once
            chosen.append(start + np.flatnonzero((hits.sum(axis=1) >= plan.collisions) & (hits.argmax(axis=1) == line)))
        chosen = np.concatenate(chosen) if chosen else np.empty(0, np.int64)
        left, right = left[chosen], right[chosen]
        units = _units([np.frombuffer(one, number) for one in rows["data"]])
        near = np.concatenate([np.einsum("ij,ij->i", units[left[start:start + (1 << 16)]], units[right[start:start + (1 << 16)]]) >= cosine
                               for start in range(0, len(left), 1 << 16)] or [np.empty(0, bool)])
        left, right = left[near], right[near]
        weights = rows["n"].to_numpy()
        links = np.bincount(left, weights[right], len(rows)) + np.bincount(right, weights[left], len(rows))
        order = np.argsort(rows["id"].to_numpy(), kind="stable")
        rank = np.empty(len(rows), np.int64)
        rank[order] = np.arange(len(rows))
        head, before = rank.copy(), None
        while before is None or (head != before).any():  # the smallest id reached within this group
            before = head.copy()
            np.minimum.at(head, left, before[right])
            np.minimum.at(head, right, before[left])
        linked = np.flatnonzero(links)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64), "head": ids[order[head[linked]]]})

    found = stored(met.groupBy("line", "cell", "tile").applyInPandas(link, f"id {kind}, links long, head {kind}"), "vector-links")
    groups = (distinct.select("vector", F.col("id").alias("first"), "n")
              .join(found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
              .join(connected_components(found.select("id", "head")).withColumnRenamed("node", "first"), "first", "left")
              .select("vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "first").alias("component")))
    return (rows.join(groups, "vector", "left")
            .select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))
