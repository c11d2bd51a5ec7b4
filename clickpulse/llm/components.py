"""Connected components of links between rows, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.tables import stored


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: ``node`` and ``component``.

    ``links`` has two columns of ids.  Each round points the larger neighbours of
    every id at its smallest neighbour, then does the same for the smaller
    ones; the number of links never grows, and after a few rounds, about the
    logarithm of the longest chain, every id points at its component.  Ids that
    link only with themselves and links with a null are left out; an id that
    begins a component is not listed.
    """
    first, second = links.columns
    edges = (links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("component"))
             .filter(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("node") != F.col("component"))).distinct())
    edges = stored(edges, "links")
    before, now = None, _fingerprint(edges)
    while now != before:
        both = edges.select("node", F.col("component").alias("other")).union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (both.filter("other > node").join(least, "node")
                 .select(F.col("other").alias("node"), F.least("least", "node").alias("component")).distinct())
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("component")),
                              F.struct(F.col("component").alias("node"), F.col("least").alias("component")))).alias("edge")
        ).select("edge.*").filter("node != component").distinct()
        edges = stored(small, "links")
        before, now = now, _fingerprint(edges)
    return edges
