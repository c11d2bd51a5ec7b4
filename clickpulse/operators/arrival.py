"""Running totals in arrival order, per key, without putting a hot key in one task.

Several jobs need, for every row, an aggregate over all earlier rows of its
key in ``seq`` order: the product and session changelogs (running totals after
each event), the event-time watermark (greatest time seen so far, over all
rows) and out-of-order detection (greatest earlier counts).  A plain
``Window.partitionBy(key).orderBy(seq)`` sorts each key in a single task, so
one product holding a third of the events would hold a third of the data in
one task.

Instead the seq axis is cut into contiguous blocks of bounded size:

1. a window partitioned by (key, block) gives each row its running value
   inside its block and the value just before it -- the one full shuffle;
2. an aggregate by (key, block), combined map-side, gives the block totals;
   a window over blocks partitioned by key turns them into the exclusive
   prefix of earlier blocks (a key has at most ``max_blocks`` such rows);
3. the prefix is joined back on (key, block) -- the rows are already
   clustered that way, so only the small prefix side moves -- and combined
   with the in-block values.

Every aggregate used here is associative (max, min, count, sum with a
non-NULL counter), so the result equals a sequential scan.  Keys are compared
NULL-safely: a NULL key is a group of its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1 << 20
MAX_BLOCKS = 1 << 16
SAMPLE_PER_BLOCK = 64
KINDS = ("max", "min", "count", "sum")


@dataclass(frozen=True)
class Running:
    """One running aggregate: output ``name``, ``kind`` and the per-row input value.

    ``count`` adds a non-NULL integer per row; ``sum`` adds a nullable double and
    stays NULL until a non-NULL value has been added, like SQL SUM.
    """

    name: str
    kind: str
    value: Column

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}")


def seq_blocks(rows: DataFrame, order: str = "seq", rows_per_block: int = ROWS_PER_BLOCK,
               max_blocks: int = MAX_BLOCKS) -> Column:
    """A block number for each row: consecutive ranges of ``order`` with about equally many rows.

    There are about count / rows_per_block blocks, never more than ``max_blocks``.  Their
    borders are percentiles of a random sample of ``SAMPLE_PER_BLOCK`` positions a block, so
    bursts, gaps and far-off positions leave the blocks even.  The sample only places the
    borders: every row gets a block.  A row's block is found by bisection.
    """
    count = rows.count()
    blocks = max(1, min(max_blocks, math.ceil(count / rows_per_block)))
    if blocks == 1:
        return F.lit(0).cast("long")
    share = min(1.0, blocks * SAMPLE_PER_BLOCK / count)
    sample = rows.select(order) if share == 1.0 else rows.select(order).sample(share, seed=1)
    shares = [i / blocks for i in range(1, blocks)]
    found = sample.agg(F.percentile_approx(order, shares, 4 * blocks + 10_000).alias("borders")).first()["borders"]
    borders = sorted(set(found or []))
    if not borders:
        return F.lit(0).cast("long")
    steps = [1 << bit for bit in reversed(range(len(borders).bit_length()))]
    table = ",".join(map(str, borders))
    # how many borders are at or before the row: add each power of two that stays within them
    return F.expr(f"""aggregate(array({",".join(map(str, steps))}), 0L, (passed, step) ->
        if(coalesce(get(from_json('[{table}]', 'array<bigint>'), int(passed + step - 1)) <= `{order}`, false), passed + step, passed))""")


def _combine(kind: str, a: Column, b: Column) -> Column:
    if kind == "max":
        return F.greatest(a, b)
    if kind == "min":
        return F.least(a, b)
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def _agg(kind: str, col: Column) -> Column:
    return {"max": F.max, "min": F.min}.get(kind, F.sum)(col)


def running_totals(rows: DataFrame, keys: list[str], specs: list[Running], order: str = "seq",
                   initial: DataFrame | None = None, block: Column | None = None,
                   rows_per_block: int = ROWS_PER_BLOCK, max_blocks: int = MAX_BLOCKS,
                   carry: list[str] = ()) -> DataFrame:
    """Per row: each spec's value over the key's rows up to and including it (``name``)
    and over the rows strictly before it (``name__before``), plus ``_changed``.

    ``_changed`` is true when any running value differs from the one just
    before the row (NULL-safe), and always on a key's first row when the key
    has no ``initial`` state.  ``initial`` optionally gives per-key starting
    values (columns ``keys`` + spec names), e.g. totals carried over from
    earlier micro-batches.  Output columns: ``keys``, ``order``, the ``carry``
    columns passed through unchanged, the specs, the ``__before`` values and
    ``_changed``; one row per input row.
    """
    gk: list[str] = []
    base = [order, *carry]
    for i, k in enumerate(keys):
        base += [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_k{i}"), F.col(k).isNull().alias(f"_z{i}"),
                 F.col(k).alias(k)]
        gk += [f"_k{i}", f"_z{i}"]
    for s in specs:
        base.append(s.value.alias(f"_x_{s.name}"))
        if s.kind == "sum":
            base.append(F.when(s.value.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias(f"_x_{s.name}__nn"))
    prepared = rows.select(*base)
    if block is None:
        block = seq_blocks(prepared, order, rows_per_block, max_blocks)
    prepared = prepared.withColumn("_b", block)

    # the aggregates carried per spec: (column name, kind); a sum also counts its non-NULL inputs
    carried: list[tuple[str, str]] = []
    for s in specs:
        carried.append((s.name, s.kind))
        if s.kind == "sum":
            carried.append((f"{s.name}__nn", "count"))

    w = Window.partitionBy(*gk, "_b").orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    win_cols = [F.row_number().over(w).alias("_rn")]
    for name, kind in carried:
        x = F.col(f"_x_{name}")
        win_cols += [_agg(kind, x).over(upto).alias(f"_u_{name}"),
                     _agg(kind, x).over(before).alias(f"_p_{name}")]
    # the only full shuffle: rows clustered by (key, block) and sorted by seq inside each block
    windowed = prepared.select(*gk, *keys, order, *carry, "_b", *win_cols)

    # block totals combine map-side, so only one small row per (key, block) and task is shuffled
    totals = prepared.groupBy(*gk, "_b").agg(
        F.count(F.lit(1)).alias("_cnt"), *[_agg(kind, F.col(f"_x_{name}")).alias(f"_t_{name}") for name, kind in carried])
    # exclusive prefix over earlier blocks of the same key (at most max_blocks rows per key)
    wb = Window.partitionBy(*gk).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = totals.select(
        *gk, "_b", F.sum("_cnt").over(wb).alias("_pre_rows"),
        *[_agg(kind, F.col(f"_t_{name}")).over(wb).alias(f"_pre_{name}") for name, kind in carried])
    has_init = F.lit(False)
    if initial is not None:
        init_cols = []
        for i, k in enumerate(keys):
            init_cols += [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_k{i}"), F.col(k).isNull().alias(f"_z{i}")]
        for s in specs:
            init_cols.append(F.col(s.name).alias(f"_i_{s.name}"))
            if s.kind == "sum":
                init_cols.append(F.when(F.col(s.name).isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
                                 .alias(f"_i_{s.name}__nn"))
        init = initial.select(*init_cols, F.lit(True).alias("_init"))
        blocks = blocks.join(init, on=gk, how="left")
        # greatest/least skip NULLs; sums add with NULL as 0 and keep their non-NULL counts
        blocks = blocks.select(
            *gk, "_b", "_pre_rows", F.coalesce("_init", F.lit(False)).alias("_init"),
            *[_combine(kind, F.col(f"_i_{name}"), F.col(f"_pre_{name}")).alias(f"_pre_{name}")
              for name, kind in carried])
        has_init = F.col("_init")
    if not keys:
        # without keys there is one block row per block: at most max_blocks rows
        blocks = F.broadcast(blocks)
    joined = windowed.join(blocks, on=gk + ["_b"], how="inner")

    out = [*keys, order, *carry]
    change_terms = []
    for s in specs:
        pre = F.col(f"_pre_{s.name}")
        if s.kind == "sum":
            pre_nn = F.coalesce(F.col(f"_pre_{s.name}__nn"), F.lit(0))
            cur_nn = pre_nn + F.col(f"_u_{s.name}__nn")
            prev_nn = pre_nn + F.coalesce(F.col(f"_p_{s.name}__nn"), F.lit(0))
            cur = F.when(cur_nn > 0, F.coalesce(pre, F.lit(0.0)) + F.coalesce(F.col(f"_u_{s.name}"), F.lit(0.0)))
            prev = F.when(prev_nn > 0, F.coalesce(pre, F.lit(0.0)) + F.coalesce(F.col(f"_p_{s.name}"), F.lit(0.0)))
        elif s.kind == "count":
            cur = _combine("count", pre, F.col(f"_u_{s.name}"))
            prev = _combine("count", pre, F.col(f"_p_{s.name}"))
        else:
            cur = _combine(s.kind, pre, F.col(f"_u_{s.name}"))
            prev = _combine(s.kind, pre, F.col(f"_p_{s.name}"))
        out += [cur.alias(s.name), prev.alias(f"{s.name}__before")]
        change_terms.append(~cur.eqNullSafe(prev))
    first = (F.col("_rn") == 1) & (F.coalesce(F.col("_pre_rows"), F.lit(0)) == 0) & ~has_init
    changed = first
    for term in change_terms:
        changed = changed | term
    return joined.select(*out, changed.alias("_changed"))
