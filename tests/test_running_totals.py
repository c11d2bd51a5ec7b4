"""The blocked arrival-order scan against a plain sequential replay on random rows."""

import random

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.arrival import Running, running_totals

SCHEMA = "seq long, k string, x long, y double, s string"


def sequential(rows, initial):
    """Walk rows in seq order per key, keeping max/min/count/sum like SQL aggregates."""
    state = {k: dict(v) for k, v in initial.items()}
    out = {}
    for seq, k, x, y, s in sorted(rows):
        st = state.get(k)
        first = st is None
        if st is None:
            st = {"mx": None, "mn": None, "cnt": 0, "sm": None}
        before = dict(st)
        if x is not None:
            st["mx"] = x if st["mx"] is None else max(st["mx"], x)
            st["mn"] = x if st["mn"] is None else min(st["mn"], x)
        st["cnt"] += 1 if s == "a" else 0
        if y is not None:
            st["sm"] = y if st["sm"] is None else st["sm"] + y
        state[k] = st
        out[seq] = (dict(st), first or st != before)
    return out


def random_rows(rng, n):
    keys = ["hot"] * 6 + ["k1", "k2", "k3", None]
    rows = []
    for seq in rng.sample(range(10 * n), n):
        rows.append((seq, rng.choice(keys), rng.choice([None, rng.randint(-5, 5)]),
                     rng.choice([None, 0.0, float(rng.randint(-3, 3))]), rng.choice(["a", "b", None])))
    return rows


@pytest.mark.parametrize("seed", range(6))
def test_blocked_scan_equals_sequential_replay(spark, seed):
    rng = random.Random(seed)
    rows = random_rows(rng, rng.randint(1, 80))
    initial = {}
    if seed % 2:
        initial = {"k1": {"mx": 3, "mn": -1, "cnt": 2, "sm": None}, None: {"mx": None, "mn": None, "cnt": 0, "sm": 1.0}}
    df = spark.createDataFrame(rows, SCHEMA)
    specs = [Running("mx", "max", F.col("x")), Running("mn", "min", F.col("x")),
             Running("cnt", "count", (F.col("s") == "a").cast("long")), Running("sm", "sum", F.col("y"))]
    init_df = None
    if initial:
        init_df = spark.createDataFrame([(k, v["mx"], v["mn"], v["cnt"], v["sm"]) for k, v in initial.items()],
                                        "k string, mx long, mn long, cnt long, sm double")
    expected = sequential(rows, initial)
    for rows_per_block in (1, 3, 1000):
        got = running_totals(df, ["k"], specs, initial=init_df, rows_per_block=rows_per_block).collect()
        assert len(got) == len(rows)
        for r in got:
            want, changed = expected[r.seq]
            assert (r.mx, r.mn, r.cnt) == (want["mx"], want["mn"], want["cnt"]), (r, want)
            assert (r.sm is None and want["sm"] is None) or r.sm == pytest.approx(want["sm"])
            assert r._changed == changed, (r, want)
