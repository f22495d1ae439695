"""Distributed ranks and exact medians, including a group holding a third of all rows."""

from __future__ import annotations

import contextlib
import io
import random

import pandas as pd
from pyspark.sql import functions as F

from saleyard.operators.ranking import counted_medians, distributed_rank, exact_medians, value_counts


def sample_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else rng.choice(["a", "b", None])
        v = None if rng.random() < 0.05 else float(rng.choice([100, 200, 200, 300]) + rng.randint(0, 5))
        rows.append((g, rng.choice(["2024-01", None]), v, f"f{i % 17}", i))
    return rows


def test_rank_is_contiguous_and_ordered(spark):
    df = spark.createDataFrame(sample_rows(), "g string, m string, v double, source_file string, line_no int")
    order = [F.col("v").asc_nulls_last(), F.col("source_file"), F.col("line_no")]
    ranked = distributed_rank(df, order, "r", partitions=5).toPandas()
    assert sorted(ranked.r) == list(range(len(ranked)))
    expect = ranked.sort_values(["v", "source_file", "line_no"], na_position="last")
    assert list(expect.r) == list(range(len(expect)))


def test_exact_medians_match_pandas(spark):
    rows = sample_rows()
    df = spark.createDataFrame(rows, "g string, m string, v double, source_file string, line_no int")
    got = {(r.g, r.m): r.median for r in exact_medians(df, ["g", "m"], "v", ["source_file", "line_no"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "m", "v", "source_file", "line_no"]).fillna({"g": "<n>", "m": "<n>"})
    exp = pdf.dropna(subset=["v"]).groupby(["g", "m"]).v.median()
    exp = {(None if g == "<n>" else g, None if m == "<n>" else m): v for (g, m), v in exp.items()}
    assert got == exp


def test_medians_come_from_distinct_values(spark):
    rows = [*sample_rows(), *((g, "even", float(v), "f", v) for g in ("hot", None) for v in range(1000))]
    df = spark.createDataFrame(rows, "g string, m string, v double, source_file string, line_no int")
    counts = value_counts(df, ["g", "m"], "v")
    assert counts.count() == len({r[:3] for r in rows})
    expected = exact_medians(df, ["g", "m"], "v", ["source_file", "line_no"])
    assert set(map(tuple, counted_medians(counts, ["g", "m"], "v").collect())) == set(map(tuple, expected.collect()))


def test_checked_broadcast_bounds_rows_and_bytes(spark):
    from saleyard.operators.joins import checked_broadcast

    def broadcast_hint(df):
        probe = spark.range(3).selectExpr("concat('key', id) AS k")
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            probe.join(df, "k", "left").explain()
        return "BroadcastHashJoin" in out.getvalue()

    # Only the hint may broadcast here, not the size estimate of a small local table.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(f"key{i}", "x" * 100, [f"n{i}", None], None) for i in range(50)]
        lookup = spark.createDataFrame(rows, "k string, pad string, names array<string>, v double")
        assert broadcast_hint(checked_broadcast(lookup))
        assert not broadcast_hint(checked_broadcast(lookup, max_rows=49))
        # 50 rows of more than 100 bytes each cannot fit in 5,000 bytes.
        assert not broadcast_hint(checked_broadcast(lookup, max_bytes=5_000))
        assert broadcast_hint(checked_broadcast(lookup, max_bytes=50_000))
        assert broadcast_hint(checked_broadcast(lookup.where("k = 'absent'")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
