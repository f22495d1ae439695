"""Slice metrics, price trend, the name scorer and alias suggestions, against brute-force versions."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from golden import tables
from saleyard.operators import geocode as geo
from saleyard.operators import metrics
from saleyard.operators.aliases import apply_aliases
from saleyard.operators.parse import parse_sales
from saleyard.operators.similarity import score_pairs
from saleyard.plans.clean import clean_sales


# Slice metrics ------------------------------------------------------------------

SLICE_SCHEMA = ("region string, locality string, year int, month string, is_strata boolean, "
                "nature_of_property string, purchase_price double, price_per_sqm double, "
                "source_file string, line_no int")


def slice_rows(n=2400, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows share one region, so one slice value is a hot group.
        region = "Hot" if i % 3 == 0 else rng.choice(["Hunter", "Illawarra", None])
        year = rng.choice([2023, 2024, None])
        month = None if year is None else f"{year}-{rng.randint(1, 12):02d}"
        price = None if rng.random() < 0.04 else float(rng.choice([300_000, 500_000, 500_000, 900_000])
                                                         + rng.randint(0, 9) * 1000)
        ppsqm = None if rng.random() < 0.2 else float(rng.randint(100, 5000))
        rows.append((region, rng.choice(["Alpha", "Beta", "Gamma", None]), year, month,
                     rng.choice([True, False, None]), rng.choice(["R", "V", "3", None]),
                     price, ppsqm, f"f{i % 13}", i))
    return rows


def brute_slices(rows):
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in SLICE_SCHEMA.split(", ")], dtype=object)
    out = {}
    for s in metrics.SLICES:
        key = pdf[s].map(lambda v: None if v is None
                         else ("true" if v is True else "false" if v is False else str(v)))
        for value, g in pdf.groupby(key.fillna("<null>"), dropna=False):
            value = None if value == "<null>" else value
            p, u = g["purchase_price"].dropna().astype(float), g["price_per_sqm"].dropna().astype(float)
            out[(s, value)] = (len(g), p.median() if len(p) else None, p.mean() if len(p) else None,
                               u.median() if len(u) else None, u.mean() if len(u) else None)
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_slice_metrics_match_pandas(spark):
    rows = slice_rows()
    df = spark.createDataFrame(rows, SLICE_SCHEMA)
    got = {(r.slice, r.value): (r.sales, r.median_price, r.mean_price, r.median_ppsqm, r.mean_ppsqm)
           for r in metrics.sales_metrics_by_slice(df).collect()}
    want = brute_slices(rows)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[0] == w[0], k
        assert all(close(x, y) for x, y in zip(g[1:], w[1:])), (k, g, w)
    # Every slicing counts every sale once.
    for s in metrics.SLICES:
        assert sum(v[0] for k, v in got.items() if k[0] == s) == len(rows)


# Price trend ----------------------------------------------------------------------

MONTHLY_SCHEMA = "region string, month string, sales bigint, median_price double"


def test_price_trend_uses_calendar_months(spark):
    monthly = spark.createDataFrame([
        ("A", "2023-01", 3, 100.0),
        ("A", "2023-02", 2, 110.0),
        ("A", "2023-04", 1, 99.0),      # March is missing: no month-on-month change
        ("A", "2024-01", 5, 150.0),     # a year after 2023-01, with a gap before it
        ("A", "2024-02", 4, 0.0),
        ("A", "2024-03", 4, 120.0),     # previous month median is zero: no change
        ("A", None, 7, 500.0),          # no month: left out
        (None, "2023-12", 2, 200.0),    # a null region is its own series
        (None, "2024-01", 2, 100.0),
        ("B", "2024-01", 1, None),      # no median (no prices)
        ("B", "2024-02", 1, 80.0),
    ], MONTHLY_SCHEMA)
    got = {(r.region, r.month): (r.prev_month_median, r.mom_change, r.prev_year_median, r.yoy_change)
           for r in metrics.price_trend(monthly).collect()}
    assert len(got) == 10
    assert got[("A", "2023-01")] == (None, None, None, None)
    assert got[("A", "2023-02")][0] == 100.0 and close(got[("A", "2023-02")][1], 0.1)
    assert got[("A", "2023-04")] == (None, None, None, None)
    assert got[("A", "2024-01")][:2] == (None, None)
    assert got[("A", "2024-01")][2] == 100.0 and close(got[("A", "2024-01")][3], 0.5)
    assert got[("A", "2024-02")][2] == 110.0 and close(got[("A", "2024-02")][3], -1.0)
    assert got[("A", "2024-03")][:2] == (0.0, None)
    assert got[(None, "2024-01")][0] == 200.0 and close(got[(None, "2024-01")][1], -0.5)
    assert got[("B", "2024-02")] == (None, None, None, None)


# Name scorer --------------------------------------------------------------------------

def _lcs(x: str, y: str) -> int:
    prev = [0] * (len(y) + 1)
    for cx in x:
        cur = [0]
        for j, cy in enumerate(y):
            cur.append(prev[j] + 1 if cx == cy else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def _ratio(x: str, y: str) -> float:
    total = len(x) + len(y)
    return 0.0 if total == 0 else 200.0 * _lcs(x, y) / total


def _distinct(words):
    seen = []
    for w in words:
        if w not in seen:
            seen.append(w)
    return seen


def brute_score(a, b):
    """The documented score, written out directly."""
    if a is None or b is None:
        return None
    if not a or not b:
        return 0.0
    wa, wb = a.split(), b.split()
    da, db = _distinct(wa), _distinct(wb)
    inter = sorted(w for w in da if w in db)
    xa, xb = sorted(w for w in da if w not in db), sorted(w for w in db if w not in da)
    r = max(len(a), len(b)) / min(len(a), len(b))
    if r < 1.5:
        token_sort = _ratio(" ".join(sorted(wa)), " ".join(sorted(wb)))
        if inter and (not xa or not xb):
            token_set = 100.0
        else:
            ti, tia, tib = " ".join(inter), " ".join(inter + xa), " ".join(inter + xb)
            token_set = max(_ratio(ti, tia), _ratio(ti, tib), _ratio(tia, tib))
        return max(_ratio(a, b), 0.95 * token_sort, 0.95 * token_set)
    if r <= 8:
        longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
        return max(_ratio(a, b), 90.0 if shorter in longer else 0.0)
    return _ratio(a, b)


def name_pairs(n=1500, seed=5):
    rng = random.Random(seed)
    parts = ["Nor", "th", "Bay", "View", "Mount", "Hill", "Cre", "ek", "Ash", "field", "é", "Upper"]

    def name():
        return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3)))
                        for _ in range(rng.randint(1, 3)))

    pairs = [("Newcastel", "Newcastle"), ("Newcastl", "Newcastle"), ("Box Hill", "Hill Box"),
             ("Hill Hill Box", "Box Hill"), ("Ash", "Ashfield North Bay View"), ("A", "Abcdefghijk"),
             ("", "Bay"), ("", ""), ("  Bay  ", "Bay"), ("Bay", None), ("Mount View", "Mount View")]
    for _ in range(n):
        a = name()
        # Half the pairs are near misses: one edit, a dropped word or a swap.
        if rng.random() < 0.5:
            b = list(a)
            i = rng.randrange(len(b))
            op = rng.random()
            if op < 0.4:
                b[i] = rng.choice("aeiouy")
            elif op < 0.7:
                del b[i]
            else:
                b.insert(i, rng.choice("stn"))
            b = "".join(b)
        elif rng.random() < 0.5:
            b = " ".join(reversed(a.split()))
        else:
            b = name()
        pairs.append((a, b))
    return pairs


def test_score_matches_definition_and_pruning_keeps_high_scores(spark):
    pairs = name_pairs()
    df = spark.createDataFrame(pairs, "a string, b string")
    exact = {(r.a, r.b): r.score for r in score_pairs(df, "a", "b").collect()}
    pruned = {(r.a, r.b): r.score for r in score_pairs(df, "a", "b", min_score=90).collect()}
    for a, b in set(pairs):
        want = brute_score(a, b)
        assert close(exact[(a, b)], want), (a, b, exact[(a, b)], want)
        if want is not None and want >= 90:
            assert close(pruned[(a, b)], want), (a, b)
        elif want is not None:
            assert pruned[(a, b)] <= want + 1e-9, (a, b)


def test_names_are_split_once_per_pair(spark):
    df = spark.createDataFrame(name_pairs(), "a string, b string")
    close_ones = score_pairs(df, "a", "b", min_score=90).where("score >= 90")
    plan = close_ones._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2  # one for each side


# Alias suggestions -----------------------------------------------------------------------

@pytest.fixture(scope="module")
def golden(spark):
    lines, gaz, aliases = tables(spark)
    return {"gaz": gaz, "aliased": apply_aliases(clean_sales(parse_sales(lines)), aliases)}


def test_alias_suggestions_on_golden_set(golden):
    got = geo.alias_suggestions(golden["aliased"], golden["gaz"]).collect()
    rows = {(r.locality, r.postcode): (r.sales, r.suggested_place, r.score) for r in got}
    # Newcastel scores 88.9 against Newcastle: below the threshold, so it is suggested.
    sales, place, score = rows[("Newcastel", "2300")]
    assert (sales, place) == (1, "Newcastle") and close(score, 200 * 8 / 18)
    # Newcastl (94.1) and Barangaroo (exact name, no coordinates) are placed by the fuzzy tier.
    assert ("Newcastl", "2300") not in rows and ("Barangaroo", "2000") not in rows
    # An out-of-state postcode has no candidate names.
    assert rows[("Darwin", "0800")][1:] == (None, None)
    # Sorted by sales, most first.
    assert [r.sales for r in got] == sorted((r.sales for r in got), reverse=True)
    for (loc, pc), (_, _, s) in rows.items():
        assert s is None or s < 90


# Duplicate kinds -------------------------------------------------------------------------

def test_duplicate_kinds_on_golden_set(spark):
    from saleyard.operators.quality import duplicate_kinds
    lines, _, _ = tables(spark)
    got = {r.kind: (r.groups, r.rows, r.removed_rows) for r in duplicate_kinds(parse_sales(lines)).collect()}
    # Sale 101 comes again unchanged in the second week; dealing AT3 comes back with other values.
    assert got == {"resent": (1, 2, 1), "corrected": (1, 2, 1)}


def test_duplicate_kinds_match_pandas_and_dedupe(spark):
    from saleyard.operators.dedupe import dedupe_per_row
    from saleyard.operators.parse import STAGING_COLUMNS
    from saleyard.operators.quality import duplicate_kinds
    rng = random.Random(3)
    schema = ", ".join(["source_file string", "line_no int"] + [
        f"{c} {'double' if c in ('purchase_price', 'area_sqm') else 'date' if c.endswith('_date') else 'boolean' if c == 'is_strata' else 'string'}"
        for c in STAGING_COLUMNS])
    import datetime as dt
    rows = []
    for i in range(3000):
        # A third of the rows share one dealing number: one hot group with a few versions.
        dealing = "HOT" if i % 3 == 0 else rng.choice([None, f"D{rng.randint(0, 400)}"])
        values = {c: None for c in STAGING_COLUMNS}
        values.update(dealing_number=dealing, property_id=rng.choice([None, f"P{rng.randint(0, 300)}"]),
                      purchase_price=rng.choice([None, 100.0, 200.0]),
                      contract_date=rng.choice([None, dt.date(2024, 1, 1)]), locality=rng.choice(["A", "B"]))
        rows.append((f"f{i % 7}", i, *[values[c] for c in STAGING_COLUMNS]))
    df = spark.createDataFrame(rows, schema)
    got = {r.kind: (r.groups, r.rows, r.removed_rows) for r in duplicate_kinds(df).collect()}

    pdf = pd.DataFrame(rows, columns=["source_file", "line_no", *STAGING_COLUMNS], dtype=object)
    missing = pdf["dealing_number"].isna()
    key = pdf.apply(lambda r: (r.dealing_number,) + ((r.property_id, r.contract_date, r.purchase_price)
                                                     if r.dealing_number is None else (None, None, None)), axis=1)
    want = {"resent": [0, 0, 0], "corrected": [0, 0, 0]}
    for _, g in pdf.groupby(key):
        if len(g) > 1:
            kind = "resent" if len({tuple(v) for v in g[list(STAGING_COLUMNS)].values}) == 1 else "corrected"
            want[kind][0] += 1
            want[kind][1] += len(g)
            want[kind][2] += len(g) - 1
    assert got == {k: tuple(v) for k, v in want.items()}
    assert sum(v[2] for v in got.values()) == len(rows) - dedupe_per_row(df).count()
    assert missing.any()
