"""Price growth, market sales and price estimates against plain Python over the smallest tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from conftest import data_dir

from saleyard.operators import estimates, price_index
from saleyard.plans import tables
from saleyard.plans.inputs import SalesInputs


@pytest.fixture(scope="module")
def clean(spark):
    return tables.clean(SalesInputs(spark, data_dir("sf0.001"))).checkpoint()


def test_index_matches_a_dense_solver(spark):
    def day(year, quarter):
        return dt.date(year, 3 * quarter - 1, 10)
    rng = np.random.default_rng(4)
    sales = [("island", day(2020, 1), 100.0), ("island", day(2020, 2), 200.0), ("same quarter", day(2021, 1), 1.0), ("same quarter", day(2021, 1), 2.0),
             ("mistyped", day(2021, 1), 1.0), ("mistyped", day(2022, 1), 11.0), (None, day(2021, 1), 5.0), (None, day(2022, 1), 5.0)]
    for p in range(60):
        sales += [(f"p{p}", day(2021 + int(q) // 4, int(q) % 4 + 1), float(rng.integers(50, 200))) for q in rng.choice(8, 3, replace=False)]
    rows = [(p, d, f"f{i % 7}", i, "r", price) for i, (p, d, price) in enumerate(sales)]
    found = price_index.price_index(price_index.repeat_pairs(spark.createDataFrame(
        rows, "property_id string, contract_date date, source_file string, line_no int, region string, purchase_price double"))).collect()

    quarters = [f"{y}-Q{q}" for y in (2020, 2021, 2022) for q in (1, 2, 3, 4)]
    at = lambda d: quarters.index(f"{d.year}-Q{(d.month + 2) // 3}")
    by_property, left, right, pairs = defaultdict(list), [], [], defaultdict(int)
    for p, d, price in sales:
        by_property[p].append((d, price))
    for p, own in by_property.items():
        own.sort(key=lambda s: s[0])
        for (d, a), (e, b) in zip(own, own[1:]):
            if p and at(d) != at(e) and 0.1 <= b / a <= 10:
                row = np.zeros(len(quarters))
                row[at(e)], row[at(d)] = 1, -1
                left.append(row)
                right.append(math.log(b / a))
                pairs[at(d)] += 1
                pairs[at(e)] += 1
    level = np.linalg.lstsq(np.array(left), np.array(right))[0]
    base = max(pairs, key=lambda q: (pairs[q], -q))
    assert {r.quarter: r.pairs for r in found} == {quarters[q]: n for q, n in pairs.items()}
    for r in found:
        if r.quarter in ("2020-Q1", "2020-Q2"):
            assert r.price_index is None
        else:
            assert r.price_index == pytest.approx(100 * math.exp(level[quarters.index(r.quarter)] - level[base]))


def test_estimates_ignore_later_prices(spark, clean):
    from pyspark.sql import functions as F
    cutoff = dt.date(2024, 1, 1)
    earlier, later = clean.where(F.col("contract_date") < cutoff), clean.where(F.col("contract_date") >= cutoff)
    model = estimates.learn_prices(earlier)
    found = {(r.source_file, r.line_no): r.estimate for r in estimates.estimate_prices(model, later).collect()}
    other = later.withColumn("purchase_price", F.lit(1.0)).withColumn("price_per_sqm", F.lit(2.0))
    again = estimates.estimate_prices(model, other).collect()
    assert len(found) > 100 and all(0 < e < math.inf for e in found.values())
    assert {(r.source_file, r.line_no): r.estimate for r in again} == found
    assert estimates.learn_prices(earlier.where("false")) is None
