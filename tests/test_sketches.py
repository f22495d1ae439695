"""Approximate quartiles and distinct counts stay within their stated error."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir
from saleyard.operators.metrics import approx_distinct_properties, approx_price_quantiles
from saleyard.plans.clean import clean_sales
from saleyard.plans.inputs import SalesInputs


@pytest.fixture(scope="module")
def parsed(spark):
    return SalesInputs(spark, data_dir("sf0.01")).parsed().cache()


def test_quartiles_within_one_percent_of_rank(parsed):
    clean = clean_sales(parsed).cache()
    got = {r.region: r for r in approx_price_quantiles(clean).collect()}
    pdf = clean.select("region", "purchase_price").toPandas().dropna()
    for region, grp in pdf.groupby("region"):
        prices = np.sort(grp.purchase_price.to_numpy())
        n = len(prices)
        r = got[region]
        assert r.n == n and r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in set(prices)
            lo, hi = np.searchsorted(prices, v, "left"), np.searchsorted(prices, v, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distinct_properties_within_five_percent(parsed):
    from saleyard.functions import postcode_key
    from pyspark.sql import functions as F
    got = {r.postcode: r for r in approx_distinct_properties(parsed).collect()}
    exact = (parsed.where(F.col("property_id").isNotNull()).withColumn("postcode", postcode_key("postcode"))
             .groupBy("postcode").agg(F.countDistinct("property_id").alias("d"), F.count("*").alias("n")).collect())
    close = 0
    for r in exact:
        g = got[r.postcode]
        assert g.rows == r.n and g.properties <= g.rows
        close += abs(g.properties - r.d) <= 0.05 * r.d
    assert close >= 0.95 * len(exact)
