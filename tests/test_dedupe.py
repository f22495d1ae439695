"""Dedupe rules against a pandas brute force, plus idempotence and partition independence."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from saleyard.operators.dedupe import (
    dedupe_by_composite, dedupe_by_dealing, dedupe_global, dedupe_per_row, keep_first,
)
from saleyard.plans.inputs import SalesInputs

KEY = ["source_file", "line_no"]


@pytest.fixture(scope="module")
def parsed(spark):
    return SalesInputs(spark, data_dir("odd")).parsed().cache()


def brute(pdf: pd.DataFrame, group_cols, order_cols) -> set:
    df = pdf.copy()
    for c in ("contract_date", "purchase_price"):
        df[c + "_null"] = df[c].isna()
    df = df.sort_values(order_cols, kind="mergesort")
    keys = [df[c].astype(object).where(df[c].notna(), "<null>") for c in group_cols]
    first = df.groupby(keys, dropna=False, sort=False).head(1)
    return set(zip(first.source_file, first.line_no))


def keys_of(df) -> set:
    return {(r.source_file, r.line_no) for r in df.select(*KEY).collect()}


EARLIEST = ["contract_date_null", "contract_date", "purchase_price_null", "purchase_price", "source_file", "line_no"]


def test_by_dealing(parsed):
    pdf = parsed.toPandas()
    assert keys_of(dedupe_by_dealing(parsed)) == brute(pdf, ["dealing_number"], EARLIEST)


def test_by_composite(parsed):
    pdf = parsed.toPandas()
    assert keys_of(dedupe_by_composite(parsed)) == brute(
        pdf, ["property_id", "contract_date", "purchase_price"], ["source_file", "line_no"])


def test_per_row(parsed):
    pdf = parsed.toPandas()
    has = pdf.dealing_number.notna()
    expected = brute(pdf[has], ["dealing_number"], EARLIEST) | brute(
        pdf[~has], ["property_id", "contract_date", "purchase_price"], EARLIEST)
    assert keys_of(dedupe_per_row(parsed)) == expected


def test_global_falls_back_without_dealing_numbers(spark, parsed):
    from pyspark.sql import functions as F
    blank = parsed.withColumn("dealing_number", F.lit(None).cast("string"))
    assert keys_of(dedupe_global(blank)) == keys_of(dedupe_by_composite(blank))
    assert keys_of(dedupe_global(parsed)) == keys_of(dedupe_by_dealing(parsed))


def test_idempotent_and_partition_independent(parsed):
    once = dedupe_per_row(parsed)
    assert keys_of(dedupe_per_row(once)) == keys_of(once)
    assert keys_of(dedupe_per_row(parsed.repartition(3))) == keys_of(dedupe_per_row(parsed.repartition(11)))


def test_rows_are_sorted_by_one_number_first(spark):
    rows = [("a", 1, None, 0.0), ("b", 1, None, -0.0), ("c", 1, "AT1", 5.0), ("d", 1, "AT1", 4.0), ("e", 1, None, float("nan"))]
    sales = spark.createDataFrame(rows, "source_file string, line_no int, dealing_number string, price double").repartition(2)
    kept = keep_first(sales, [F.col("dealing_number"), F.col("price") * 0], [F.col("price"), F.col("source_file")])
    assert "xxhash64(" in kept._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.source_file for r in kept.collect()) == ["a", "d", "e"]
