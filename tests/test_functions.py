"""Edge cases and properties of the column functions."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saleyard.functions import (
    area_to_sqm, assemble_address, classify_region, coerce_number, display_name, locality_key,
    parse_compact_date, postcode_key, price_per_sqm, strata_flag, title_case, whole_dollars,
)
from saleyard.operators.parse import line_quarantine, positional_fields, sale_record_filter


def one(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_record_filter(spark):
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(["B", "b;1", "BB;1", " B;1", "", "B;1"])],
                                  "source_file string, line_no int, value string")
    assert sorted(r.line_no for r in sale_record_filter(lines).collect()) == [0, 5]


def test_positional_fields_pad_and_ignore_extras(spark):
    lines = spark.createDataFrame([("f", 1, "B;001;;x"), ("f", 2, ";".join(["B"] + [str(i) for i in range(1, 30)]))],
                                  "source_file string, line_no int, value string")
    rows = {r.line_no: r for r in positional_fields(lines).collect()}
    assert rows[1].district_code == "001" and rows[1].property_id is None and rows[1].sale_counter == "x"
    assert rows[1].dealing_number is None
    assert rows[2].dealing_number == "23"


def test_numbers(spark):
    got = one(spark, ["1e3", "12.5", "123000.00", "-5", "1,000", "POA", "12d", "NaN", "inf", "", None, "1e999"],
              coerce_number)
    assert got == [1000.0, 12.5, 123000.0, -5.0, None, None, None, None, None, None, None, None]


def test_dates(spark):
    got = one(spark, ["20240229", "20240230", "2024-01-10", "2024011", None], parse_compact_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None]


def test_title_case(spark):
    got = one(spark, ["MCMAHONS POINT", "KING'S RD", "O'CONNELL ST", "1ST AVE", "  BRIGHTON-LE-SANDS ", None],
              display_name)
    assert got == ["Mcmahons Point", "King'S Rd", "O'Connell St", "1St Ave", "Brighton-Le-Sands", None]


def test_locality_key(spark):
    assert one(spark, [" box \t hill ", "BOX  HILL", "   ", None], locality_key) == ["Box Hill", "Box Hill", "", None]


def test_postcode_key(spark):
    assert one(spark, ["800", "NSW 2000", "2000.0", "abc", "12345", None], postcode_key) == \
        ["0800", "2000", "20000", "0000", "12345", None]


def test_address(spark):
    df = spark.createDataFrame([(None, None, "Oak Rd", None, "2765"), (None, None, None, "Sydney", None),
                                (" ", "", None, None, None)], "u string, h string, s string, l string, p string")
    got = [r[0] for r in df.select(assemble_address("u", "h", "s", "l", "p")).collect()]
    assert got == ["Oak Rd 2765", "Sydney", ""]


def test_area_strata_unit_price(spark):
    df = spark.createDataFrame([(1.5, "H"), (1.5, "h"), (1.5, None), (None, "H")], "a double, t string")
    assert [r[0] for r in df.select(area_to_sqm("a", "t")).collect()] == [15000.0, 1.5, 1.5, None]
    assert one(spark, ["0", " ", None], strata_flag) == [True, True, False]
    df = spark.createDataFrame([(100.0, 0.0), (100.0, -2.0), (100.0, None), (100.0, 4.0)], "p double, a double")
    assert [r[0] for r in df.select(price_per_sqm("p", "a")).collect()] == [None, None, None, 25.0]
    assert one(spark, [2.5, -2.5, 1.4, None, 1e30], whole_dollars, "d double") == [3, -3, 1, None, None]


def test_regions(spark):
    got = one(spark, ["2300", "2329", "2831", "2235", "2537", "NSW 2000", None, " 2000 ", "2000.0", "+2500"],
              classify_region)
    assert got == ["Hunter", "Hunter", "Northern NSW", "Unknown", "Unknown", "Unknown", "Unknown",
                   "Sydney Metropolitan", "Unknown", "Illawarra"]


def test_region_reads_the_postcode_once(spark):
    regions = spark.createDataFrame([("2000",)], "p string").repartition(1).select(classify_region("p").alias("region"))
    plan = regions._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
    assert regions.first().region == "Sydney Metropolitan"


def test_quarantine_reasons(spark):
    good = ";".join(["B"] + ["x"] * 23)
    lines = spark.createDataFrame(
        [("f", 1, "b" + good[1:]), ("f", 2, "B;1;2"), ("f", 3, good + ";extra"), ("f", 4, good),
         ("f", 5, "A;HEADER"), ("f", 6, " B;1")], "source_file string, line_no int, value string")
    got = {r.line_no: (r.reason, r.field_count) for r in line_quarantine(lines).collect()}
    assert got == {1: ("record_type", 24), 2: ("short", 3), 3: ("extra_fields", 25), 6: ("record_type", 2)}


names = st.text(alphabet=st.sampled_from(list("abcXYZ éÉ'-1 \t ")), max_size=20)


@settings(max_examples=25, deadline=None)
@given(st.lists(names, min_size=1, max_size=20))
def test_keys_are_idempotent_and_ignore_case_and_spacing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        title_case("s").alias("t"), title_case(title_case("s")).alias("tt"),
        locality_key("s").alias("k"), locality_key(locality_key("s")).alias("kk"),
        locality_key(F.upper(F.regexp_replace("s", " ", "  "))).alias("ku"),
        postcode_key("s").alias("p")).collect()
    for r in rows:
        assert r.t == r.tt and r.k == r.kk and r.k == r.ku
        assert len(r.p) >= 4


def test_each_name_is_put_in_title_case_once(spark):
    from saleyard.operators.parse import parse_sales
    lines = spark.createDataFrame([("w.DAT", 1, "B;1")], "source_file string, line_no int, value string").repartition(1)
    plan = parse_sales(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("\ue000 $1") == 2  # the street and the locality


def test_white_space_is_stripped_as_a_pattern_would(spark):
    from saleyard.functions import strip_ws
    chars = [chr(c) for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000]
    texts = spark.createDataFrame([(f"{c} a{c}b {c}",) for c in chars], "s string")
    assert texts.where(strip_ws("s") != F.regexp_replace("s", r"(?U)^\s+|\s+\z", "")).count() == 0
