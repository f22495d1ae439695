"""Completeness of files and months, and dealings, against plain Python and hand-worked figures."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from conftest import data_dir

from saleyard.operators import completeness
from saleyard.plans import deliveries, tables
from saleyard.plans.inputs import SalesInputs


def test_files_against_their_trailers(spark):
    files = {"good": ["A;h", "B;1", " b ;2", "C;1", "", "Z;6;2;1"], "cut": ["A;h", "B;1", "Z;4;1;1"], "no trailer": ["B;1"],
             "two": ["Z;1;0;0", "Z;2;0;0"], "odd": ["Z;1;-1;12345678901234567890"]}
    lines = spark.createDataFrame([(f, i, v) for f, vs in files.items() for i, v in enumerate(vs, 1)], "source_file string, line_no int, value string")
    members = spark.createDataFrame([("empty", "a.zip"), ("good", "a.zip")], "source_file string, archive_name string")
    assert {tuple(r) for r in completeness.file_completeness(lines, members).collect()} == {
        ("good", 6, 2, 1, 6, 2, 1, True), ("cut", 3, 1, 0, 4, 1, 1, False), ("no trailer", 1, 1, 0, None, None, None, False),
        ("two", 2, 0, 0, 2, 0, 0, True), ("odd", 1, 0, 0, 1, None, None, False), ("empty", 0, 0, 0, None, None, None, False)}


def test_months_equal_a_triangle_worked_by_hand(spark):
    # Contract month, month of arrival and number of sales, from 2024-01 to 2024-03.
    triangle = [(1, 1, 4), (1, 2, 2), (1, 3, 1), (2, 2, 5), (2, 3, 1), (3, 3, 6)]
    rows = [(dt.date(2024, m, 5), dt.datetime(2024, a, 20), f"D{m}{a}{k}") for m, a, n in triangle for k in range(n)]
    rows += [(dt.date(2024, 1, 5), dt.datetime(2024, 3, 1), "D110"), (None, dt.datetime(2024, 2, 1), "undated"), (dt.date(2023, 12, 1), dt.datetime(2024, 1, 3), "before")]
    parsed = spark.createDataFrame([(d, a, n, "f", i, "p", 1.0) for i, (d, a, n) in enumerate(rows)],
                                   "contract_date date, received_at timestamp_ntz, dealing_number string, source_file string, line_no int, "
                                   "property_id string, purchase_price double")
    first, second = (6 + 6) / (4 + 5), 7 / 6
    found = {r.month: (r.known, r.expected, r.completeness) for r in completeness.month_completeness(parsed).collect()}
    assert found == {"2024-01": (7, 7.0, 1.0), "2024-02": (6, pytest.approx(6 * second), pytest.approx(1 / second)),
                     "2024-03": (6, pytest.approx(6 * first * second), pytest.approx(1 / first / second))}
    assert completeness.month_completeness(parsed.where("false")).count() == 0


def test_dealings_and_their_properties(spark):
    inputs = SalesInputs(spark, data_dir("odd"))
    late = lambda v: (v is None, v or 0)
    best, kept = {}, {(r.dealing_number, r.property_id) for r in tables.clean(inputs).collect()}
    for r in inputs.parsed().collect():
        if r.dealing_number is not None and r.property_id is not None:
            order = (r.contract_date is None, r.contract_date or dt.date.min, *late(r.purchase_price), r.source_file.encode(), r.line_no)
            best[r.dealing_number, r.property_id] = min(best.get((r.dealing_number, r.property_id), (order, r)), (order, r), key=lambda x: x[0])
    number = defaultdict(int)
    for dealing, _ in best:
        number[dealing] += 1
    expected = {(*key, r.address, r.postcode, r.area_sqm, r.contract_date, r.purchase_price, number[key[0]], key in kept) for key, (_, r) in best.items()}
    assert {tuple(r) for r in deliveries.dealing_properties(spark, data_dir("odd")).collect()} == expected


def test_repaired_places(spark):
    from saleyard.operators import repair
    from saleyard.sources.lookups import gazetteer_scan
    gazetteer = gazetteer_scan(spark.createDataFrame(
        [("2000", "Sydney", "NSW", -33.0, 151.0), ("2300", "Newcastle", "NSW", -32.0, 151.5), ("2301", "Newcastle", "NSW", -32.1, 151.6),
         ("2400", "Moree", "NSW", -29.0, 149.0), ("3000", "Melbourne", "VIC", -37.0, 145.0)],
        "postcode string, place_name string, state_code string, latitude double, longitude double"))
    rows = [("Sydney", "2000", "p1", "d1", "exact"), ("Newcastle", "2300", "p2", "d2", "exact"), ("Moree", "2400", "p2", "d3", "exact"),
            ("Newcastle", "2301", "p3", "d2", "exact"),
            (None, None, "p1", "d9", None), ("Sydny", "2999", "p8", "d1", None), ("Newcastl", "2000", None, "d2", "postcode_centroid"),
            ("Moree", "2300", "p2", "d3", None), ("Moree", None, None, "d3", None), ("Nowhere", "2000", None, None, "postcode_centroid"),
            ("Melbourne", "3000", None, "d1", None)]
    sales = spark.createDataFrame([("f", i, *r, None, None) for i, r in enumerate(rows)], "source_file string, line_no int, locality string, postcode string, "
                                  "property_id string, district_code string, geocode_method string, latitude double, longitude double")
    repairs = repair.find_places(sales, gazetteer)
    found = {r.line_no: (r.basis, r.new_locality, r.new_postcode, r.latitude) for r in repairs.collect()}
    assert found == {4: ("property", "Sydney", "2000", -33.0), 5: ("name", "Sydney", "2000", -33.0), 6: ("ambiguous", None, None, None),
                     7: ("ambiguous", None, None, None), 8: ("name", "Moree", "2400", -29.0), 9: ("none", None, None, None)}
    repaired = {r.line_no: (r.locality, r.postcode, r.geocode_method) for r in repair.apply_repairs(sales, repairs).collect()}
    assert len(repaired) == 11 and repaired[4] == ("Sydney", "2000", "repaired_by_property") and repaired[9] == ("Nowhere", "2000", "postcode_centroid")
