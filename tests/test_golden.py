"""End-to-end behaviour on the hand-made golden set."""

from __future__ import annotations

import pytest

from golden import tables
from saleyard.operators import geocode as geo
from saleyard.operators import metrics
from saleyard.operators.aliases import apply_aliases
from saleyard.operators.dedupe import dedupe_by_composite, dedupe_global, dedupe_per_row
from saleyard.operators.parse import parse_sales
from saleyard.plans.clean import clean_sales


@pytest.fixture(scope="module")
def golden(spark):
    lines, gaz, aliases = tables(spark)
    parsed = parse_sales(lines)
    clean = clean_sales(parsed)
    aliased = apply_aliases(clean, aliases)
    return {"lines": lines, "gaz": gaz, "aliases": aliases, "parsed": parsed, "clean": clean,
            "aliased": aliased}


def props(df):
    return sorted(r.property_id for r in df.select("property_id").collect())


def test_parsing_gives_eleven_rows(golden):
    assert golden["parsed"].count() == 11


def test_addresses_and_strata(golden):
    by = {r.property_id: r for r in golden["parsed"].collect()}
    assert by["101"].address == "12 O'Connell St Sydney, 2000"
    assert by["102"].address == "5 20 1St Ave Brighton-Le-Sands, 2216"
    assert by["103"].address == "7 Oak Rd Gables, 2765"
    assert by["110"].address == ""
    assert [p for p, r in by.items() if r.is_strata] == ["102"]
    assert by["103"].area_sqm == 15000.0
    assert by["109"].purchase_price is None and by["109"].contract_date is None


def test_dedupe_modes(golden):
    parsed = golden["parsed"]
    assert props(dedupe_per_row(parsed)) == ["101", "102", "103", "104", "105", "107", "108", "109", "110"]
    assert props(dedupe_global(parsed)) == ["101", "102", "103", "104", "105", "107", "109"]
    assert len(props(dedupe_by_composite(parsed))) == 10
    kept = dedupe_per_row(parsed).where("property_id = '101'").first()
    assert kept.source_file == "week1.DAT"


def test_cascade_output(golden):
    out = geo.geocode_cascade(golden["aliased"], golden["gaz"]).collect()
    got = {r.property_id: (r.locality, r.postcode, r.region, r.month, r.price_per_sqm,
                           r.latitude, r.longitude, r.geocode_method) for r in out}
    expected = {
        "101": ("Sydney", "2000", "Sydney Metropolitan", "2024-01", 2000.0, -34.0, 151.25, "exact"),
        "102": ("Brighton-Le-Sands", "2216", "Sydney Metropolitan", "2024-01", None, -34.0, 151.125, "exact"),
        "103": ("Box Hill", "2765", "Unknown", "2024-01", 200.0, -33.5, 150.75, "exact"),
        "104": ("Newcastel", "2300", "Hunter", "2024-01", 1500.0, -32.75, 151.5, "postcode_centroid"),
        "105": ("Newcastl", "2300", "Hunter", "2024-01", None, -33.0, 151.75, "fuzzy"),
        "107": ("Barangaroo", "2000", "Sydney Metropolitan", "2024-02", 20000.0, -33.75, 151.0,
                "postcode_centroid"),
        "108": ("Haymarket", "2000", "Sydney Metropolitan", "2024-02", 10000.0, -33.25, 150.5, "exact"),
        "109": ("Darwin", "0800", "Unknown", None, None, None, None, None),
        "110": (None, None, "Unknown", None, None, None, None, None),
    }
    assert got == expected


def test_all_matches_repeats_duplicated_places(golden):
    keyed = geo.with_keys(golden["clean"])
    assert geo.geocode_all_matches(keyed, golden["gaz"]).count() == 10


def test_sales_metrics(golden):
    rows = metrics.sales_metrics(golden["clean"]).collect()
    got = {(r.region, r.month): (r.sales, r.median_price) for r in rows}
    assert got == {
        ("Sydney Metropolitan", "2024-01"): (2, 900000.0),
        ("Sydney Metropolitan", "2024-02"): (2, 1450000.0),
        ("Hunter", "2024-01"): (2, 650000.0),
        ("Unknown", "2024-01"): (1, 3000000.0),
        ("Unknown", None): (2, None),
    }


def test_fuzzy_candidates_stay_in_postcode(golden):
    misses = geo.unmatched_keys(golden["aliased"], golden["gaz"])
    cands = geo.fuzzy_candidates(misses, golden["gaz"]).collect()
    pairs = {(r.locality, r.postcode, r.place_name) for r in cands}
    assert ("Newcastl", "2300", "Newcastle") in pairs
    assert ("Newcastel", "2300", "Newcastle") not in pairs
    gaz_pc = {(r.place_key, r.postcode_key) for r in golden["gaz"].collect()}
    assert all((p, pc) in gaz_pc for _, pc, p in pairs)
