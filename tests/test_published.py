"""The published tables on the hand-made golden set, and a refresh from delivered files."""

from __future__ import annotations

import csv
import datetime as dt
from pathlib import Path

import pytest
from golden import ALIAS_SCHEMA, ALIASES, GAZETTEER, GAZETTEER_SCHEMA, WEEK1, WEEK2, tables
from test_incremental import zipped

from saleyard.operators import geocode as geo
from saleyard.operators import model
from saleyard.operators.aliases import apply_aliases
from saleyard.operators.parse import parse_sales
from saleyard.plans.clean import clean_sales
from saleyard.plans.inputs import SalesInputs
from saleyard.sources.lookups import MissingColumnsError


@pytest.fixture(scope="module")
def sales(spark):
    lines, gazetteer, aliases = tables(spark)
    parsed = parse_sales(lines)
    clean = clean_sales(parsed).checkpoint()
    aliased = apply_aliases(clean, aliases).checkpoint()
    return {"gazetteer": gazetteer, "aliases": aliases, "parsed": parsed, "clean": clean, "aliased": aliased,
            "cascade": geo.geocode_cascade(aliased, gazetteer).checkpoint()}


def test_locations(sales):
    found = model.dim_location(sales["aliased"]).collect()
    assert {(r.locality, r.postcode, r.region) for r in found} == {
        ("Sydney", "2000", "Sydney Metropolitan"), ("Barangaroo", "2000", "Sydney Metropolitan"),
        ("Haymarket", "2000", "Sydney Metropolitan"), ("Brighton-Le-Sands", "2216", "Sydney Metropolitan"),
        ("Newcastel", "2300", "Hunter"), ("Newcastl", "2300", "Hunter"),
        ("Box Hill", "2765", "Unknown"), ("Darwin", "0800", "Unknown")}
    assert len({r.location_id for r in found}) == len(found) == 8


def test_geocodes_joined_back_give_the_cascade(sales):
    places = ["latitude", "longitude", "geocode_method"]
    table = model.dim_geocode(geo.key_table(sales["aliased"], sales["gazetteer"]))
    joined = geo.join_key_table(sales["aliased"], table, places).select("property_id", *places)
    assert sorted(map(str, joined.collect())) == sorted(map(str, sales["cascade"].select("property_id", *places).collect()))


def test_dates(sales):
    found = {r.date_key: tuple(r)[1:] for r in model.dim_date(sales["clean"]).collect()}
    january, february, march = (1, 10, 12, 15, 18, 19), (1, 2, 3, 4, 5, 6), (1, 2)
    assert set(found) == {dt.date(2024, m, d) for m, days in ((1, january), (2, february), (3, march)) for d in days}
    assert found[dt.date(2024, 2, 4)] == (2024, "2024-02", 1, 1)  # a Sunday


def test_properties_show_their_latest_sale(sales):
    found = {r.property_id: (r.sales, r.last_contract_date) for r in model.dim_property(sales["parsed"]).collect()}
    assert len(found) == 10
    assert found["101"] == (2, dt.date(2024, 1, 10))
    assert found["109"] == (1, None)


def test_fact_table_is_read_by_year(sales, scratch):
    fact = model.fact_sales(sales["cascade"])
    assert dict(fact.dtypes)["purchase_price"] == "bigint"
    stored = model.write_partitioned_fact(fact, f"{scratch}/fact")
    assert sorted(map(str, stored.select(fact.columns).collect())) == sorted(map(str, fact.collect()))
    of_year = stored.where("year = 2024")
    assert of_year.count() == 7
    plan = of_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_fuzzy_names_then_centroids(sales):
    fuzzy = geo.geocode_fuzzy(sales["aliased"], sales["gazetteer"])
    found = {r.property_id: (r.matched_place, r.latitude) for r in fuzzy.collect()}
    assert found["101"] == ("Sydney", -34.0)
    assert found["105"] == ("Newcastle", -33.0)
    assert found["104"] == (None, None)
    filled = {r.property_id: r.latitude for r in geo.centroid_fallback(fuzzy, sales["gazetteer"]).where("from_centroid").collect()}
    assert filled == {"104": -32.75, "107": -33.75}


def _deliver(folder: str) -> None:
    """The golden set as files: one week plain, the other in an archive, and the lookups as CSV."""
    Path(folder, "week1.DAT").write_text(WEEK1)
    Path(folder, "weekly.zip").write_bytes(zipped({"week2.DAT": WEEK2}))
    for name, schema, rows in (("gazetteer", GAZETTEER_SCHEMA, GAZETTEER), ("locality_aliases", ALIAS_SCHEMA, ALIASES)):
        with Path(folder, f"{name}.csv").open("w", newline="") as out:
            csv.writer(out).writerows([[f" {c.split()[0].upper()} " for c in schema.split(", ")], *rows])


def test_a_missing_column_stops_a_job_at_once(spark, scratch):
    spark.createDataFrame([("f", 1)], "` Source_File ` string, line_no int").write.parquet(f"{scratch}/dat_lines.parquet")
    with pytest.raises(MissingColumnsError, match="value"):
        SalesInputs(spark, scratch).lines
