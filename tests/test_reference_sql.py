"""Each query that plain SQL can state agrees with its DuckDB reference query."""

from __future__ import annotations

import duckdb
import pytest

from conftest import data_dir
from compare import assert_same_rows
from saleyard.plans import jobs
from saleyard.plans.reference_sql import all_reference_sql

QUERIES = {
    "sale_record_filter": jobs.sale_record_filter,
    "positional_fields": jobs.positional_fields,
    "price_area_coercion": jobs.price_area_coercion,
    "compact_date_parse": jobs.compact_date_parse,
    "title_case_names": jobs.title_case_names,
    "locality_key": jobs.locality_key_job,
    "postcode_normalize": jobs.postcode_normalize,
    "address_assembly": jobs.address_assembly,
    "area_to_sqm": jobs.area_to_sqm_job,
    "strata_flag": jobs.strata_flag_job,
    "region_classify": jobs.region_classify,
    "contract_period": jobs.contract_period,
    "price_per_sqm": jobs.price_per_sqm_job,
    "alias_scan": jobs.alias_scan,
    "gazetteer_scan": jobs.gazetteer_scan,
    "state_filter": jobs.state_filter,
    "complete_coordinates": jobs.complete_coordinates,
    "place_coordinates": jobs.place_coordinates,
    "postcode_centroids": jobs.postcode_centroids,
    "candidate_pools": jobs.candidate_pools,
    "duplicate_lookup_keys": jobs.duplicate_lookup_keys,
}


def test_every_reference_query_has_a_job():
    assert set(all_reference_sql()) == set(QUERIES)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    for t in ("dat_lines", "gazetteer", "locality_aliases"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference(spark, tables, name):
    folder, con = tables
    got = QUERIES[name](spark, folder)
    ref = con.sql(all_reference_sql()[name])
    assert got.columns == ref.columns
    assert_same_rows(got.collect(), ref.fetchall(), name)
