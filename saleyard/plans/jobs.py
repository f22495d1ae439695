"""The sales jobs, one function per published table or report.

Every function takes a Spark session and the folder holding the input
tables (``dat_lines``, ``dat_archives``, ``gazetteer``, ``locality_aliases``
as Parquet) and returns a DataFrame.  Jobs that publish a table write it to
a new folder under the session's shared checkpoint folder, record it as the
table's current copy (``sources.registry``) and return what they wrote, read
back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleyard.functions import (
    area_to_sqm,
    assemble_address,
    classify_region,
    coerce_number,
    contract_month,
    contract_year,
    display_name,
    locality_key,
    parse_compact_date,
    postcode_key,
    price_per_sqm,
    strata_flag,
)
from saleyard.operators import geocode as geo
from saleyard.operators import metrics, model, quality
from saleyard.operators.dedupe import (
    DEDUPE_COLUMNS,
    dedupe_by_composite as composite_rule,
    dedupe_by_dealing as dealing_rule,
    dedupe_global as global_rule,
    dedupe_per_row as per_row_rule,
)
from saleyard.operators.parse import line_quarantine as quarantine_lines
from saleyard.operators.ranking import distributed_rank
from saleyard.plans import clean as clean_plan
from saleyard.plans import geocoded as geocoded_plan
from saleyard.plans import tables
from saleyard.plans.inputs import SalesInputs
from saleyard.session import run_folder
from saleyard.sources import archives as archive_source
from saleyard.sources import registry, sinks
from saleyard.sources.lookups import complete_coordinates as complete_rows
from saleyard.sources.lookups import state_filter as state_rows

KEY = ["source_file", "line_no"]
GAZETTEER_COLUMNS = ["postcode", "place_name", "state_name", "state_code", "latitude", "longitude", "accuracy"]


def _inputs(spark: SparkSession, folder: str) -> SalesInputs:
    return SalesInputs(spark, folder)


# Lines and parsing -----------------------------------------------------------

def sale_line_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every weekly file, plain and archived, with its position."""
    return _inputs(spark, folder).all_lines().select("source_file", "line_no", "value", "from_archive")


def archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the top-level DAT members of the archives, the last archive by name winning."""
    return archive_source.archive_lines(_inputs(spark, folder).archives).select(
        "archive_name", "source_file", "line_no", "value")


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every member of every archive with size, weekly-file flag, superseded flag and UTF-8 validity."""
    return archive_source.archive_manifest(_inputs(spark, folder).archives)


def sale_record_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of the sale-record lines of the plain weekly files."""
    from saleyard.operators.parse import sale_record_filter as record_filter
    return record_filter(_inputs(spark, folder).lines).select(*KEY)


def positional_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The 23 raw text fields of each sale record of the plain weekly files."""
    return _inputs(spark, folder).plain_fields()


def parse_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging rows of every sale line, plain and archived."""
    return _inputs(spark, folder).parsed()


def line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed sale-like lines with their reason, written to their own table and counted per reason."""
    inp = _inputs(spark, folder)
    bad = quarantine_lines(inp.all_lines())
    path = run_folder(spark, "quarantine")
    stored, counts = sinks.write_counted(bad, path, "reason")
    registry.record(spark, "quarantine", path, dict(counts.collect()))
    return stored.select("source_file", "line_no", "value", "reason", "field_count")


# Scalar derivations over the plain weekly files ------------------------------

def price_area_coercion(spark: SparkSession, folder: str) -> DataFrame:
    f = _inputs(spark, folder).plain_fields()
    return f.select(*KEY, F.col("purchase_price_raw").alias("price_raw"),
                    coerce_number("purchase_price_raw").alias("purchase_price"),
                    "area_raw", coerce_number("area_raw").alias("area"))


def compact_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    f = _inputs(spark, folder).plain_fields()
    return f.select(*KEY, "contract_date_raw", parse_compact_date("contract_date_raw").alias("contract_date"),
                    "settlement_date_raw", parse_compact_date("settlement_date_raw").alias("settlement_date"))


def title_case_names(spark: SparkSession, folder: str) -> DataFrame:
    f = _inputs(spark, folder).plain_fields()
    return f.select(*KEY, display_name("locality").alias("locality"),
                    display_name("street_name").alias("street_name"))


def locality_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Locality join key of each plain sale line."""
    f = _inputs(spark, folder).plain_fields()
    return f.select(*KEY, F.col("locality").alias("locality_raw"), locality_key("locality").alias("locality_key"))


def postcode_normalize(spark: SparkSession, folder: str) -> DataFrame:
    f = _inputs(spark, folder).plain_fields()
    return f.select(*KEY, F.col("postcode").alias("postcode_raw"), postcode_key("postcode").alias("postcode_key"))


def address_assembly(spark: SparkSession, folder: str) -> DataFrame:
    f = _inputs(spark, folder).plain_fields()
    return f.select(*KEY, assemble_address("unit_no", "house_no", display_name("street_name"),
                                           display_name("locality"), "postcode").alias("address"))


def area_to_sqm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Area of each plain sale line in square metres."""
    f = _inputs(spark, folder).plain_fields()
    return f.select(*KEY, "area_type", area_to_sqm(coerce_number("area_raw"), "area_type").alias("area_sqm"))


def strata_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    """Strata flag of each plain sale line."""
    f = _inputs(spark, folder).plain_fields()
    return f.select(*KEY, strata_flag("strata_lot_no").alias("is_strata"))


def region_classify(spark: SparkSession, folder: str) -> DataFrame:
    f = _inputs(spark, folder).plain_fields()
    return f.select(*KEY, F.col("postcode").alias("postcode_raw"), classify_region("postcode").alias("region"))


def contract_period(spark: SparkSession, folder: str) -> DataFrame:
    f = _inputs(spark, folder).plain_fields()
    d = parse_compact_date("contract_date_raw")
    return f.select(*KEY, d.alias("contract_date"), contract_year(d).alias("year"),
                    contract_month(d).alias("month"))


def price_per_sqm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unit price of each plain sale line where the area is positive."""
    f = _inputs(spark, folder).plain_fields()
    area = area_to_sqm(coerce_number("area_raw"), "area_type")
    return f.select(*KEY, price_per_sqm(coerce_number("purchase_price_raw"), area).alias("price_per_sqm"))


# Dedupe and clean sales -------------------------------------------------------

def dedupe_by_dealing(spark: SparkSession, folder: str) -> DataFrame:
    return dealing_rule(_inputs(spark, folder).parsed()).select(*DEDUPE_COLUMNS)


def dedupe_by_composite(spark: SparkSession, folder: str) -> DataFrame:
    return composite_rule(_inputs(spark, folder).parsed()).select(
        "source_file", "line_no", "property_id", "contract_date", "purchase_price")


def dedupe_global(spark: SparkSession, folder: str) -> DataFrame:
    return global_rule(_inputs(spark, folder).parsed()).select(*DEDUPE_COLUMNS)


def dedupe_per_row(spark: SparkSession, folder: str) -> DataFrame:
    return per_row_rule(_inputs(spark, folder).parsed()).select(*DEDUPE_COLUMNS)


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The clean sales table, written (replacing the previous one) and read back."""
    clean = tables.clean(_inputs(spark, folder))
    return tables.published(spark, clean, "clean_sales").select(*clean_plan.CLEAN_COLUMNS)


def sort_sales(spark: SparkSession, folder: str) -> DataFrame:
    """1-based rank of each clean sale in the published order (dealing, date, price, nulls last)."""
    clean = tables.clean(_inputs(spark, folder))
    order = [F.col(c).asc_nulls_last() for c in ("dealing_number", "contract_date", "purchase_price")]
    order += [F.col("source_file").asc(), F.col("line_no").asc()]
    keys = clean.select("dealing_number", "contract_date", "purchase_price", *KEY)
    ranked = distributed_rank(keys, order, "rank")
    return ranked.select(*KEY, (F.col("rank") + 1).alias("rank"))


# Lookups ----------------------------------------------------------------------

def alias_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).aliases


def gazetteer_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).gazetteer.select(
        "postcode", "place_name", "state_code", "latitude", "longitude", "postcode_key", "place_key")


def state_filter(spark: SparkSession, folder: str) -> DataFrame:
    return state_rows(_inputs(spark, folder).gazetteer).select(*GAZETTEER_COLUMNS)


def complete_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return complete_rows(_inputs(spark, folder).gazetteer).select(*GAZETTEER_COLUMNS)


def place_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return geo.place_coordinates(_inputs(spark, folder).gazetteer)


def postcode_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return geo.postcode_centroids(_inputs(spark, folder).gazetteer)


def candidate_pools(spark: SparkSession, folder: str) -> DataFrame:
    return geo.candidate_pools(_inputs(spark, folder).gazetteer)


# Aliases and geocoding ----------------------------------------------------------

def apply_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales with canonical localities; the aliased table is written and read back."""
    aliased = tables.aliased(_inputs(spark, folder))
    stored = tables.published(spark, aliased, "aliased_sales")
    return stored.select(*KEY, "locality", "postcode", "address", "region", "property_id", "dealing_number")


def geocode_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed sale lines (no dedupe, no aliases) with averaged exact-match coordinates."""
    inp = _inputs(spark, folder)
    keyed = geo.with_keys(inp.parsed()).select(*KEY, "locality_key", "postcode_key")
    return geo.geocode_exact(keyed, inp.gazetteer, "locality_key", "postcode_key").select(
        *KEY, "locality_key", "postcode_key", "latitude", "longitude")


def geocode_all_matches(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    keyed = geo.with_keys(inp.parsed()).select(*KEY, "locality_key", "postcode_key")
    return geo.geocode_all_matches(keyed, inp.gazetteer).select(*KEY, "latitude", "longitude")


def unmatched_keys(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return geo.unmatched_keys(tables.aliased(inp), inp.gazetteer).select("locality", "postcode", "sales")


def fuzzy_candidates(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    misses = geo.unmatched_keys(tables.aliased(inp), inp.gazetteer)
    return geo.fuzzy_candidates(misses, inp.gazetteer)


def best_fuzzy_match(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    misses = geo.unmatched_keys(tables.aliased(inp), inp.gazetteer)
    return geo.best_fuzzy_match(geo.fuzzy_candidates(misses, inp.gazetteer))


def alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Localities no name tier can place, with their closest same-postcode name, most sales first."""
    inp = _inputs(spark, folder)
    return geo.alias_suggestions(tables.aliased(inp), inp.gazetteer)


def geocode_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return geo.geocode_fuzzy(tables.aliased(inp), inp.gazetteer, places=tables.places(inp)).select(
        *KEY, "locality", "postcode", "matched_place", "latitude", "longitude")


def centroid_fallback(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    fuzzy = geo.geocode_fuzzy(tables.aliased(inp), inp.gazetteer, places=tables.places(inp))
    return geo.centroid_fallback(fuzzy, inp.gazetteer).select(
        *KEY, "postcode", "latitude", "longitude", "from_centroid")


def geocoded_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-geocoded published table, written with its match rate gathered during the write."""
    inp = _inputs(spark, folder)
    geocoded = geocoded_plan.geocoded_sales(tables.clean(inp), inp.aliases, inp.gazetteer)
    path = run_folder(spark, "geocoded_sales")
    stored, rate = geocoded_plan.publish_with_rate(geocoded, path)
    registry.record(spark, "geocoded_sales", path, rate)
    return stored.select(*clean_plan.CLEAN_COLUMNS, "latitude", "longitude")


def match_rate(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return geocoded_plan.match_rate(geocoded_plan.geocoded_sales(tables.clean(inp), inp.aliases, inp.gazetteer))


def geocode_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """The three-tier geocoded table, written (replacing the previous one) and read back."""
    stored = tables.published(spark, tables.cascade(_inputs(spark, folder)), "geocode_cascade")
    return stored.select(*KEY, "locality", "postcode", "property_id", "dealing_number", "purchase_price",
                         "contract_date", "region", "month", "latitude", "longitude", "geocode_method")


def match_rate_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of the clean sales before aliases, after aliases, after fuzzy and after centroids."""
    inp = _inputs(spark, folder)
    return geocoded_plan.match_rate_by_stage(tables.clean(inp), inp.aliases, inp.gazetteer)


def coverage_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Pass / warn / fail grade of the cascade's coordinate coverage.  The grade is stored; 'fail' then stops the run."""
    inp = _inputs(spark, folder)
    places = geocoded_plan.sales_per_place(tables.clean(inp))
    gate = quality.coverage_gate(geocoded_plan.geocode_cascade(places, inp.aliases, inp.gazetteer), "sales")
    stored = tables.published(spark, gate, "coverage_gate")
    quality.enforce_coverage(stored)
    return stored


# Star schema ------------------------------------------------------------------

def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return model.dim_location(tables.aliased(_inputs(spark, folder)))


def dim_geocode(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return model.dim_geocode(geo.key_table(tables.aliased(inp), inp.gazetteer))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return model.dim_date(tables.clean(_inputs(spark, folder)))


def dim_property(spark: SparkSession, folder: str) -> DataFrame:
    return model.dim_property(tables.clean(_inputs(spark, folder)))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The typed fact table, written and read back."""
    fact = model.fact_sales(tables.cascade(_inputs(spark, folder)))
    stored = tables.published(spark, fact, "fact_sales")
    return stored.select(*KEY, "property_id", "dealing_number", "locality", "postcode", "purchase_price",
                         "contract_date", "region", "month", "latitude", "longitude", "geocode_method")


def partitioned_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table stored in year / region folders, read back."""
    fact = model.fact_sales(tables.cascade(_inputs(spark, folder)))
    path = run_folder(spark, "partitioned_fact")
    stored = model.write_partitioned_fact(fact, path)
    registry.record(spark, "partitioned_fact", path)
    return stored.select(*KEY, "year", "region", "locality", "purchase_price")


# Reports ----------------------------------------------------------------------

def sales_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.sales_metrics(tables.clean(_inputs(spark, folder)))


def sales_metrics_by_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Sale count, median and mean price and unit price by region, locality, year, month, strata flag
    and nature of property, each slicing as its own (slice, value) rows."""
    return metrics.sales_metrics_by_slice(tables.clean(_inputs(spark, folder)))


def price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Month-on-month and year-on-year change of the median price per region."""
    return metrics.price_trend(metrics.sales_metrics(tables.clean(_inputs(spark, folder))))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_price_quantiles(tables.clean(_inputs(spark, folder)))


def approx_distinct_properties(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_distinct_properties(_inputs(spark, folder).parsed())


# Quality ----------------------------------------------------------------------

def required_columns(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return quality.required_columns_report(spark, {t: inp.table(t) for t in quality.REQUIRED_COLUMNS})


def duplicate_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return quality.duplicate_lookup_keys(inp.aliases, inp.gazetteer)


def type_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Checked and failed counts per type rule; the failing lines are written for review."""
    inp = _inputs(spark, folder)
    path = run_folder(spark, "type_check_failures")
    checks = quality.type_checks(inp.all_lines(), path)
    registry.record(spark, "type_check_failures", path)
    return checks


def duplicate_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate sale groups split into exact resends and corrections, with the rows dedupe removes."""
    return quality.duplicate_kinds(_inputs(spark, folder).parsed())


def business_rules(spark: SparkSession, folder: str) -> DataFrame:
    return quality.business_rules(tables.clean(_inputs(spark, folder)))


# Sinks ------------------------------------------------------------------------

def staging_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed sales written as one staging output per weekly file, read back."""
    inp = _inputs(spark, folder)
    path = run_folder(spark, "staging")
    sinks.write_staging(inp.all_lines(), path)
    return sinks.read_staging(spark, path).select(
        *KEY, "property_id", "dealing_number", "purchase_price", "contract_date", "locality", "postcode")


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The clean sales exported as delimited text with a header, read back as text."""
    clean = tables.clean(_inputs(spark, folder))
    path = run_folder(spark, "clean_sales_csv")
    stored, written = sinks.export_csv(clean, path)
    registry.record(spark, "clean_sales_csv", path, {"rows": written})
    return stored.select(*KEY, "property_id", "dealing_number", "address", "purchase_price",
                         "contract_date", "region", "month")


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly files and archives staged in batches by arrival until none is left, read back.

    A store kept between runs takes up only what it hasn't processed yet.
    """
    from saleyard.streaming.incremental import StagingStore
    inp = _inputs(spark, folder)
    store = StagingStore(spark, run_folder(spark, "incremental_staging"), lookback=dt.timedelta(days=31))
    store.catch_up(inp.lines, inp.archives)
    return store.staged().select(*KEY, "property_id", "dealing_number", "purchase_price", "contract_date")


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the clean, geocoded and cascade tables from all inputs; returns the published tables' summary."""
    from saleyard.plans.refresh import weekly_refresh as refresh
    inp = _inputs(spark, folder)
    return refresh(inp, run_folder(spark, "weekly_refresh"))
