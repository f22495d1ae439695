"""Clean sales: one row per sale with region, period and unit price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleyard.functions import (
    NSW_REGION_RULES,
    classify_region,
    contract_month,
    contract_year,
    price_per_sqm,
)
from saleyard.operators.dedupe import DEDUPE_MODES

CLEAN_COLUMNS = (
    "source_file", "line_no", "address", "locality", "postcode", "purchase_price",
    "contract_date", "settlement_date", "area_sqm", "zoning", "nature_of_property",
    "primary_purpose", "property_id", "district_code", "dealing_number", "is_strata",
    "region", "year", "month", "price_per_sqm",
)


def enrich(sales: DataFrame, rules=NSW_REGION_RULES, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add region (from the raw postcode), contract year and month, and price per m².

    The locality is already title-cased and stripped by parsing, and doing so
    again would change nothing, so it is carried as it is, and so are the columns named in ``carry``.
    """
    return sales.select(
        *[c for c in sales.columns if c in CLEAN_COLUMNS],
        classify_region("postcode", rules).alias("region"),
        contract_year("contract_date").alias("year"),
        contract_month("contract_date").alias("month"),
        price_per_sqm("purchase_price", "area_sqm").alias("price_per_sqm"), *carry,
    ).select(*CLEAN_COLUMNS, *carry)


def clean_sales(parsed: DataFrame, mode: str = "per_row", rules=NSW_REGION_RULES) -> DataFrame:
    """Deduplicate parsed sales (default: per-row rule) and enrich them.

    The dedupe is the plan's only shuffle; the enrichment runs after it on
    one row per sale.
    """
    return enrich(DEDUPE_MODES[mode](parsed), rules)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what was there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
