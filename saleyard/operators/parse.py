"""Sale records from raw lines: filter, split by position, type and derive.

All of it is one narrow stage (filter + projection) that runs in the scan's
tasks; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleyard.functions import (
    area_to_sqm,
    assemble_address,
    coerce_number,
    display_name,
    parse_compact_date,
    strata_flag,
)

SALE_RECORD_TYPE = "B"
FIELD_SEPARATOR = ";"
RECORD_FIELDS = 24

# Names of fields 1 to 23 of a sale record, in file order (field 0 is the record type).
RAW_FIELDS = (
    "district_code", "property_id", "sale_counter", "downloaded_at", "property_name",
    "unit_no", "house_no", "street_name", "locality", "postcode", "area_raw", "area_type",
    "contract_date_raw", "settlement_date_raw", "purchase_price_raw", "zoning",
    "nature_of_property", "primary_purpose", "strata_lot_no", "component_code",
    "sale_code", "percent_interest", "dealing_number",
)

STAGING_COLUMNS = (
    "address", "locality", "postcode", "purchase_price", "contract_date", "settlement_date",
    "area_sqm", "zoning", "nature_of_property", "primary_purpose", "property_id",
    "district_code", "dealing_number", "is_strata",
)
KEY_COLUMNS = ("source_file", "line_no")


def record_type(value: Column | str = "value") -> Column:
    """Text before the first ';', or the whole line when there is none."""
    v = F.col(value) if isinstance(value, str) else value
    return F.substring_index(v, FIELD_SEPARATOR, 1)


def sale_record_filter(lines: DataFrame) -> DataFrame:
    """Lines whose first field is exactly 'B' (case-sensitive, untrimmed)."""
    return lines.where(record_type() == SALE_RECORD_TYPE)


def _field(parts: Column, i: int) -> Column:
    return F.nullif(F.get(parts, i), F.lit(""))


def positional_fields(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fields 1-23 of each sale record as named text columns.

    Split on every ';' with no quoting; an empty field or one past the end
    of the line is null, and fields past 23 are ignored.
    """
    parts = F.split(F.col("value"), FIELD_SEPARATOR, -1)
    return records.select(*KEY_COLUMNS, *carry,
                          *[_field(parts, i + 1).alias(n) for i, n in enumerate(RAW_FIELDS)])


def typed_sales(fields: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows from positional fields: typed values, display names and the address."""
    # A step of its own, so that the locality is put in title case once for its two uses.
    named = fields.withColumns({c: display_name(c) for c in ("street_name", "locality")})
    return named.select(
        *KEY_COLUMNS,
        assemble_address("unit_no", "house_no", "street_name", "locality", "postcode").alias("address"),
        "locality",
        F.col("postcode"),
        coerce_number("purchase_price_raw").alias("purchase_price"),
        parse_compact_date("contract_date_raw").alias("contract_date"),
        parse_compact_date("settlement_date_raw").alias("settlement_date"),
        area_to_sqm(coerce_number("area_raw"), "area_type").alias("area_sqm"),
        "zoning", "nature_of_property", "primary_purpose", "property_id",
        "district_code", "dealing_number",
        strata_flag("strata_lot_no").alias("is_strata"),
        *carry,
    )


def parse_sales(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed staging row per sale-record line.

    ``lines`` needs source_file, line_no and value; extra columns named in
    ``carry`` (such as the archive name) ride along.  A file with no sale
    lines simply contributes no rows.
    """
    return typed_sales(positional_fields(sale_record_filter(lines), carry), carry)


def line_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed sale-like lines with the first reason that applies.

    A line is sale-like when its first field, trimmed and upper-cased, is
    'B'.  Reasons, in order: 'record_type' (the field is not exactly 'B'),
    'short' (fewer than 24 fields) and 'extra_fields' (more than 24).
    """
    first = record_type()
    n = F.size(F.split(F.col("value"), FIELD_SEPARATOR, -1))
    reason = (F.when(first != SALE_RECORD_TYPE, "record_type")
              .when(n < RECORD_FIELDS, "short")
              .when(n > RECORD_FIELDS, "extra_fields"))
    sale_like = F.upper(F.regexp_replace(first, r"(?U)^\s+|\s+\z", "")) == SALE_RECORD_TYPE
    return (lines.where(sale_like)
            .select(*KEY_COLUMNS, "value", reason.alias("reason"), n.cast("int").alias("field_count"))
            .where(F.col("reason").isNotNull()))
