"""Column functions shared by the sales jobs."""

from saleyard.functions.region import NSW_REGION_RULES, UNKNOWN_REGION, classify_region
from saleyard.functions.text import (
    assemble_address,
    collapse_ws,
    display_name,
    locality_key,
    postcode_key,
    strip_ws,
    title_case,
)
from saleyard.functions.values import (
    area_to_sqm,
    coerce_number,
    contract_month,
    contract_year,
    parse_compact_date,
    price_per_sqm,
    strata_flag,
    whole_dollars,
)

__all__ = [
    "NSW_REGION_RULES",
    "UNKNOWN_REGION",
    "area_to_sqm",
    "assemble_address",
    "classify_region",
    "coerce_number",
    "collapse_ws",
    "contract_month",
    "contract_year",
    "display_name",
    "locality_key",
    "parse_compact_date",
    "postcode_key",
    "price_per_sqm",
    "strata_flag",
    "strip_ws",
    "title_case",
    "whole_dollars",
]
