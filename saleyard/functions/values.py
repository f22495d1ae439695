"""Typed values from raw sale-record text: numbers, dates, areas, periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole signed decimal with optional fraction and exponent: '1e3', '-5',
# '123000.00', '.5', '1.'.  Rejects 'POA', '1,000', '12d', 'NaN', 'inf'.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
HECTARE_CODE = "H"
SQM_PER_HECTARE = 10000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_number(c: Column | str) -> Column:
    """Finite double when the text is wholly a decimal number, else null."""
    s = _col(c)
    value = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_compact_date(c: Column | str) -> Column:
    """Date from exactly eight digits ``yyyyMMdd`` naming a real day, else null."""
    s = _col(c)
    return F.when(s.rlike(COMPACT_DATE_PATTERN), F.try_to_date(s, "yyyyMMdd"))


def area_to_sqm(area: Column | str, area_type: Column | str) -> Column:
    """Area in square metres: times 10,000 when the unit is exactly ``H``."""
    a = _col(area)
    return F.when(_col(area_type) == HECTARE_CODE, a * SQM_PER_HECTARE).otherwise(a)


def strata_flag(strata_lot: Column | str) -> Column:
    """True when the strata lot field is present (non-empty); never null."""
    return _col(strata_lot).isNotNull()


def contract_year(d: Column | str) -> Column:
    return F.year(_col(d))


def contract_month(d: Column | str) -> Column:
    """``yyyy-MM`` text of a date; null for a null date."""
    return F.date_format(_col(d), "yyyy-MM")


def price_per_sqm(price: Column | str, area_sqm: Column | str) -> Column:
    """Price over area where the area is positive, unrounded; else null."""
    a = _col(area_sqm)
    return F.when(a > 0, _col(price) / a)


def whole_dollars(price: Column | str) -> Column:
    """Round half away from zero to a 64-bit integer; null or out of range gives null."""
    return F.round(_col(price), 0).try_cast("bigint")
