"""Keep one row per sale.

Each mode is a single ``groupBy`` whose aggregate is ``min`` over a struct of
(ordering keys, whole row).  The aggregate combines rows map-side before the
shuffle, so even a group holding a third of all rows — all sales without a
dealing number in the global mode, say — reaches the reducer as one row per
map task, and no group is ever collected into one task.

Ties always end on (source_file, line_no), which identifies a line, so the
result does not depend on partitioning or storage order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleyard.session import materialize

DEALING = "dealing_number"
COMPOSITE = ("property_id", "contract_date", "purchase_price")
DEDUPE_COLUMNS = ("source_file", "line_no", "dealing_number", "property_id",
                  "contract_date", "purchase_price")


def asc_nulls_last(c: str) -> list[Column]:
    """Struct fields that sort ``c`` ascending with nulls after every value."""
    return [F.col(c).isNull(), F.col(c)]


def keep_first(df: DataFrame, group: Sequence[Column], order: Sequence[Column], largest: bool = False,
               count_col: str | None = None, also: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``group`` value: the row whose ``order`` struct is smallest (or largest).

    Null group values form a group of their own, as in ``GROUP BY``.  With
    ``count_col`` the group's row count is added under that name, and ``also``
    names other aggregates over the group's rows to add.
    """
    names = df.columns
    packed = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)],
                      F.struct(*names).alias("row"))
    pick = F.max(packed) if largest else F.min(packed)
    aggs = [pick.alias("best")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    extra = [count_col] if count_col else []
    for name, aggregate in (also or {}).items():
        aggs.append(aggregate.alias(name))
        extra.append(name)
    # Rows are sorted by their group.  A hash in front settles nearly every comparison with one number.
    return (df.groupBy(F.xxhash64(*group).alias("g"), *[g.alias(f"g{i}") for i, g in enumerate(group)])
            .agg(*aggs)
            .select(*[F.col(f"best.row.{n}").alias(n) for n in names], *extra))


def _position() -> list[Column]:
    return [F.col("source_file"), F.col("line_no")]


def _earliest_cheapest() -> list[Column]:
    return [*asc_nulls_last("contract_date"), *asc_nulls_last("purchase_price"), *_position()]


def dedupe_by_dealing(sales: DataFrame) -> DataFrame:
    """One row per dealing number (all null ones form one group).

    Keeps the earliest contract date, then the lowest price (nulls last in
    both), then the first position.  A dealing covering several properties
    keeps only one of them.
    """
    return keep_first(sales, [F.col(DEALING)], _earliest_cheapest())


def dedupe_by_composite(sales: DataFrame) -> DataFrame:
    """One row per (property_id, contract_date, purchase_price), nulls equal; first position wins."""
    return keep_first(sales, [F.col(c) for c in COMPOSITE], _position())


def has_any_dealing_number(sales: DataFrame) -> bool:
    """Whether any row has a dealing number; stops at the first one found."""
    return sales.where(F.col(DEALING).isNotNull()).limit(1).count() > 0


def dedupe_global(sales: DataFrame) -> DataFrame:
    """Dedupe by dealing number for the whole table if any row has one, else by composite key."""
    if has_any_dealing_number(sales):
        return dedupe_by_dealing(sales)
    return dedupe_by_composite(sales)


def per_row_group() -> list[Column]:
    """Group key of the per-row rule: the dealing number, else the composite key."""
    missing = F.col(DEALING).isNull()
    return [F.col(DEALING), *[F.when(missing, F.col(c)) for c in COMPOSITE]]


def dedupe_per_row(sales: DataFrame, also: dict[str, Column] | None = None) -> DataFrame:
    """Dedupe by dealing number where a row has one, else by property, contract date and price.

    In every group the earliest contract date wins, then the lowest price
    (nulls last in both), then the first position.  Idempotent.  ``also`` names
    aggregates over all rows of a sale to add to the one that is kept.
    """
    return keep_first(sales, per_row_group(), _earliest_cheapest(), also=also)


def dealing_properties(sales: DataFrame) -> DataFrame:
    """One row per dealing and property, with the number of properties in the dealing.

    ``in_clean_sales`` marks the property whose row stands for the whole dealing in the clean sales.
    Rows are first reduced to one per dealing and property, so a dealing that is sent very often costs no more.
    """
    order = _earliest_cheapest()
    named = sales.where(F.col(DEALING).isNotNull()).select(
        DEALING, "property_id", "address", "postcode", "area_sqm", "contract_date", "purchase_price", "source_file", "line_no")
    first = materialize(keep_first(named, [F.col(DEALING), F.col("property_id")], order))
    dealings = first.groupBy(F.col(DEALING).alias("_dealing")).agg(
        F.min(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], "property_id")).alias("kept"), F.count("property_id").alias("properties"))
    return (first.where(F.col("property_id").isNotNull()).join(dealings, F.col(DEALING) == F.col("_dealing"))
            .select(DEALING, "property_id", "address", "postcode", "area_sqm", "contract_date",
                    F.col("purchase_price").alias("dealing_price"), "properties",
                    F.col("kept.property_id").eqNullSafe(F.col("property_id")).alias("in_clean_sales")))


DEDUPE_MODES = {
    "per_row": dedupe_per_row,
    "global": dedupe_global,
    "dealing": dedupe_by_dealing,
    "composite": dedupe_by_composite,
}
