"""Price metrics over clean sales: counts, exact medians and means, sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleyard.functions import postcode_key
from saleyard.operators.joins import checked_broadcast
from saleyard.operators.ranking import counted_medians, value_counts
from saleyard.session import materialize

DEFAULT_DIMS = ("region", "month")


def null_safe_join(left: DataFrame, right: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Left join on ``dims``, null matching null."""
    renamed = right.select(*[F.col(d).alias(f"_r_{d}") for d in dims],
                           *[c for c in right.columns if c not in dims])
    cond = None
    for d in dims:
        c = F.col(d).eqNullSafe(F.col(f"_r_{d}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"_r_{d}" for d in dims])


def sales_metrics(clean: DataFrame, dims: Sequence[str] = DEFAULT_DIMS) -> DataFrame:
    """Sale count, exact median and mean price and unit price per slice.

    A null dimension value is its own group.  Prices repeat, so all figures come
    from the distinct values of each slice and their counts, which are combined
    in each task first.  The medians are exact, and no slice is gathered into one
    task however large it is.
    """
    dims = list(dims)
    # Each sale contributes a price row and a unit-price row, told apart by a metric column.
    stacked = clean.select(*dims, F.explode(F.array(
        F.struct(F.lit("price").alias("metric"), F.col("purchase_price").alias("v")),
        F.struct(F.lit("ppsqm").alias("metric"), F.col("price_per_sqm").alias("v")))).alias("m")
    ).select(*dims, "m.metric", "m.v")
    counted = value_counts(stacked, [*dims, "metric"], "v")

    def of(metric: str, value: Column) -> Column:
        return F.when(F.col("metric") == metric, value)

    def mean(metric: str) -> Column:
        return F.sum(of(metric, F.col("v") * F.col("n"))) / F.sum(of(metric, F.when(F.col("v").isNotNull(), F.col("n"))))

    counts = counted.groupBy(*dims).agg(
        F.sum(of("price", F.col("n"))).alias("sales"), mean("price").alias("mean_price"), mean("ppsqm").alias("mean_ppsqm"))
    medians = counted_medians(counted, [*dims, "metric"], "v").groupBy(*dims).agg(
        F.max(of("price", F.col("median"))).alias("median_price"), F.max(of("ppsqm", F.col("median"))).alias("median_ppsqm"))
    out = null_safe_join(counts, medians, dims)
    return out.select(*dims, "sales", "median_price", "mean_price", "median_ppsqm", "mean_ppsqm")


def approx_price_quantiles(clean: DataFrame, group: str = "region", accuracy: int = 10000) -> DataFrame:
    """Price quartiles per group from a mergeable quantile sketch.

    Each value is an actual price of the group whose rank is within
    ``n / accuracy`` of the exact rank; the sketch is combined map-side, so a
    hot group costs no more than a cold one.
    """
    q = F.percentile_approx("purchase_price", [0.25, 0.5, 0.75], accuracy)
    return (clean.where(F.col("purchase_price").isNotNull())
            .groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(group, "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def approx_distinct_properties(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct properties per normalised postcode (HyperLogLog++), never above the row count."""
    keyed = parsed.where(F.col("property_id").isNotNull()).withColumn("postcode", postcode_key("postcode"))
    agg = keyed.groupBy("postcode").agg(F.approx_count_distinct("property_id", rsd).alias("est"),
                                        F.count(F.lit(1)).alias("rows"))
    return agg.select("postcode", F.least("est", "rows").cast("bigint").alias("properties"), "rows")


SLICES = ("region", "locality", "year", "month", "is_strata", "nature_of_property")


def sales_metrics_by_slice(clean: DataFrame, slices: Sequence[str] = SLICES) -> DataFrame:
    """The metrics of ``sales_metrics`` for several slicings at once.

    Each sale is stacked once per slicing as a (``slice``, ``value``) row,
    ``value`` being the dimension's value as text (null stays null and is its
    own group), and the stacked rows go through one count-and-mean aggregate
    and one distributed ranking.  So all slicings share one scan, one
    aggregate and one ranking instead of a job per slicing, and the medians
    stay exact.
    """
    pick = F.explode(F.array(*[
        F.struct(F.lit(s).alias("slice"), F.col(s).cast("string").alias("value")) for s in slices]))
    stacked = (clean.select("purchase_price", "price_per_sqm", pick.alias("s"))
               .select("s.slice", "s.value", "purchase_price", "price_per_sqm"))
    return sales_metrics(stacked, ("slice", "value"))


def _change(now: str, before: str) -> Column:
    """Relative change from ``before`` to ``now``; null without a positive earlier value."""
    return F.when(F.col(before) > 0, F.col(now) / F.col(before) - F.lit(1.0))


def price_trend(monthly: DataFrame, group: str = "region") -> DataFrame:
    """Month-on-month and year-on-year change of the median price per group.

    ``monthly`` holds one row per (group, ``month``) with ``sales`` and
    ``median_price`` (the output of ``sales_metrics``).  The earlier value is
    the same group's row for the previous calendar month and for the same
    month a year before, found by an equi-join on the shifted month, so a gap
    in the months gives a null change instead of comparing with whatever row
    came before.  Rows without a month are left out: they have no place in
    time.  A month that is not ``yyyy-MM`` text finds no earlier row.
    """
    rows = materialize(monthly.where(F.col("month").isNotNull())
                       .select(group, "month", "sales", "median_price"))

    def shifted(months: int, name: str) -> DataFrame:
        start = F.try_to_date(F.concat(F.col("month"), F.lit("-01")), "yyyy-MM-dd")
        later = F.date_format(F.add_months(start, months), "yyyy-MM")
        return checked_broadcast(rows.select(F.col(group).alias(f"_{name}_g"), later.alias(f"_{name}_m"),
                                             F.col("median_price").alias(name)))

    def attach(left: DataFrame, right: DataFrame, name: str) -> DataFrame:
        cond = F.col(group).eqNullSafe(F.col(f"_{name}_g")) & (F.col("month") == F.col(f"_{name}_m"))
        return left.join(right, cond, "left").drop(f"_{name}_g", f"_{name}_m")

    out = attach(attach(rows, shifted(1, "prev_month_median"), "prev_month_median"),
                 shifted(12, "prev_year_median"), "prev_year_median")
    return out.select(group, "month", "sales", "median_price",
                      "prev_month_median", _change("median_price", "prev_month_median").alias("mom_change"),
                      "prev_year_median", _change("median_price", "prev_year_median").alias("yoy_change"))
