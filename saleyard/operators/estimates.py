"""Estimate sale prices from earlier sales, with a Spark ML model that can be kept and used again."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleyard.functions import postcode_key
from saleyard.operators.joins import checked_broadcast
from saleyard.operators.metrics import null_safe_join

KINDS = ("region", "kind", "area_band", "zoning", "district_code", "area_code")
USUAL = (0.03, 0.97)  # quantiles of the prices
MOST = 1e12  # no estimate is higher


def _features(sales: DataFrame) -> DataFrame:
    """What a sale's price depends on, as text to tell apart; nothing of it comes from a price."""
    kind = F.concat_ws("|", F.coalesce("nature_of_property", F.lit("")), "is_strata")
    band = F.when(F.col("area_sqm") > 0, F.floor(F.log2("area_sqm") * 2)).cast("string")
    return (sales.withColumn("kind", kind).withColumn("area_band", F.concat_ws("|", band, kind))
            .withColumn("area_code", postcode_key("postcode")).select("*", *[F.concat(F.lit("="), F.coalesce(c, F.lit(""))).alias(f"{c}_of") for c in KINDS]))


def learn_prices(sales: DataFrame) -> PipelineModel | None:
    """Fit log prices of sales with a price above 0; None without any.

    Nominal and mistyped prices count as the lowest and highest usual ones, so that they hardly bend the fit.
    """
    priced = sales.where("purchase_price > 0")
    usual = priced.agg(F.percentile_approx("purchase_price", list(USUAL), 10_000)).first()[0]
    if usual is None:
        return None
    price = F.least(F.greatest("purchase_price", F.lit(usual[0])), F.lit(usual[1]))
    rows = _features(priced).select(*[f"{c}_of" for c in KINDS], F.log(price).alias("label"))
    numbers = StringIndexer(inputCols=[f"{c}_of" for c in KINDS], outputCols=[f"{c}_no" for c in KINDS], handleInvalid="keep")
    flags = OneHotEncoder(inputCols=numbers.getOutputCols(), outputCols=[f"{c}_flags" for c in KINDS], handleInvalid="keep")
    joined = VectorAssembler(inputCols=flags.getOutputCols(), outputCol="features")
    fit = LinearRegression(regParam=0.01, maxIter=50)
    return Pipeline(stages=[numbers, flags, joined, fit]).fit(rows)


def estimate_prices(model: PipelineModel, sales: DataFrame) -> DataFrame:
    """Adds ``estimate``, a finite price above 0, to each sale."""
    names = sales.columns
    found = model.transform(_features(sales).select(*names, *[f"{c}_of" for c in KINDS]))
    return found.select(*names, F.least(F.exp("prediction"), F.lit(MOST)).alias("estimate"))


def median_errors(estimated: DataFrame, learned_from: DataFrame) -> dict[str, float]:
    """Median error of the estimates, and of taking the median price of the region; as differences of log prices."""
    learned = learned_from.where("purchase_price > 0")
    medians = learned.groupBy("region").agg(F.percentile_approx("purchase_price", 0.5, 100_000).alias("typical"))
    overall = learned.agg(F.percentile_approx("purchase_price", 0.5, 100_000)).first()[0]
    known = null_safe_join(estimated.where("purchase_price > 0"), checked_broadcast(medians), ["region"])
    off = [F.percentile_approx(F.abs(F.log(F.coalesce(F.col(c), F.lit(overall))) - F.log("purchase_price")), 0.5, 100_000).alias(c)
           for c in ("estimate", "typical")]
    row = known.agg(*off).first()
    return {"median_error": row.estimate, "benchmark_error": row.typical}
