"""Star schema for dashboards: location, geocode, date and property dimensions, and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleyard.functions import NSW_REGION_RULES, classify_region, whole_dollars
from saleyard.operators.dedupe import keep_first

FACT_COLUMNS = (
    "source_file", "line_no", "address", "locality", "postcode", "purchase_price", "contract_date",
    "settlement_date", "area_sqm", "zoning", "nature_of_property", "primary_purpose", "property_id",
    "district_code", "dealing_number", "is_strata", "latitude", "longitude", "price_per_sqm",
    "year", "month", "region", "geocode_method",
)


def location_id(locality, postcode) -> F.Column:
    """Stable surrogate key of a (locality, postcode): SHA-256 of the two values."""
    return F.sha2(F.concat_ws("\u0000", locality, postcode), 256)


def dim_location(aliased: DataFrame, rules=NSW_REGION_RULES) -> DataFrame:
    """One row per distinct non-null (locality, postcode) with its region and surrogate key."""
    keys = (aliased.where(F.col("locality").isNotNull() & F.col("postcode").isNotNull())
            .select("locality", "postcode").distinct())
    return keys.select(location_id(F.col("locality"), F.col("postcode")).alias("location_id"),
                       "locality", "postcode", classify_region("postcode", rules).alias("region"))


def dim_geocode(key_table: DataFrame) -> DataFrame:
    """Coordinates and method per (locality, postcode) from the cascade's resolved keys."""
    return key_table.select("locality", "postcode", "latitude", "longitude", "geocode_method")


def dim_date(clean: DataFrame) -> DataFrame:
    """Calendar of every distinct contract and settlement date.

    day_of_week numbers Sunday as 1 through Saturday as 7.
    """
    dates = (clean.select(F.explode(F.array("contract_date", "settlement_date")).alias("date_key"))
             .where(F.col("date_key").isNotNull()).distinct())
    d = F.col("date_key")
    return dates.select(d, F.year(d).alias("year"), F.date_format(d, "yyyy-MM").alias("month"),
                        F.quarter(d).alias("quarter"), F.dayofweek(d).alias("day_of_week"))


def fact_sales(cascade: DataFrame) -> DataFrame:
    """The typed fact table: cascade rows with the price rounded to whole dollars as bigint."""
    return cascade.withColumn("purchase_price", whole_dollars("purchase_price")).select(*FACT_COLUMNS)


def dim_property(clean: DataFrame) -> DataFrame:
    """One row per property from its latest sale (latest date, nulls lose; then latest position).

    ``sales`` counts the property's clean sales.  One map-side combined aggregate.
    """
    sales = clean.where(F.col("property_id").isNotNull()).select(
        "property_id", "address", "locality", "postcode", "area_sqm", "is_strata", "contract_date",
        "source_file", "line_no")
    order = [F.col("contract_date").isNotNull(), F.col("contract_date"), F.col("source_file"),
             F.col("line_no")]
    latest = keep_first(sales, [F.col("property_id")], order, largest=True, count_col="sales")
    return latest.select("property_id", "address", "locality", "postcode", "area_sqm", "is_strata",
                         F.col("contract_date").alias("last_contract_date"), "sales")


def write_partitioned_fact(fact: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Store the fact table split into year / region folders, sorted by locality within each.

    Rows are range-partitioned on (year, region, locality, position) first, so
    a large year and region is spread over several tasks and files instead of
    one, and each task writes few folders.  Reading back with a filter on year
    or region opens only the matching folders.  Replaces the previous table.
    """
    spark = fact.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (fact.repartitionByRange(n, "year", "region", "locality", "source_file", "line_no")
                .sortWithinPartitions("year", "region", "locality"))
    (laid_out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year", "region").parquet(path))
    return read_partitioned_fact(spark, path, fact.schema)


def read_partitioned_fact(spark, path: str, schema=None) -> DataFrame:
    """Read the stored fact table; partition values come back typed from the given schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
