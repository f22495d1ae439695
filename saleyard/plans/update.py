"""Bring the published sales tables up to date with a delivery, changing only the sales it touches.

``publish_layers`` stores the clean sales and the geocode cascade as base layers.
``apply_delivery`` then parses the new lines only and compares them with the stored
row of the same sale.  Where a newer archive takes back the line that stood for a
sale, that sale's lines are read again.  Both tables get one layer with the changed
sales, and readers see both updated, or neither.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleyard.operators.aliases import apply_aliases
from saleyard.operators.dedupe import dedupe_per_row
from saleyard.operators.geocode import geocode_cascade
from saleyard.operators.joins import checked_broadcast
from saleyard.operators.parse import KEY_COLUMNS, STAGING_COLUMNS, parse_sales
from saleyard.plans.clean import CLEAN_COLUMNS, enrich
from saleyard.plans.inputs import InputsReceived, SalesInputs
from saleyard.session import materialize, run_folder
from saleyard.sources import registry
from saleyard.sources.archives import winning_members
from saleyard.sources.layers import KEY, read_layers, sale_key

TABLES = ("clean_sales", "geocode_cascade")
UPDATE_SINCE = dt.datetime(2024, 12, 24)
_CARRIED = ("archive_name", KEY)


def _publish(spark: SparkSession, clean: DataFrame, inp: SalesInputs, over: dict[str, list[str]]) -> None:
    """Write a layer of both tables; sales that are not ``present`` have no other values."""
    paths = {t: run_folder(spark, t) for t in TABLES}
    clean.write.parquet(paths["clean_sales"])
    stored = spark.read.parquet(paths["clean_sales"])
    geocode_cascade(materialize(apply_aliases(stored, inp.aliases)), inp.gazetteer).write.parquet(paths["geocode_cascade"])
    registry.record_together(spark, {t: (path, None) for t, path in paths.items()}, over)


def publish_layers(inp: SalesInputs) -> None:
    """Publish both tables anew, each as one layer."""
    parsed = parse_sales(inp.all_lines(), ("archive_name",))
    clean = enrich(dedupe_per_row(parsed).withColumn(KEY, sale_key()), carry=_CARRIED)
    _publish(inp.spark, clean.withColumn("present", F.lit(True)), inp, {t: [] for t in TABLES})


def apply_delivery(inp: SalesInputs, new: SalesInputs) -> DataFrame:
    """Apply the lines and archives of ``new``, which are also part of ``inp``; returns the sales that changed.

    ``change`` is 'added', 'removed' or 'changed'; ``old`` and ``row`` hold the clean row before and after.
    """
    spark = inp.spark
    layers = registry.current_layers(spark, *TABLES)
    stored = read_layers(spark, layers["clean_sales"], helpers=True)
    members = checked_broadcast(materialize(winning_members(inp.archives)))
    copy = ["source_file", "archive_name"]
    taken_back = checked_broadcast(materialize(
        stored.where("archive_name is not null").join(members, copy, "left_anti").select(KEY)))

    lines = new.all_lines()
    arrived = lines.where("archive_name is null").unionByName(lines.join(members, copy, "left_semi"))
    fresh = parse_sales(arrived, ("archive_name",)).withColumn(KEY, sale_key())
    if not taken_back.isEmpty():
        again = parse_sales(inp.all_lines(), ("archive_name",)).withColumn(KEY, sale_key())
        fresh = fresh.unionByName(again.join(taken_back, KEY, "left_semi"))
    fresh = materialize(fresh)
    touched = checked_broadcast(materialize(fresh.select(KEY).unionByName(taken_back).distinct()))
    before = materialize(stored.join(touched, KEY, "left_semi").select(*CLEAN_COLUMNS, *_CARRIED))

    parsed = [*KEY_COLUMNS, *STAGING_COLUMNS, *_CARRIED]
    after = enrich(dedupe_per_row(fresh.select(*parsed).unionByName(before.join(taken_back, KEY, "left_anti").select(*parsed))), carry=_CARRIED)

    def side(rows: DataFrame, is_new: bool) -> DataFrame:
        return rows.select(KEY, F.lit(is_new).alias("is_new"), "archive_name", F.struct(*CLEAN_COLUMNS).alias("row"))

    def of(is_new: bool, column: str) -> Column:
        return F.max(F.when(F.col("is_new") == is_new, F.col(column)))

    both = side(before, False).unionByName(side(after, True)).groupBy(KEY).agg(
        of(False, "row").alias("old"), of(True, "row").alias("row"), of(False, "archive_name").alias("old_archive"), of(True, "archive_name").alias("archive_name"))
    changed = ~F.col("old").eqNullSafe(F.col("row"))
    delta = materialize(both.where(changed | ~F.col("old_archive").eqNullSafe(F.col("archive_name"))))
    if not delta.isEmpty():
        layer = delta.select(*[F.col(f"row.{c}").alias(c) for c in CLEAN_COLUMNS], *_CARRIED, F.col("row").isNotNull().alias("present"))
        _publish(spark, layer, inp, layers)
    kind = F.when(F.col("old").isNull(), "added").when(F.col("row").isNull(), "removed").otherwise("changed")
    return delta.where(changed).select(kind.alias("change"), "old", "row")


def delivery_update(spark: SparkSession, folder: str, since: dt.datetime = UPDATE_SINCE) -> DataFrame:
    """Publish the sales received before a moment, apply what came later, and list the sales that changed."""
    publish_layers(InputsReceived(spark, folder, before=since))
    changes = apply_delivery(SalesInputs(spark, folder), InputsReceived(spark, folder, since=since))
    own = [F.coalesce(f"row.{c}", f"old.{c}").alias(c) for c in ("dealing_number", "property_id")]
    return changes.select("change", "row.source_file", "row.line_no", F.col("old.source_file").alias("old_source_file"),
                          F.col("old.line_no").alias("old_line_no"), *own, "row.purchase_price", F.col("old.purchase_price").alias("old_purchase_price"),
                          "row.contract_date", F.col("old.contract_date").alias("old_contract_date"))
