"""Ordinary market sales, told from nominal, part-share, multi-property and mistyped prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleyard.functions import coerce_number
from saleyard.operators.joins import checked_broadcast
from saleyard.operators.metrics import null_safe_join
from saleyard.operators.ranking import exact_medians
from saleyard.session import materialize

PEER_GROUP = ["region", "year", "nature_of_property", "is_strata"]
FAR_OFF = 5  # median deviations from the median log price


def market_sales(clean: DataFrame) -> DataFrame:
    """Clean sales with the ``reason`` why their price tells nothing (null for market sales), and their peers' typical price.

    ``clean`` carries ``percent_interest`` as text, and ``several``, true where a dealing covers several properties.
    """
    share = coerce_number("percent_interest")
    judged = materialize(clean.withColumn("reason", F.when(F.col("purchase_price").isNull() | (F.col("purchase_price") <= 0), "no_price")
                                          .when((share > 0) & (share < 100), "part_share")
                                          .when(F.col("several"), "several_properties")).drop("percent_interest", "several"))
    peers = judged.where("reason is null").select(*PEER_GROUP, F.log("purchase_price").alias("p"), "source_file", "line_no")

    def with_median(rows: DataFrame, value: str, name: str) -> DataFrame:
        found = materialize(exact_medians(rows, PEER_GROUP, value, ["source_file", "line_no"], name))
        return null_safe_join(rows, checked_broadcast(found), PEER_GROUP)

    off = with_median(peers, "p", "m").withColumn("off", F.abs(F.col("p") - F.col("m")))
    spread = (with_median(off, "off", "d").groupBy(*PEER_GROUP)
              .agg(F.count(F.lit(1)).alias("peers"), F.first("m").alias("m"), F.first("d").alias("d")))
    known = null_safe_join(judged, checked_broadcast(materialize(spread)), PEER_GROUP)
    outlier = F.col("reason").isNull() & (F.col("d") > 0) & (F.abs(F.log("purchase_price") - F.col("m")) > FAR_OFF * F.col("d"))
    return (known.withColumn("reason", F.when(outlier, "outlier").otherwise(F.col("reason")))
            .withColumn("peers", F.coalesce("peers", F.lit(0))).withColumn("typical_price", F.exp("m")).drop("m", "d"))
