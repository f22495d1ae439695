"""Locality aliases: unofficial sale localities rewritten to canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleyard.functions import locality_key, postcode_key
from saleyard.operators.joins import checked_broadcast
from saleyard.session import run_folder


NAMED_KEYS = 20  # conflicting keys that the error message itself names


class ConflictingAliasError(ValueError):
    """Alias keys map to two different canonical names; ``path`` holds the table of all of them."""

    def __init__(self, message: str, path: str):
        super().__init__(message)
        self.path = path


def alias_lookup(scanned_aliases: DataFrame) -> DataFrame:
    """(locality_key, postcode_key) -> canonical_key, one row per key.

    Rows equal after normalisation count once; rows without a target or with
    a null key part are dropped.  Fails when keys have two different non-null
    targets, with the path of a table that names every such key.
    """
    rows = (scanned_aliases
            .where(F.col("locality_key").isNotNull() & F.col("postcode_key").isNotNull()
                   & F.col("canonical_key").isNotNull())
            .select("locality_key", "postcode_key", "canonical_key").distinct())
    lookup = rows.groupBy("locality_key", "postcode_key").agg(
        F.min("canonical_key").alias("canonical_key"),
        F.count(F.lit(1)).alias("_targets"))
    conflicts = lookup.where(F.col("_targets") > 1).select("locality_key", "postcode_key")
    first = conflicts.orderBy("locality_key", "postcode_key").limit(NAMED_KEYS).collect()
    if first:
        path = run_folder(rows.sparkSession, "alias_conflicts")
        rows.join(conflicts, ["locality_key", "postcode_key"]).write.parquet(path)
        keys = ", ".join(f"({r.locality_key!r}, {r.postcode_key!r})" for r in first)
        raise ConflictingAliasError(f"{conflicts.count()} alias keys have several canonical names, such as {keys}; "
                                    f"all of them: {path}", path)
    return lookup.drop("_targets")


def apply_aliases(sales: DataFrame, scanned_aliases: DataFrame) -> DataFrame:
    """Normalise locality and postcode, then replace aliased localities.

    A sale whose (locality_key, postcode_key) has a canonical name takes it;
    others keep their normalised locality.  One hop only; address and region
    are not rebuilt; every other column is carried unchanged and the row
    count does not change.
    """
    lookup = checked_broadcast(alias_lookup(scanned_aliases).select(
        F.col("locality_key").alias("_lk"), F.col("postcode_key").alias("_pk"), "canonical_key"))
    cols = sales.columns
    keyed = (sales.withColumn("locality", locality_key("locality"))
             .withColumn("postcode", postcode_key("postcode")))
    joined = keyed.join(lookup, (F.col("locality") == F.col("_lk")) & (F.col("postcode") == F.col("_pk")),
                        "left")
    return joined.withColumn("locality", F.coalesce("canonical_key", "locality")).select(*cols)
