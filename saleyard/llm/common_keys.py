"""Joins in which a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleyard.operators.joins import checked_broadcast

COMMON = 10_000  # rows from which a key is joined apart


def join_counted(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with the one row per key of ``facts``, whose column ``n`` counts the key's rows.

    A shuffle would gather a common key in one task.  Common keys are few, at most
    one for every ``COMMON`` rows, so their facts go to the rows instead, if they
    fit; all other keys are shuffled.  Both tables are read twice, so they should be stored.
    """
    common = checked_broadcast(facts.where(F.col("n") >= COMMON))
    rare = facts.where(F.col("n") < COMMON)
    return rows.join(common, keys).unionByName(rows.join(common.select(*keys), keys, "left_anti").join(rare, keys))
