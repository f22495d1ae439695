"""Price growth from properties that were sold more than once.

Each pair of successive sales of a property says how prices moved between two
quarters.  Pairs are summed per region and pair of quarters; those sums are all
that the least-squares levels depend on, and there are at most a few thousand a
region however many sales there are.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleyard.operators.ranking import distributed_rank

MOST_CHANGE = 10.0  # a price over ten times the other is taken for a mistake


def quarter(day: Column) -> Column:
    """``yyyy-Qn`` of a date."""
    return F.concat(F.date_format(day, "yyyy"), F.lit("-Q"), F.quarter(day))


def repeat_pairs(clean: DataFrame) -> DataFrame:
    """Each sale of a property with the next one, where they tell a change between quarters.

    Successive sales are neighbours in one sorted table, so a property with very many sales isn't gathered in a task.
    """
    sales = clean.where(F.col("property_id").isNotNull() & F.col("contract_date").isNotNull() & (F.col("purchase_price") > 0)).select(
        "property_id", "contract_date", "source_file", "line_no", "region", "purchase_price")
    ranked = distributed_rank(sales, [F.col(c) for c in ("property_id", "contract_date", "source_file", "line_no")], "rank")
    earlier = ranked.select((F.col("rank") + 1).alias("rank"), F.col("property_id").alias("same"), F.col("contract_date").alias("earlier_date"),
                            F.col("purchase_price").alias("earlier_price"))
    change = F.col("later_price") / F.col("earlier_price")
    return (ranked.join(earlier, "rank").where(F.col("property_id") == F.col("same"))
            .select("region", "property_id", "earlier_date", "earlier_price", F.col("contract_date").alias("later_date"),
                    F.col("purchase_price").alias("later_price"))
            .where((quarter(F.col("earlier_date")) != quarter(F.col("later_date")))
                   & (change >= 1 / MOST_CHANGE) & (change <= MOST_CHANGE)))


def _levels(links: pd.DataFrame) -> Iterable[tuple]:
    """(quarter, pairs, index) of one region, from the number and summed growth of the pairs between two quarters."""
    quarters = sorted(set(links["earlier"]) | set(links["later"]))
    at = {q: i for i, q in enumerate(quarters)}
    a, b, n = links["earlier"].map(at).to_numpy(), links["later"].map(at).to_numpy(), links["n"].to_numpy(float)
    pairs = np.bincount(a, n, len(quarters)) + np.bincount(b, n, len(quarters))
    square, growth = np.diag(pairs), np.zeros(len(quarters))
    np.add.at(square, (a, b), -n)
    np.add.at(square, (b, a), -n)
    np.add.at(growth, b, links["growth"])
    np.add.at(growth, a, -links["growth"])
    base = int(np.argmax(pairs))
    linked = np.zeros(len(quarters), bool)
    linked[base], before = True, 0
    while before < linked.sum():
        before = linked.sum()
        linked |= (square[linked] != 0).any(axis=0)
    free = linked.copy()
    free[base] = False  # its level is 0
    level = np.full(len(quarters), np.nan)
    level[base] = 0
    level[free] = np.linalg.solve(square[np.ix_(free, free)], growth[free])
    return zip(quarters, pairs.astype(int), 100 * np.exp(level))


def price_index(pairs: DataFrame) -> DataFrame:
    """Price level per region and quarter; the quarter with most pairs is 100, and those not linked to it are null."""
    links = pairs.groupBy("region", quarter(F.col("earlier_date")).alias("earlier"), quarter(F.col("later_date")).alias("later")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log("later_price") - F.log("earlier_price")).alias("growth"))

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(list(_levels(group)), columns=["quarter", "pairs", "price_index"])
        found.insert(0, "region", group["region"].iloc[0])
        return found

    solved = links.groupBy("region").applyInPandas(solve, "region string, quarter string, pairs bigint, price_index double")
    return solved.withColumn("price_index", F.when(~F.isnan("price_index"), F.col("price_index")))
