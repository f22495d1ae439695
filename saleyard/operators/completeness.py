"""How complete deliveries are: files against the counts in their trailer, and months against late filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleyard.operators.dedupe import dedupe_per_row
from saleyard.operators.parse import record_type

STATED = ("lines", "sale_lines", "legal_lines")  # fields 1 to 3 of a trailer
LONGEST_DELAY = 23  # months


def file_completeness(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Each file's lines, those its trailer states, and whether they agree.

    ``members`` names the archives' weekly files (source_file); those without any line are listed too.
    """
    kind = F.upper(F.regexp_replace(record_type(), r"(?U)^\s+|\s+\z", ""))
    trailer = F.max(F.when(kind == "Z", F.struct("line_no", "value")))
    counted = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), F.count_if(kind == "B").alias("sale_lines"),
                                               F.count_if(kind == "C").alias("legal_lines"), trailer.alias("trailer"))
    empty = members.select("source_file").distinct().join(counted, "source_file", "left_anti").select(
        "source_file", *[F.lit(0).cast("bigint").alias(c) for c in STATED], F.lit(None).cast(counted.schema["trailer"].dataType).alias("trailer"))
    fields = F.split(F.col("trailer.value"), ";", -1)

    def stated(place: int) -> Column:
        text = F.get(fields, F.lit(place))
        return F.when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint"))

    found = counted.unionByName(empty).select("source_file", *STATED, *[stated(k).alias(f"stated_{c}") for k, c in enumerate(STATED, 1)])
    agree = [F.coalesce(F.col(c) == F.col(f"stated_{c}"), F.lit(False)) for c in STATED]
    return found.withColumn("complete", agree[0] & agree[1] & agree[2])


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def month_completeness(parsed: DataFrame) -> DataFrame:
    """Sales known per contract month, and how many to expect once late filings have arrived.

    ``parsed`` carries ``received_at``.  The growth from one delay to the next, seen in months old enough to show it,
    is applied to the months that are not.  Sales are counted per month and delay; only these few counts, 24 for each
    month, are worked on further.
    """
    spark = parsed.sparkSession
    first, last = parsed.agg(F.min(_month(F.col("received_at"))), F.max(_month(F.col("received_at")))).first()
    if first is None:
        return spark.createDataFrame([], "month string, known bigint, expected double, completeness double")
    sales = dedupe_per_row(parsed, {"known_at": F.min("received_at")}).where(F.col("contract_date").isNotNull())
    month = _month(F.col("contract_date"))
    counts = {(r.month, r.delay): r.n for r in sales.select(month.alias("month"), (_month(F.col("known_at")) - month).alias("delay"))
              .where(F.col("month").between(first, last) & F.col("delay").between(0, LONGEST_DELAY))
              .groupBy("month", "delay").agg(F.count(F.lit(1)).alias("n")).collect()}
    known = {}
    for m in range(first, last + 1):
        total = 0
        for d in range(LONGEST_DELAY + 1):
            total += counts.get((m, d), 0)
            known[m, d] = total
    growth = {}
    for d in range(1, LONGEST_DELAY + 1):
        old = range(first, last - d + 1)
        before = sum(known[m, d - 1] for m in old)
        growth[d] = sum(known[m, d] for m in old) / before if before else 1.0
    rows = []
    for m in range(first, last + 1):
        sure = known[m, LONGEST_DELAY]
        expected = float(sure)
        for d in range(last - m + 1, LONGEST_DELAY + 1):
            expected *= growth.get(d, 1.0)
        rows.append((f"{m // 12:04d}-{m % 12 + 1:02d}", sure, expected, sure / expected if sure else None))
    return spark.createDataFrame(rows, "month string, known bigint, expected double, completeness double")
