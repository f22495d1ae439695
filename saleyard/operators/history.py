"""The history of published sales: every version of each sale with the time it was valid.

Which line stands for a sale changes when a better one arrives, or when a newer copy
of an archive takes lines back.  So each line has a time from which it counts and
perhaps one until which it does.  All versions of a sale follow from these times in one
pass, however many deliveries there were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleyard.operators.dedupe import asc_nulls_last, per_row_group
from saleyard.sources.archives import all_members, member_lines


def dated_copies(archives: DataFrame) -> DataFrame:
    """Lines of every archived file as long as they count: until an archive with a later name brings the same file.

    Columns: source_file, line_no, value, since, until.
    """
    members = all_members(archives)
    received = archives.select("archive_name", F.col("received_at").alias("since"))
    later = Window.partitionBy("source_file").orderBy(F.desc("archive_name")).rowsBetween(Window.unboundedPreceding, -1)
    copies = (members.select("archive_name", "source_file").join(received, "archive_name")
              .withColumn("until", F.min("since").over(later)))
    counted = copies.where(F.col("until").isNull() | (F.col("until") > F.col("since")))
    return member_lines(members).join(counted, ["archive_name", "source_file"]).select("source_file", "line_no", "value", "since", "until")


def dated_lines(lines: DataFrame, archives: DataFrame) -> DataFrame:
    """All lines, plain and archived, with the times from which and until which they count."""
    plain = lines.select("source_file", "line_no", "value", F.col("received_at").alias("since"))
    return plain.withColumn("until", F.lit(None).cast(plain.schema["since"].dataType)).unionByName(dated_copies(archives))


def sale_periods(parsed: DataFrame) -> DataFrame:
    """The winning row of each sale over time: the parsed columns, ``valid_from`` and ``valid_to``.

    ``parsed`` carries ``since`` and ``until``.  Of the lines of a sale that count for the same time only the best is
    kept, before the shuffle, so a sale has at most as many as there are deliveries.
    """
    names = [c for c in parsed.columns if c not in ("since", "until")]
    order = [*asc_nulls_last("contract_date"), *asc_nulls_last("purchase_price"), F.col("source_file"), F.col("line_no")]
    best = F.min(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], F.struct(*names).alias("row")))
    group = [g.alias(f"g{i}") for i, g in enumerate(per_row_group())]
    keys = [f"g{i}" for i in range(len(group))]
    versions = (parsed.groupBy(*group, "since", "until").agg(best.alias("best"))
                .groupBy(*keys).agg(F.collect_list(F.struct("best", "since", "until")).alias("versions")))
    moments = F.array_sort(F.array_compact(F.array_distinct(F.concat("versions.since", "versions.until"))))

    def winner(moment):
        counting = F.filter("versions", lambda v: (v.since <= moment) & (v.until.isNull() | (v.until > moment)))
        return F.struct(moment.alias("at"), F.array_min(counting).best.row.alias("row"))

    timeline = versions.select("versions", moments.alias("moments")).select(F.transform("moments", winner).alias("t"))
    changes = timeline.select(F.filter("t", lambda w, i: (i == 0) | ~w.row.eqNullSafe(F.get("t", i - 1).row)).alias("c"))
    periods = changes.select(F.explode(F.transform("c", lambda w, i: F.struct(
        w.row.alias("row"), w.at.alias("valid_from"), F.get("c", i + 1).at.alias("valid_to")))).alias("p"))
    return periods.where("p.row is not null").select("p.row.*", "p.valid_from", "p.valid_to")
