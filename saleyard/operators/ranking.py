"""Global ranks and exact medians without sending a group to one task.

A plain ``row_number()`` over an unpartitioned window, or a per-group window,
moves every row of the table (or of a hot group) into a single task.  Here
the table is range-partitioned on the full sort key instead, so a hot group
is spread over many tasks, and each row's rank is its position inside its
partition plus the number of rows in the partitions before it.  The
per-partition counts form a table with one row per partition, which is the
only thing broadcast.

The numbered table is checkpointed, so the partition numbering is fixed once
and both its readers see the same rows.  Set ``spark.checkpoint.dir`` (the
cluster's shared folder); see ``saleyard.session.checkpoint_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleyard.operators.joins import checked_broadcast
from saleyard.session import checkpoint_dir, materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def distributed_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                     partitions: int | None = None) -> DataFrame:
    """Add a 0-based, contiguous ``rank_col`` over ``order`` (ascending as given).

    ``order`` must identify rows (end it with a unique key) so ties are
    broken the same way on every run.  The result is checkpointed.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    checkpoint_dir(spark)
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # At most one row per partition, so this window and broadcast stay tiny.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    return (numbered.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + local)
            .drop("_part", "_offset", "_mid"))


def exact_medians(df: DataFrame, group_cols: Sequence[str], value_col: str,
                  tiebreak: Sequence[str], out_col: str = "median") -> DataFrame:
    """Exact median of ``value_col`` per group, over non-null values.

    For an even count it is the mean of the two middle values.  Groups
    without values are absent; join the result back to keep them.  Null group
    values form their own group.  ``tiebreak`` columns make each row's sort
    key unique, so equal values spread over partitions.
    """
    vals = df.where(F.col(value_col).isNotNull()).select(*group_cols, value_col, *tiebreak)
    order = [F.col(c).asc_nulls_first() for c in (*group_cols, value_col, *tiebreak)]
    ranked = distributed_rank(vals, order, "_rank")
    bounds = ranked.groupBy(*group_cols).agg(F.min("_rank").alias("_start"),
                                             F.count(F.lit(1)).alias("_n"))
    # Stored, as measuring their size and joining them would each run the aggregate.
    wanted = materialize(bounds.select(
        *group_cols,
        F.explode(F.array_distinct(F.array(
            (F.col("_start") + F.floor((F.col("_n") - 1) / 2)).cast("bigint"),
            (F.col("_start") + F.floor(F.col("_n") / 2)).cast("bigint")))).alias("_rank")))
    # Two rows a group at most: while that is small, the ranking itself needn't move again.
    picked = ranked.select("_rank", value_col).join(checked_broadcast(wanted), "_rank")
    return picked.groupBy(*group_cols).agg(F.avg(value_col).alias(out_col))


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Each group's distinct values with their number of rows ``n``, nulls included, stored in order.

    ``part`` numbers the ordered partitions; ``counted_medians`` needs it.
    """
    keys = [*group_cols, value_col]
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(counted.repartitionByRange(partitions, *keys).withColumn("part", F.spark_partition_id()))


def counted_medians(counts: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str = "median") -> DataFrame:
    """The medians of ``exact_medians`` from stored ``value_counts``.

    The rows per partition tell which one or two partitions hold the middle of a
    group.  Only the group's values in those are ranked, so a hot group stays spread.
    """
    rows = counts.where(F.col(value_col).isNotNull()).select(
        F.struct(*group_cols).alias("_group"), F.col(value_col).alias("_value"), "n", "part")
    group = Window.partitionBy("_group")
    middle = (rows.groupBy("_group", "part").agg(F.sum("n").alias("_rows"))
              .withColumn("_end", F.sum("_rows").over(group.orderBy("part")))
              .withColumn("_all", F.sum("_rows").over(group))
              .select("_group", "part", (F.col("_end") - F.col("_rows")).alias("_before"), "_end",
                      F.floor((F.col("_all") - 1) / 2).alias("_low"), F.floor(F.col("_all") / 2).alias("_high"))
              .where("_before <= _high AND _end > _low").withColumn("_before", F.min("_before").over(group)))
    so_far = group.orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (rows.join(checked_broadcast(materialize(middle)), ["_group", "part"])
              .withColumn("_last", F.col("_before") + F.sum("n").over(so_far)))
    return (ranked.where("_last > _low AND _last - n <= _high")
            .groupBy("_group").agg(F.avg("_value").alias(out_col)).select("_group.*", out_col))
