"""Weekly sale-file lines: the plain line table, raw DAT files and archive members."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleyard.sources.archives import archive_lines, decode_utf8, split_lines

LINE_COLUMNS = ["source_file", "line_no", "value"]
DAT_GLOB = "*.[dD][aA][tT]"


@F.pandas_udf(T.StringType())
def _decoded(content: pd.Series) -> pd.Series:
    return content.map(decode_utf8, na_action="ignore")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (a file or a folder of files)."""
    return spark.read.parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session has cores.

    A table stored as one small file with one row group is read by a single
    task, and so is everything up to its first shuffle.  Then a round-robin
    repartition to the core count pays for itself.  A scan of a large table
    already yields many partitions and is returned unchanged, with no shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def read_dat_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the top-level ``*.DAT`` files (any case) in a folder.

    Each file is read whole and split into numbered lines at '\\n', '\\r\\n'
    or '\\r'.  Undecodable bytes are dropped.  Columns: source_file, line_no,
    value, received_at (the file's modification time).
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", DAT_GLOB)
             .option("recursiveFileLookup", "false").load(folder))
    text = _decoded(F.col("content"))
    return (files.select(F.element_at(F.split("path", "/"), -1).alias("source_file"),
                         F.col("modificationTime").alias("received_at"),
                         text.alias("text"))
            .select("source_file", "received_at",
                    F.posexplode(split_lines("text")).alias("pos", "value"))
            .select("source_file", (F.col("pos") + 1).cast("int").alias("line_no"),
                    "value", "received_at"))


def sale_line_scan(lines: DataFrame, archives: DataFrame | None = None) -> DataFrame:
    """Every line of every weekly file, plain and archived, with its source position.

    Nothing is filtered or deduplicated.  ``from_archive`` marks archive lines
    and ``archive_name`` names the archive they came from (null for plain
    files).  Row count is the plain line count plus the archive line count.
    """
    plain = lines.select(*LINE_COLUMNS, F.lit(False).alias("from_archive"),
                         F.lit(None).cast("string").alias("archive_name"))
    if archives is None:
        return plain
    packed = archive_lines(archives).select(*LINE_COLUMNS, F.lit(True).alias("from_archive"),
                                            "archive_name")
    return plain.unionByName(packed)
