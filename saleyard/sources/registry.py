"""Which folder holds the current copy of each published table, and what its run reported.

Every run writes to a folder of its own, so readers of an earlier copy are never
disturbed.  Recording the folder is what replaces the table: ``current`` always
reads the latest recorded copy.  Tables that belong together are recorded as one
file, so that readers find all of them replaced, or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from saleyard.session import checkpoint_dir

SCHEMA = "table string, path string, published_at timestamp, report map<string, double>, layers array<string>"


def _place(spark: SparkSession) -> str:
    """Beside the sessions' own folders: Spark adds a new one to the checkpoint folder in each session."""
    return f"{checkpoint_dir(spark).rstrip('/').rsplit('/', 1)[0]}/published_tables"


def record(spark: SparkSession, table: str, path: str, report: dict[str, float | None] | None = None) -> None:
    """Make ``path`` the current copy of ``table`` and keep the figures its run reported."""
    record_together(spark, {table: (path, report)})


def record_together(spark: SparkSession, tables: dict[str, tuple[str, dict[str, float | None] | None]],
                    over: dict[str, list[str]] | None = None) -> None:
    """Make each path the current copy of its table, all at the same moment.

    For tables in ``over`` the path holds changes to the layers listed there, oldest first (see ``sources.layers``).
    """
    rows = [(table, path, None, {str(k): float(v) for k, v in (report or {}).items() if v is not None},
             [*over[table], path] if over and table in over else None) for table, (path, report) in tables.items()]
    (spark.createDataFrame(rows, SCHEMA).withColumn("published_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(_place(spark)))


def published(spark: SparkSession) -> DataFrame:
    """Every recorded run: table, path, time and reported figures."""
    return spark.read.schema(SCHEMA).parquet(_place(spark))


def _latest(spark: SparkSession, tables: tuple[str, ...]) -> dict[str, Row]:
    last = {r.table: r.last for r in published(spark).where(F.col("table").isin(*tables)).groupBy("table")
            .agg(F.max_by(F.struct("path", "layers"), "published_at").alias("last")).collect()}
    missing = [t for t in tables if t not in last]
    if missing:
        raise LookupError(f"no run has published {', '.join(missing)}")
    return last


def current_layers(spark: SparkSession, *tables: str) -> dict[str, list[str]]:
    """The layers of tables that are kept as such, as they are at one moment."""
    return {t: r.layers for t, r in _latest(spark, tables).items()}
