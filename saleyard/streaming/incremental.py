"""Incremental staging: process only weekly files and archives not yet processed.

The store under ``root`` has three parts:

* ``batches/<batch_id>/`` — staging rows of one run's files and archives,
  written to a folder no other run uses;
* ``members/<batch_id>/`` — the weekly members of that run's archives, with or
  without sale lines;
* ``ledger/<batch_id>/`` — one small file listing the files and archives
  that batch covers.  Writing it is the commit.

A run lists the inputs received up to a cut-off, drops those already in the
ledger, parses the rest, writes their rows as a new batch and then commits.
A run stopped before its commit leaves a batch that no ledger entry names:
readers ignore it and the next run processes those inputs again, so no line
is lost and none is stored twice.  Nothing is ever rewritten or deleted.

Units are taken up in the order they were received.  So a store with a
``lookback`` lists only what was received since its newest committed unit, less
that time, and old lines are not read again.  The time must cover how late a
file can land after its ``received_at``.  Without it every run lists all inputs.

Readers see the committed batches with the archive rule applied: for each
member name in ``members`` only the copy from the archive whose name sorts last counts,
so a re-delivered week replaces what it supersedes whenever it arrives.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from saleyard.operators.joins import checked_broadcast
from saleyard.operators.parse import parse_sales
from saleyard.session import checkpoint_dir
from saleyard.sources.archives import archive_lines, winning_members

LEDGER_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("batch_id", T.StringType()),
])

STAGED_SCHEMA = (
    "source_file string, line_no int, address string, locality string, postcode string, "
    "purchase_price double, contract_date date, settlement_date date, area_sqm double, zoning string, "
    "nature_of_property string, primary_purpose string, property_id string, district_code string, "
    "dealing_number string, is_strata boolean, archive_name string"
)

MEMBER_SCHEMA = "source_file string, archive_name string, batch_id string"

KIND_FILE = "file"
KIND_ARCHIVE = "archive"


@dataclass
class RunResult:
    batch_id: str | None
    units: int
    committed: bool


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Parquet under ``path``, or None when nothing has been written there yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


def _received_since(inputs: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """The rows received at ``mark`` or later, or at no known time; the scan skips what is older."""
    if mark is None:
        return inputs
    received = F.col("received_at")
    return inputs.where((received >= F.lit(mark).cast(inputs.schema["received_at"].dataType)) | received.isNull())


class StagingStore:
    """An append-only staging store with a commit ledger (see the module notes)."""

    def __init__(self, spark: SparkSession, root: str, lookback: dt.timedelta | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lookback = lookback

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    @property
    def batches_path(self) -> str:
        return f"{self.root}/batches"

    def ledger(self) -> DataFrame:
        """Every committed (kind, name, received_at, batch_id)."""
        found = _read_or_none(self.spark, f"{self.ledger_path}/*", LEDGER_SCHEMA)
        return found if found is not None else self.spark.createDataFrame([], LEDGER_SCHEMA)

    def pending(self, lines: DataFrame, archives: DataFrame, until=None, max_units: int | None = None) -> DataFrame:
        """Files and archives received up to ``until`` that no committed batch covers, oldest first."""
        if self.lookback is not None and (newest := self.ledger().agg(F.max("received_at")).first()[0]):
            lines, archives = (_received_since(inputs, newest - self.lookback) for inputs in (lines, archives))
        files = lines.groupBy(F.col("source_file").alias("name")).agg(F.min("received_at").alias("received_at"))
        units = (files.select(F.lit(KIND_FILE).alias("kind"), "name", "received_at")
                 .unionByName(archives.select(F.lit(KIND_ARCHIVE).alias("kind"),
                                              F.col("archive_name").alias("name"), "received_at")))
        if until is not None:
            units = units.where(F.col("received_at") <= F.lit(until))
        todo = units.join(self.ledger().select("kind", "name"), ["kind", "name"], "left_anti")
        if max_units is not None:
            todo = todo.orderBy("received_at", "kind", "name").limit(max_units)
        return todo

    def run(self, lines: DataFrame, archives: DataFrame, until=None, max_units: int | None = None,
            commit: bool = True) -> RunResult:
        """Process one batch of pending inputs and commit it.

        ``commit=False`` writes the batch and stops before the commit, as a
        run interrupted at its last step would.
        """
        batch_id = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        checkpoint_dir(self.spark)
        todo = self.pending(lines, archives, until, max_units).checkpoint(eager=True)
        n, oldest, undated = todo.agg(F.count(F.lit(1)), F.min("received_at"), F.count_if(F.col("received_at").isNull())).first()
        if n == 0:
            return RunResult(None, 0, False)
        if not undated:
            lines, archives = (_received_since(inputs, oldest) for inputs in (lines, archives))
        files = todo.where(F.col("kind") == KIND_FILE).select(F.col("name").alias("source_file"))
        packs = todo.where(F.col("kind") == KIND_ARCHIVE).select(F.col("name").alias("archive_name"))
        plain = (lines.join(files, "source_file", "left_semi")
                 .select("source_file", "line_no", "value", F.lit(None).cast("string").alias("archive_name")))
        packed = archive_lines(archives.join(packs, "archive_name", "left_semi")).select(
            "source_file", "line_no", "value", "archive_name")
        staged = (parse_sales(plain.unionByName(packed), carry=("archive_name",))
                  .withColumn("batch_id", F.lit(batch_id)))
        staged.write.mode("overwrite").parquet(f"{self.batches_path}/{batch_id}")
        (winning_members(archives.join(packs, "archive_name", "left_semi"))
         .select("source_file", "archive_name", F.lit(batch_id).alias("batch_id"))
         .write.parquet(f"{self.root}/members/{batch_id}"))
        if not commit:
            return RunResult(batch_id, n, False)
        (todo.select("kind", "name", "received_at", F.lit(batch_id).alias("batch_id"))
         .coalesce(1).write.mode("overwrite").parquet(f"{self.ledger_path}/{batch_id}"))
        return RunResult(batch_id, n, True)

    def catch_up(self, lines: DataFrame, archives: DataFrame, max_units: int | None = None) -> int:
        """Run until nothing is pending, ``max_units`` files and archives at a time; returns how many were processed.

        Stopped at any moment and called again, it goes on where the last commit left off.
        """
        done = 0
        while (result := self.run(lines, archives, max_units=max_units)).units:
            done += result.units
        return done

    def staged(self) -> DataFrame:
        """Committed staging rows with superseded archive members left out."""
        batch_ids = checked_broadcast(self.ledger().select("batch_id").distinct())
        rows = _read_or_none(self.spark, f"{self.batches_path}/*")
        if rows is None:
            return self.spark.createDataFrame([], STAGED_SCHEMA)
        rows = rows.join(batch_ids, "batch_id", "left_semi").drop("batch_id")
        packed = rows.where(F.col("archive_name").isNotNull())
        members = self.spark.read.schema(MEMBER_SCHEMA).parquet(f"{self.root}/members/*")
        latest = (members.join(batch_ids, "batch_id", "left_semi")
                  .groupBy("source_file").agg(F.max("archive_name").alias("archive_name")))
        kept = packed.join(latest, ["source_file", "archive_name"], "left_semi")
        return rows.where(F.col("archive_name").isNull()).unionByName(kept)
