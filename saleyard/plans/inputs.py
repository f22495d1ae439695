"""The inputs of the sales jobs, read from one folder of Parquet tables.

``dat_lines`` holds the plain weekly files as lines, ``dat_archives`` the ZIP
deliveries, ``gazetteer`` the postcode and place reference and
``locality_aliases`` the unofficial locality names.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleyard.operators.parse import parse_sales
from saleyard.operators.quality import REQUIRED_COLUMNS
from saleyard.sources.archives import archive_lines, read_zip_files
from saleyard.sources.lines import read_dat_files, read_table, sale_line_scan, spread
from saleyard.sources.lookups import alias_scan, gazetteer_scan, normalize_headers, read_csv_text, require_columns


@dataclass
class SalesInputs:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """An input table with its headers trimmed and in lower case."""
        return normalize_headers(read_table(self.spark, f"{self.folder.rstrip('/')}/{name}.parquet"))

    def _checked(self, name: str) -> DataFrame:
        """The table, once it is sure to have the columns that jobs need."""
        return require_columns(self.table(name), REQUIRED_COLUMNS[name], name)

    @cached_property
    def lines(self) -> DataFrame:
        return spread(self._checked("dat_lines"))

    @cached_property
    def archives(self) -> DataFrame:
        return spread(self._checked("dat_archives"))

    @cached_property
    def gazetteer(self) -> DataFrame:
        return gazetteer_scan(self.table("gazetteer"))

    @cached_property
    def aliases(self) -> DataFrame:
        return alias_scan(self.table("locality_aliases"))

    def all_lines(self) -> DataFrame:
        """Plain and archived lines together (see ``sale_line_scan``)."""
        return sale_line_scan(self.lines, self.archives)

    def parsed(self) -> DataFrame:
        """Typed staging rows of every sale line, plain and archived."""
        return parse_sales(self.all_lines())

    def dated_lines(self) -> DataFrame:
        """All lines with the time at which their file, or its archive, was received."""
        packed = self.archives.select("archive_name", F.col("received_at").alias("archived_at"))
        dated = archive_lines(self.archives).join(packed, "archive_name").select("source_file", "line_no", "value",
                                                                                  F.col("archived_at").alias("received_at"))
        return self.lines.select("source_file", "line_no", "value", "received_at").unionByName(dated)

    def plain_fields(self) -> DataFrame:
        """Positional fields of the plain weekly files' sale lines."""
        from saleyard.operators.parse import positional_fields, sale_record_filter
        return positional_fields(sale_record_filter(self.lines))


@dataclass
class InputsReceived(SalesInputs):
    """The inputs as far as they were received before a moment, or from it on; lookups are whole."""

    before: dt.datetime | None = None
    since: dt.datetime | None = None

    def table(self, name: str) -> DataFrame:
        found = super().table(name)
        if name not in ("dat_lines", "dat_archives"):
            return found
        if self.before:
            found = found.where(F.col("received_at") < F.lit(self.before))
        return found.where(F.col("received_at") >= F.lit(self.since)) if self.since else found


class DeliveredFiles(SalesInputs):
    """The same inputs from a folder as it is delivered.

    It holds the weekly ``*.DAT`` files, ``*.ZIP`` archives of them, and the
    lookups ``gazetteer.csv`` and ``locality_aliases.csv``.
    """

    def table(self, name: str) -> DataFrame:
        if name == "dat_lines":
            return read_dat_files(self.spark, self.folder)
        if name == "dat_archives":
            return read_zip_files(self.spark, self.folder)
        return normalize_headers(read_csv_text(self.spark, f"{self.folder.rstrip('/')}/{name}.csv"))
