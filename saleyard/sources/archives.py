"""ZIP archives of weekly files: manifest and line expansion.

Unzipping has no Spark built-in, so a small ``mapInPandas`` worker opens each
archive and emits one row per member (its name, size and decoded text).  All
the rest — choosing which archive wins a member name, splitting text into
lines, numbering them — is plain Spark, so it partitions and shuffles like any
other job.  Archives are processed in parallel, one archive per task slot at a
time; an archive cannot be split, so parallelism is per archive.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The worker functions below run in Python tasks.  Shipping this module by
# value means executors need only pandas and the standard library, not an
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST_SCHEMA = (
    "archive_name string, member_name string, size_bytes bigint, "
    "is_weekly_file boolean, valid_utf8 boolean"
)
MEMBER_SCHEMA = "archive_name string, source_file string, text string"
ARCHIVE_LINE_COLUMNS = ["archive_name", "source_file", "line_no", "value"]

ZIP_GLOB = "*.[zZ][iI][pP]"

# A line ends at '\r\n', '\r' or '\n'.
LINE_BREAK = r"\r\n|\r|\n"


def read_zip_files(spark: SparkSession, folder: str) -> DataFrame:
    """The top-level ``*.zip`` files (any case) of a folder in the archive table's shape.

    Columns: archive_name (the file name), content (the bytes), received_at
    (the file's modification time).  Each file becomes one row, so one task
    reads one archive whole; ``archive_lines`` and ``archive_manifest`` take
    the result as they take the archive table.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", ZIP_GLOB)
             .option("recursiveFileLookup", "false").load(folder))
    return files.select(F.element_at(F.split("path", "/"), -1).alias("archive_name"), "content",
                        F.col("modificationTime").alias("received_at"))


def is_weekly_member(name: str) -> bool:
    """A member counts as a weekly file when it sits at the top level and ends in '.dat' (any case)."""
    return "/" not in name and "\\" not in name and name.lower().endswith(".dat")


def decode_utf8(data: bytes) -> str:
    """Text of a weekly file; bytes that aren't UTF-8 are dropped, all else stays."""
    return data.decode("utf-8", errors="ignore")


def _valid_utf8(data: bytes) -> bool:
    try:
        data.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


def _manifest_rows(batches: Iterator[pd.DataFrame], check_utf8: bool) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["archive_name"], batch["content"]):
            rows = []
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    valid = None
                    if check_utf8:
                        valid = True if info.is_dir() else _valid_utf8(zf.read(info))
                    rows.append((name, info.filename, info.file_size,
                                 is_weekly_member(info.filename), valid))
            yield pd.DataFrame(rows, columns=["archive_name", "member_name", "size_bytes",
                                              "is_weekly_file", "valid_utf8"])


def _member_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["archive_name"], batch["content"]):
            rows = []
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if not info.is_dir() and is_weekly_member(info.filename):
                        text = decode_utf8(zf.read(info))
                        rows.append((name, info.filename, text))
            yield pd.DataFrame(rows, columns=["archive_name", "source_file", "text"])


def archive_manifest(archives: DataFrame, check_utf8: bool = True) -> DataFrame:
    """One row per stored member of every archive, folders included.

    ``superseded`` is true when an archive with a later name (binary order)
    holds a member of the same name.  The per-name maximum is a small
    aggregate joined back on the member name.
    """
    members = archives.select("archive_name", "content").mapInPandas(
        lambda it: _manifest_rows(it, check_utf8), MANIFEST_SCHEMA)
    latest = members.groupBy("member_name").agg(F.max("archive_name").alias("latest_archive"))
    return (members.join(latest, "member_name", "left")
            .withColumn("superseded", F.col("archive_name") < F.col("latest_archive"))
            .select("archive_name", "member_name", "size_bytes", "is_weekly_file",
                    "superseded", "valid_utf8"))


def winning_members(archives: DataFrame) -> DataFrame:
    """(archive_name, source_file) of the copy that counts for each weekly member name.

    Only the archive's central directory is read here, not the member data.
    """
    manifest = archives.select("archive_name", "content").mapInPandas(
        lambda it: _manifest_rows(it, check_utf8=False), MANIFEST_SCHEMA)
    return (manifest.where("is_weekly_file")
            .groupBy(F.col("member_name").alias("source_file"))
            .agg(F.max("archive_name").alias("archive_name")))


def split_lines(text_col: str = "text") -> F.Column:
    """Array of lines of a text; a final line break adds no empty line and '' has no lines."""
    t = F.col(text_col)
    body = F.regexp_replace(t, r"(\r\n|\r|\n)\z", "")
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK, -1))


def member_lines(members: DataFrame) -> DataFrame:
    """The numbered lines of members (archive_name, source_file, text)."""
    return (members.select("archive_name", "source_file", F.posexplode(split_lines("text")).alias("pos", "value"))
            .select("archive_name", "source_file", (F.col("pos") + 1).cast("int").alias("line_no"), "value"))


def all_members(archives: DataFrame) -> DataFrame:
    """The text of every copy of every weekly member."""
    return archives.select("archive_name", "content").mapInPandas(_member_rows, MEMBER_SCHEMA)


def archive_lines(archives: DataFrame) -> DataFrame:
    """Lines of the top-level DAT members, the last archive by name winning each member name.

    Columns: archive_name, source_file, line_no (1-based), value.  Members are
    decoded as UTF-8 with undecodable bytes dropped.
    """
    return member_lines(all_members(archives).join(winning_members(archives), ["archive_name", "source_file"], "left_semi"))
