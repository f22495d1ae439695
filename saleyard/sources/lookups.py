"""Lookup tables: the locality alias list and the postcode gazetteer."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleyard.functions import locality_key, postcode_key

ALIAS_COLUMNS = ("locality", "postcode", "canonical_locality")
GAZETTEER_REQUIRED = ("postcode", "place_name", "latitude", "longitude")
GAZETTEER_COLUMNS = ("postcode", "place_name", "state_name", "state_code",
                     "latitude", "longitude", "accuracy")


class MissingColumnsError(ValueError):
    """An input lacks columns that its jobs need."""


def normalize_name(name: str, snake_case: bool = False) -> str:
    """Column name trimmed and lower-cased; optionally runs of blanks or hyphens become '_'."""
    n = name.strip().lower()
    return re.sub(r"[\s\-]+", "_", n) if snake_case else n


def normalize_headers(df: DataFrame, snake_case: bool = False) -> DataFrame:
    """Rename every column to its normalised name (metadata only, no job runs)."""
    return df.toDF(*[normalize_name(c, snake_case) for c in df.columns])


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    present = {normalize_name(c) for c in df.columns}
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> DataFrame:
    """Fail before any job starts when ``df`` lacks a required column."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a delimited file with a header, every value as text, taken literally.

    '#' is data rather than a comment marker, and spaces around values are kept.
    """
    return (spark.read.option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("inferSchema", False).csv(path))


def alias_scan(aliases: DataFrame) -> DataFrame:
    """Alias rows unchanged, plus their normalised join keys.

    ``locality_key`` and ``canonical_key`` collapse white space, strip and
    title-case; ``postcode_key`` keeps digits zero-padded to four.
    """
    df = require_columns(normalize_headers(aliases), ALIAS_COLUMNS, "alias list")
    return df.select(
        *[F.col(c).cast("string").alias(c) for c in ALIAS_COLUMNS],
        locality_key(F.col("locality").cast("string")).alias("locality_key"),
        postcode_key(F.col("postcode").cast("string")).alias("postcode_key"),
        locality_key(F.col("canonical_locality").cast("string")).alias("canonical_key"),
    )


def gazetteer_scan(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer rows matched by column name, with typed coordinates and normalised keys.

    ``state_code`` is optional and null when absent; the other four required
    columns must exist.
    """
    df = require_columns(normalize_headers(gazetteer), GAZETTEER_REQUIRED, "gazetteer")
    cols = set(df.columns)

    def text(name: str):
        return F.col(name).cast("string") if name in cols else F.lit(None).cast("string")

    return df.select(
        text("postcode").alias("postcode"),
        text("place_name").alias("place_name"),
        text("state_name").alias("state_name"),
        text("state_code").alias("state_code"),
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        text("accuracy").alias("accuracy"),
        postcode_key(text("postcode")).alias("postcode_key"),
        locality_key(text("place_name")).alias("place_key"),
    )


def state_filter(gazetteer: DataFrame, state: str = "NSW") -> DataFrame:
    """Rows whose state code, upper-cased but untrimmed, equals ``state``; null codes drop out."""
    return gazetteer.where(F.upper("state_code") == F.lit(state))


def complete_coordinates(gazetteer: DataFrame) -> DataFrame:
    """Rows carrying both a latitude and a longitude."""
    return gazetteer.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
