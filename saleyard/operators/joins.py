"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookups up to this many rows and bytes are broadcast to every task.
# Gazetteer-sized tables (thousands of places, well under a megabyte) fall far
# below both; a lookup derived from the sales themselves (distinct keys,
# fuzzy fixes) is broadcast only while it stays this small, and above either
# bound the join is a shuffle join on its keys, with adaptive execution
# splitting skewed keys.  The byte bound keeps what each executor receives
# small however wide the rows are.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 128 * 1024 * 1024

_FIXED_WIDTH = 8  # bytes counted for a number, date, time or flag, and per-value overhead


def _value_bytes(field: T.StructField) -> Column:
    """Estimated bytes of one column's value: its UTF-8 or binary length, else a fixed width."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        size = F.octet_length(c)
    elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        size = F.octet_length(F.to_json(F.struct(c)))
    else:
        size = F.lit(0)
    return F.coalesce(size, F.lit(0)) + F.lit(_FIXED_WIDTH)


def checked_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(lookup)`` when it has at most ``max_rows`` rows and ``max_bytes`` bytes, else ``lookup``.

    One aggregate, combined in each task first, counts the rows and sums their
    estimated size.
    """
    row_bytes = sum((_value_bytes(f) for f in lookup.schema.fields), F.lit(0))
    stats = lookup.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes")).first()
    small = stats["rows"] <= max_rows and stats["bytes"] <= max_bytes
    return F.broadcast(lookup) if small else lookup
