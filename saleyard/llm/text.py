"""What the document operators share: how words are cut and hashed, and how a row is told apart.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Other Unicode spaces belong to words.
``bytes.split()`` in Python splits on exactly the same six characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleyard.session import run_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
WORD_BREAK = r"[\x20\x09-\x0D]+"
LAST_ID = 2**63 - 1  # where a null document id sorts: after all others


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Plans that read a table twice then compute it once, and a lost executor
    costs no recomputation.  Parquet keeps it smaller than a checkpoint.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def version_of(text: Column) -> Column:
    """A 64-bit fingerprint that, beside the document id, tells apart rows that share an id."""
    return F.xxhash64(text_or_empty(text))


def id_or_last(doc_id: Column) -> Column:
    """The document id as a number to join and compare by; null counts as the largest."""
    return F.coalesce(doc_id.cast("long"), F.lit(LAST_ID))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case; all other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def map_columns(df: DataFrame, schema: str, rows: Callable[..., Iterable[dict]]) -> DataFrame:
    """Run ``rows(*columns)`` on each Arrow batch; it yields dictionaries of output columns."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string
    out = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for made in rows(*batch.columns):
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x := made[f.name], pa.Array) else pa.array(x, f.type) for f in out], schema=out)

    return df.mapInArrow(run, schema)


def slices(batch_text: pa.Array, most: int = 8_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch with about ``most`` bytes of text each, so that long documents don't add up."""
    ends = np.cumsum([len(t) for t in batch_text.cast(pa.binary()).to_pylist()]) if len(batch_text) else []
    first = 0
    while first < len(batch_text):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most)))
        yield first, last
        first = last


_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of hashes; the order of the pair counts."""
    x = (a ^ (a >> np.uint64(29))) * _ODD + b
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_phrases(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive words, by doubling; empty with fewer words."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, block, span, at = None, hashes, 1, 0
    while True:
        if length & 1:
            part = block[at:at + count]
            out = part if out is None else mix(out, part)
            at += span
        length >>= 1
        if not length:
            return out
        block = mix(block[:-span], block[span:])
        span *= 2
