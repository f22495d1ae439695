"""Line dedup: drop lines that an earlier document already has, by keep bitmaps.

Lines travel as 128-bit hashes, range-partitioned and sorted by hash, document
and position.  Each task then streams its range: the first row of a hash names
the document that keeps the line, and the rows of other documents are dropped.
A hash that fills several ranges is settled by the edges, two rows a partition.
What comes back per document is a compressed bitmap of the lines to keep.

A line is compared without white space at its ends and with A-Z in lower case;
lines shorter than ``MIN_LINE`` characters always stay.

Defined cases: a null or empty text is one empty line; rows that repeat an id
are one document, so they don't drop each other's lines; a null id counts as
the largest; an empty table gives an empty result.  Other columns pass through.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleyard.llm.text import id_or_last, map_columns, read_table, saved, text_or_empty, version_of

MIN_LINE = 10

_LINE = "hi long, lo long, doc long, version long, line int, lines int"
_FOUND = _LINE + ", edge boolean, first boolean"


def _lines(doc: pa.Array, version: pa.Array, text: pa.Array) -> Iterator[dict]:
    """One row per line that is long enough to be compared."""
    keys, rows, places, totals = [], [], [], []
    for row, body in enumerate(text.to_pylist()):
        cut = body.encode("utf-8").split(b"\n")
        for place, line in enumerate(cut):
            key = line.strip(b" \t\n\x0b\x0c\r").lower()
            # Characters are counted only where bytes don't settle it already.
            if len(key) >= MIN_LINE and (len(key) >= 4 * MIN_LINE or len(key.decode("utf-8")) >= MIN_LINE):
                keys.append(xxhash.xxh3_128_digest(key))
                rows.append(row)
                places.append(place)
                totals.append(len(cut))
    halves = np.frombuffer(b"".join(keys), ">i8").astype(np.int64).reshape(-1, 2)
    rows = pa.array(rows, pa.int64())
    yield {"hi": halves[:, 0], "lo": halves[:, 1], "doc": doc.take(rows), "version": version.take(rows),
           "line": places, "lines": totals}


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From one sorted range: the rows whose document isn't the first to hold the line.

    The first hash of the range may have begun in an earlier one, so all its
    rows are passed on marked ``first``.  ``edge`` rows say which document is
    the first in this range to hold the range's first and last hash.
    """
    opening = current = holder = None
    for batch in batches:
        if not batch.num_rows:
            continue
        hi, lo, doc = (batch.column(i).to_numpy() for i in range(3))
        new = np.ones(len(hi), bool)
        new[1:] = (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])
        new[0] = (hi[0], lo[0]) != current
        starts = np.maximum.accumulate(np.where(new, np.arange(len(hi)), -1))
        holders = np.where(starts < 0, holder if holder is not None else 0, doc[np.maximum(starts, 0)])
        if opening is None:
            opening = (hi[0], lo[0])
            yield _found(batch.slice(0, 1), edge=True, first=True)
        in_opening = (hi == opening[0]) & (lo == opening[1])
        yield _found(batch.filter(pa.array(in_opening)), edge=False, first=True)
        yield _found(batch.filter(pa.array(~in_opening & (doc != holders))), edge=False, first=False)
        current, holder = (hi[-1], lo[-1]), holders[-1]
    if current is not None:
        last = {"hi": current[0], "lo": current[1], "doc": holder, "version": 0, "line": 0, "lines": 0}
        yield _found(pa.RecordBatch.from_pylist([{k: int(v) for k, v in last.items()}], schema=batch.schema),
                     edge=True, first=False)


def _found(rows: pa.RecordBatch, edge: bool, first: bool) -> pa.RecordBatch:
    flags = [pa.array(np.full(rows.num_rows, x)) for x in (edge, first)]
    return pa.RecordBatch.from_arrays([*rows.columns, *flags], names=[*rows.schema.names, "edge", "first"])


@F.pandas_udf(T.BinaryType())
def _bitmap(dropped: pd.Series, lines: pd.Series) -> pd.Series:
    """A compressed bitmap with one bit per line of the document, set where the line stays."""
    def pack(at, n):
        keep = np.ones(n, bool)
        keep[np.asarray(at)] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return pd.Series([pack(at, n) for at, n in zip(dropped, lines)], dtype=object)


@F.pandas_udf(T.StringType())
def _keep_lines(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    def keep(body, bits):
        if bits is None:
            return body
        stays = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))
        return "\n".join(line for line, stay in zip(body.split("\n"), stays) if stay)
    return pd.Series([keep(body, bits) for body, bits in zip(text, bitmap)], dtype=object)


def keep_bitmaps(docs: DataFrame) -> DataFrame:
    """(doc, version, keep, n_dropped) for the documents that lose a line; see ``text.version_of``."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = map_columns(docs.select(id_or_last(F.col("doc_id")), version_of(F.col("text")),
                                    text_or_empty(F.col("text"))), _LINE, _lines)
    order = ["hi", "lo", "doc", "version", "line"]
    found = saved(lines.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                  .mapInArrow(_repeats, _FOUND), "line_repeats")
    # Two edges a partition at most, so this table is bounded by the number of partitions.
    holders = found.where("edge").groupBy("hi", "lo").agg(F.min("doc").alias("holder"))
    across = (found.where("first and not edge").join(F.broadcast(holders), ["hi", "lo"])
              .where("doc != holder").select("doc", "version", "line", "lines"))
    dropped = found.where("not first and not edge").select("doc", "version", "line", "lines").unionByName(across)
    return (dropped.groupBy("doc", "version")
            .agg(F.collect_set("line").alias("dropped"), F.max("lines").alias("lines"))
            .select("doc", "version", _bitmap("dropped", "lines").alias("keep"),
                    F.size("dropped").cast("long").alias("n_dropped")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``row`` (the input row), ``kept`` (its text without repeated lines), ``n_lines`` and ``n_dropped``."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       id_or_last(F.col("doc_id")).alias("doc"), version_of(F.col("text")).alias("version"))
    text = text_or_empty(F.col("row.text"))
    return rows.join(keep_bitmaps(docs), ["doc", "version"], "left").select(
        "row", F.when(F.col("keep").isNull(), text).otherwise(_keep_lines(text, F.col("keep"))).alias("kept"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"))


def deduplicated_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_chars`` set to the new length."""
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return drop_repeated_lines(docs).select(
        *[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of lines, how many of them repeat an earlier document, and the rest's digest."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
