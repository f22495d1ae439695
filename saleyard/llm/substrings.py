"""Substring dedup: remove passages that occur anywhere else, by parsing against shared reference blocks.

Any ``WINDOW`` consecutive words that start at two places are removed at both.

- Every window picks an anchor, its phrase of ``ANCHOR`` words with the
  smallest hash.  Neighbouring windows mostly pick the same one, and together
  they form a block, about one for every 14 words.  Equal windows pick equal
  anchors, so only blocks with the same anchor can share a window.
- The distinct blocks of all documents are the reference.  A document is parsed
  against it greedily: block by block, as long as the whole block occurs again,
  which makes one long factor out of a copied passage.
- At the ends of factors a block agrees with others in part only.  There, and
  only there, the single windows are looked up among those of all reference
  blocks with that anchor.

Blocks travel as hashes; an anchor, block or window held by very many documents
is counted before it is shuffled and is never gathered in one task.

Defined cases: a null or empty text has no words; a text shorter than a window
loses none; repeated rows are copies like any others and lose their long texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleyard.llm.common_keys import join_counted
from saleyard.llm.text import (hash_phrases, hash_words, id_or_last, map_columns, mix, read_table, saved, text_or_empty,
                               version_of)

WINDOW = 35
ANCHOR = 10

_BLOCK = "anchor long, block long, doc long, version long, start int, windows int"
_WINDOW = "hash long, doc long, version long, start int, held long"
_PARSED = T.StructType([T.StructField("kept", T.StringType()), T.StructField("n_words", T.LongType()),
                        T.StructField("n_removed", T.LongType())])


def _blocks(doc: pa.Array, version: pa.Array, text: pa.Array) -> Iterator[dict]:
    rows, made = [], {"anchor": [], "block": [], "start": [], "windows": []}
    for row, body in enumerate(text.to_pylist()):
        hashes = hash_words(body.encode("utf-8").split())
        if len(hashes) < WINDOW:
            continue
        phrases, windows = hash_phrases(hashes, ANCHOR), hash_phrases(hashes, WINDOW)
        picked = np.lib.stride_tricks.sliding_window_view(phrases, WINDOW - ANCHOR + 1).argmin(axis=1)
        picked += np.arange(len(picked))
        first = np.flatnonzero(np.diff(picked, prepend=-1))
        count = np.diff(first, append=len(picked))
        # The first and last window overlap, so with the length they say the whole block.
        block = mix(mix(windows[first], windows[first + count - 1]), count.astype(np.uint64))
        rows.append(np.full(len(first), row))
        for name, values in zip(made, (phrases[picked[first]].view(np.int64), block.view(np.int64), first, count)):
            made[name].append(values)
    if rows:
        at = pa.array(np.concatenate(rows))
        yield {"doc": doc.take(at), "version": version.take(at),
               **{k: pa.array(np.concatenate(v)).cast(pa.int64() if k in ("anchor", "block") else pa.int32()) for k, v in made.items()}}


def _windows(doc: pa.Array, version: pa.Array, text: pa.Array, starts: pa.Array, counts: pa.Array,
             held: pa.Array) -> Iterator[dict]:
    """The hashes of the windows in the listed blocks of each document."""
    columns = zip(doc.to_pylist(), version.to_pylist(), text.to_pylist(), starts.to_pylist(), counts.to_pylist(), held.to_pylist())
    for d, v, body, start, count, times in columns:
        hashes = hash_phrases(hash_words(body.encode("utf-8").split()), WINDOW)
        at = np.concatenate([np.arange(a, a + n) for a, n in zip(start, count)])
        yield {"hash": hashes[at].view(np.int64), "doc": np.full(len(at), d), "version": np.full(len(at), v),
               "start": at.astype(np.int32), "held": np.repeat(times, count)}


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, version, start, windows): runs of windows of each document that start somewhere else too."""
    texts = docs.select(id_or_last(F.col("doc_id")).alias("doc"), version_of(F.col("text")).alias("version"),
                        text_or_empty(F.col("text")).alias("text"))
    blocks = saved(map_columns(texts, _BLOCK, _blocks), "blocks")
    shared = saved(blocks.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("block") == F.max("block")).alias("alike"))
                   .where("n > 1"), "shared_anchors")
    met = saved(join_counted(blocks, shared, ["anchor"]).drop("n"), "met_blocks")

    reference = saved(met.where("not alike").groupBy("anchor", "block").agg(
        F.count(F.lit(1)).alias("held"), F.min(F.struct("doc", "version", "start", "windows")).alias("one")), "reference")
    again = reference.where("held > 1").select("anchor", "block", F.col("held").alias("n"))
    factors = met.where("alike").unionByName(join_counted(met.where("not alike"), again, ["anchor", "block"]).drop("n"))

    # A document may stand for many reference blocks, but for no more than it has words.
    listed = reference.select("one.*", "held").groupBy("doc", "version").agg(
        F.sort_array(F.collect_list(F.struct("start", "windows", "held"))).alias("all"))
    windows = saved(map_columns(
        texts.join(listed, ["doc", "version"]).select("doc", "version", "text", "all.start", "all.windows", "all.held"),
        _WINDOW, _windows).distinct(), "windows")
    twice = windows.groupBy("hash").agg(F.sum("held").alias("times")).where("times > 1").select("hash")
    ends = windows.where("held = 1").join(twice, "hash").select("doc", "version", "start", F.lit(1).alias("windows"))
    return factors.select("doc", "version", "start", "windows").unionByName(ends)


@F.pandas_udf(_PARSED)
def _without(text: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
    """Each text without the words under its repeated windows; kept words are joined by one space."""
    out = []
    for body, start, count in zip(text, starts, counts):
        words = body.encode("utf-8").split()
        total = len(words)
        if start is not None and len(start):
            edges = np.zeros(total + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, np.add(start, count) + (WINDOW - 1), -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        out.append((b" ".join(words).decode("utf-8"), total, total - len(words)))
    return pd.DataFrame(out, columns=["kept", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``row`` (the input row) with ``kept`` (the words that stay), ``n_words`` and ``n_removed``."""
    spans = repeated_spans(docs).groupBy("doc", "version").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       id_or_last(F.col("doc_id")).alias("doc"), version_of(F.col("text")).alias("version"))
    return rows.join(spans, ["doc", "version"], "left").select(
        "row", _without(text_or_empty(F.col("row.text")), F.col("spans.start"), F.col("spans.windows")).alias("parsed")
    ).select("row", "parsed.*")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words, how many stand in repeated passages, and the digest of the rest."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
