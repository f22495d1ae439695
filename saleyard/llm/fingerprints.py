"""Document fingerprints from the content words that follow common words.

A common word (an article, a preposition, "is") is an anchor; the next
``CHAIN`` content words after it, skipping common ones, form a signature.
Menus and lists have few anchors, so running text decides the fingerprint.  One
word in eight, chosen by its hash, is an anchor as well, so that a text without
common words has signatures too.

A fingerprint is the whole set of a text's signatures, and likeness is the
Jaccard similarity of two such sets.  ``compare_neighbours`` compares each
document with an edited copy and with the next one; ``similar_fingerprints``
finds all pairs above a likeness.

Defined cases: a text too short for a signature is one signature by itself; a
null text is an empty one; rows that repeat an id are ordered by their text's
hash; a null id comes last; a single document is followed by itself.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleyard.llm.common_keys import join_counted
from saleyard.llm.quality import STOP_WORDS
from saleyard.llm.text import hash_words, map_columns, mix, read_table, saved, text_or_empty, version_of
from saleyard.operators.joins import checked_broadcast

CHAIN = 2
_PUNCTUATION = b".,;:!?\"'()[]"
_COMMON = np.sort(hash_words(sorted({w.encode() for words in STOP_WORDS.values() for w in words.split()})))


def signatures(text: str) -> np.ndarray:
    """The sorted 32-bit hashes of the text's distinct signatures."""
    body = text.encode("utf-8")
    hashes = hash_words([w.strip(_PUNCTUATION) for w in body.lower().split()])
    common = _COMMON[np.minimum(np.searchsorted(_COMMON, hashes), len(_COMMON) - 1)] == hashes
    content = np.flatnonzero(~common)
    anchors = np.flatnonzero(common | (hashes & np.uint64(7) == 0))
    first = np.searchsorted(content, anchors, side="right")
    fits = first + CHAIN <= len(content)
    anchors, first = anchors[fits], first[fits]
    if not len(anchors):
        return np.array([xxhash.xxh32_intdigest(body)], np.uint32)
    made = hashes[anchors]
    for step in range(CHAIN):
        made = mix(made, hashes[content[first + step]])
    return np.unique((made >> np.uint64(32)).astype(np.uint32))


def written(mark: np.ndarray) -> str:
    """A fingerprint as text: the number of signatures, then all of them."""
    return f"{len(mark)}:{base64.b64encode(mark.astype('<u4').tobytes()).decode()}"


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two signature sets, from 0 to 1."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of another."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


_MARKED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _compare(doc_id: int | None, text: str, mark, following: str, next_mark) -> dict:
    new = edited(text, following)
    new_mark = signatures(new)
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(new.encode("utf-8")).hexdigest(),
            "fingerprint": written(mark), "edited_fingerprint": written(new_mark),
            "near_edited": likeness(mark, new_mark), "near_next": likeness(mark, next_mark)}


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the next.  A closing row is the next document of the last one in its range."""
    names = [f.split()[0] for f in _MARKED.split(", ")]
    kinds = {"doc_id": pa.int64(), "n_chars": pa.int64(), "near_edited": pa.float64(), "near_next": pa.float64()}
    before = None
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            done = []
            for doc_id, text, closing in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                mark = signatures(text)
                if before is not None:
                    done.append(_compare(*before, text, mark))
                before = None if closing else (doc_id, text, mark)
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in done], kinds.get(n, pa.string())) for n in names], names=names)


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, its edited text and how like it they and the next document are.

    The next document is the one with the next smaller id; after the smallest comes the largest.  Documents are dealt
    into ranges of ids.  The first text of each range is looked up beforehand and also closes the range before, so the
    texts move once and each range is judged by itself.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))  # a null id comes last
    ranges = 4 * parts
    cuts = docs.agg(F.percentile_approx(number, [k / ranges for k in range(1, ranges)], 100 * ranges)).first()[0]
    if cuts is None:
        return docs.where("false").select(F.lit(0).cast("long").alias("number")).mapInArrow(lambda batches: iter(()), _MARKED)
    bounds = np.array(cuts, np.int64)

    @F.pandas_udf("int")
    def range_of(ids):
        return type(ids)(len(bounds) - np.searchsorted(bounds, ids.to_numpy(), side="left"))

    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), number.alias("number"), text_or_empty(F.col("text")).alias("text"))
    # One row a range: its greatest id, then that document's text, and the range before it.
    greatest = saved(docs.select(number.alias("number")).withColumn("part", range_of("number")).groupBy("part").agg(F.max("number").alias("number")), "ranges")
    first = saved(numbered.join(checked_broadcast(greatest), "number").groupBy("part").agg(F.min_by("text", version_of(F.col("text"))).alias("text")), "first_texts")
    in_order = Window.orderBy("part")
    last_part = F.max("part").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    closing = first.select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("number"), "text",
                           F.coalesce(F.lag("part").over(in_order), last_part).alias("part"), F.lit(True).alias("closing"))
    texts = numbered.withColumn("part", range_of("number")).withColumn("closing", F.lit(False)).unionByName(closing)
    return (texts.repartitionByRange(parts, "part").sortWithinPartitions("part", "closing", F.desc("number"), version_of(F.col("text")))
            .select("doc_id", "text", "closing").mapInArrow(_neighbours, _MARKED))


def _sets(doc_id: pa.Array, text: pa.Array) -> Iterator[dict]:
    for first in range(0, len(text), 500):
        marks = [signatures(t) for t in text.slice(first, 500).to_pylist()]
        yield {"doc_id": doc_id.slice(first, 500), "class_id": [xxhash.xxh3_128_hexdigest(m.tobytes()) for m in marks],
               "n_signatures": [len(m) for m in marks], "signatures": [m.view(np.int32) for m in marks]}


def fingerprint_classes(docs: DataFrame) -> DataFrame:
    """Every document's signatures and the id of its class: documents with equal signatures share one."""
    return map_columns(docs.select(F.col("doc_id").cast("long"), text_or_empty(F.col("text"))),
                       "doc_id long, class_id string, n_signatures int, signatures array<int>", _sets)


def similar_fingerprints(documents: DataFrame, least: float = 0.75) -> DataFrame:
    """``class_id``, ``similar_id`` and ``likeness`` of all pairs of classes that are at least ``least`` alike.

    ``documents`` is a stored result of ``fingerprint_classes`` and says which documents a class holds, so copies aren't
    paired with one another.  Classes are partitioned by the number of their signatures, so that similar ones lie in
    the same partition or the next.  There they meet by their rarest signatures only: two sets that are alike enough
    share one of those.  Pairs whose remaining signatures can't suffice are dropped before the sets are compared.
    """
    classes = saved(documents.select("class_id", "n_signatures", "signatures").dropDuplicates(["class_id"]), "classes")
    listed = classes.select("class_id", "n_signatures", F.explode("signatures").alias("signature"))
    # A signature of one class alone leads to no other; it only counts as one of the rarest.
    counts = saved(listed.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "signature_counts")
    by_rarity = Window.partitionBy("class_id").orderBy("n", "signature")
    behind = F.count(F.lit(1)).over(Window.partitionBy("class_id")) - F.row_number().over(by_rarity)
    needed = F.ceil(F.col("n_signatures") * least - 1e-9)
    rarest = saved(join_counted(listed, counts, ["signature"]).withColumn("behind", behind).where(F.col("behind") + 1 >= needed)
                   .select("class_id", "signature", F.col("n_signatures").alias("size"), "behind",
                           F.floor(F.log("n_signatures") / (-1.0001 * math.log(least))).alias("part")), "rarest_signatures")

    larger = rarest.select("signature", F.col("class_id").alias("similar_id"), F.col("size").alias("similar_size"),
                           F.col("behind").alias("similar_behind"), F.explode(F.array("part", F.col("part") - 1)).alias("part"))
    shared = (F.col("size") + F.col("similar_size")) * (least / (1 + least)) - 1e-9
    pairs = rarest.join(larger, ["signature", "part"]).where(
        (F.struct("size", "class_id") < F.struct(F.col("similar_size").alias("size"), F.col("similar_id").alias("class_id")))
        & (F.col("size") >= F.col("similar_size") * least - 1e-9)
        & (1 + F.least("behind", "similar_behind") >= shared)).select("class_id", "similar_id").distinct()
    both = F.size(F.array_intersect("signatures", "others"))
    others = classes.select(F.col("class_id").alias("similar_id"), F.col("signatures").alias("others"))
    return (pairs.join(classes, "class_id").join(others, "similar_id")
            .select("class_id", "similar_id", (both / (F.size("signatures") + F.size("others") - both)).alias("likeness"))
            .where(F.col("likeness") >= least))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next document."""
    return compare_neighbours(read_table(spark, folder, "documents"))
