"""Near-duplicate documents: bottom-k sketches, inverted lists and exact Jaccard.

A document is the set of its five-word shingles.  Documents with the same set
form a class, and one row per class goes on.  A class is sketched by the
``SKETCH`` smallest values of one hash function over its set.

- Inverted lists of the retained values bring classes together.  Two classes
  over the threshold share at least ``SHARED`` of the values in their union's
  sketch, so they meet in a list even if each leaves its ``SHARED - 1`` most
  frequent values out.  Passages that very many documents quote therefore make
  no lists.  Classes that meet at all are listed again by a finer sketch.
- Of two similar sets the smaller has at least 6/7 of its values in common with
  the larger.  So it may leave out more of its values than the larger one, and
  a list where no class is bound to meet a larger one is dropped.  Short texts
  that share most of a passage, but not enough to be linked, end here.
- A list isn't expanded into pairs.  Each round compares a few leaders of every
  list with its other members, merges what is linked, and drops the lists whose
  members are one component by then.  The first leader is the class that shares
  most with others, later ones are drawn at random.  A last round compares each
  class outside a list's largest component with all others in the list.
- A pair goes on only if its parities allow it.  A parity has one bit for each
  residue of the values, set where an odd number of values falls.  Two parities
  differ in no more bits than the sets differ in values, so this loses no link,
  and spares the many pairs among versions of one text that drifted apart.
- The union sketch filters the pairs, and the full sets confirm each link.

Defined cases: a null or empty text, or one of white space, has an empty set
and is linked with nothing.  A text of fewer than five words is one shingle.
Repeated rows are linked like other copies.  A null id counts as the largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleyard.llm.components import smallest_members
from saleyard.llm.text import (hash_phrases, hash_words, id_or_last, map_columns, read_table, saved, text_or_empty,
                               version_of)

SHINGLE = 5
SIMILAR = 75  # percent
SKETCH = 32
SHARED = 10  # of the values in a union's sketch, for any pair over the threshold but 1 in 10 million
FINE_SKETCH = 256  # the same for the classes that met at all
FINE_SHARED = 155
PARITY = [f"p{i}" for i in range(8)]  # 64 bits each
LEADERS = (1, 4)  # of each list, by round; a last round compares all that are still apart

_PRINT = "doc long, version long, n_shingles long, hi long, lo long, sketch array<long>"


def shingles(text: str) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    words = text.encode("utf-8").lower().split()
    return np.unique(hash_phrases(hash_words(words), min(SHINGLE, len(words))).view(np.int64)) if words else np.zeros(0, np.int64)


def _ragged(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([np.zeros(0, np.int64), *arrays])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(values))


def _prints(doc: pa.Array, version: pa.Array, text: pa.Array) -> Iterator[dict]:
    for first in range(0, len(text), 1000):
        sets = [shingles(t) for t in text.slice(first, 1000).to_pylist()]
        digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), "<i8").reshape(-1, 2)
        yield {"doc": doc.slice(first, 1000), "version": version.slice(first, 1000), "n_shingles": [len(s) for s in sets],
               "hi": digests[:, 0], "lo": digests[:, 1], "sketch": _ragged([s[:SKETCH] for s in sets])}


def parity(values: np.ndarray) -> np.ndarray:
    """One bit for each residue of the values, set where an odd number of them falls."""
    bits = 64 * len(PARITY)
    return np.packbits(np.bincount(values.view(np.uint64) % np.uint64(bits), minlength=bits) % 2 == 1).view(np.int64)


def _sets(class_id: pa.Array, text: pa.Array) -> Iterator[dict]:
    for first in range(0, len(text), 500):
        sets = [shingles(t) for t in text.slice(first, 500).to_pylist()]
        yield {"id": class_id.slice(first, 500), "values": _ragged(sets),
               **dict(zip(PARITY, np.array([parity(s) for s in sets]).T))}


def sketch_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its id and version, the size and digest of its set, and its sketch."""
    return map_columns(docs.select(id_or_last(F.col("doc_id")), version_of(F.col("text")), text_or_empty(F.col("text"))),
                       _PRINT, _prints)


def inverted_lists(classes: DataFrame, least_shared: int, sketch: int) -> DataFrame:
    """(value, id, n_shingles, shared, opens) for the retained values under which a class may meet a similar one.

    ``opens`` marks the values under which it may meet one of at least its own
    size.  They are fewer, where sketches of ``sketch`` values hold both sets whole.

    ``shared`` tells how often other classes hold this one's values.  It is
    highest for the text that near copies were made from.

    Values that one class alone holds come first in the order of frequency,
    and so count as left in, though they make no list.
    """
    postings = classes.select("id", "n_shingles", F.explode("sketch").alias("value"))
    frequent = postings.groupBy("value").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    shared = postings.join(frequent, "value").groupBy("id", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("held", "value"))).alias("values"), F.sum("held").alias("shared"))
    needed = F.least(F.ceil(F.col("n_shingles") * SIMILAR / 100), F.lit(least_shared))
    both_whole = 100 * F.col("n_shingles") <= SIMILAR * sketch
    needed_by_larger = F.when(both_whole, F.ceil(F.col("n_shingles") * 2 * SIMILAR / (100 + SIMILAR))).otherwise(needed)
    stay = F.size("values") - needed + 1
    return shared.where(stay > 0).select(
        "id", "n_shingles", "shared", (F.size("values") - needed_by_larger + 1).alias("opening"),
        F.posexplode(F.slice("values", F.lit(1), stay.cast("int"))).alias("place", "v")).select(
        F.col("v.value").alias("value"), "id", "n_shingles", "shared", (F.col("place") < F.col("opening")).alias("opens"))


def _leader_pairs(lists: DataFrame, most: int | None) -> DataFrame:
    """Pairs (a, b) of classes in different components: leaders of each unfinished list with its members."""
    groups = lists.groupBy("value", "component").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("shared", "id", "n_shingles", "opens", "parity")).alias("one"),
        F.max("opens").alias("opens"))
    open_lists = groups.groupBy("value").agg(
        F.max(F.struct("n", "one", "component")).alias("main"), F.sum("n").alias("all"),
        F.count(F.lit(1)).alias("groups"), F.max("opens").alias("opens")).where("groups > 1 and opens")
    rows = lists.join(open_lists.select("value", "main", "all"), "value")
    if most == 1:
        leaders = open_lists.select("value", F.col("main.one.id").alias("leader"), F.col("main.component").alias("of"),
                                    F.col("main.one.n_shingles").alias("size"), F.col("main.one.opens").alias("leader_opens"),
                                    F.col("main.one.parity").alias("leader_parity"))
    else:
        chosen = F.col("component") != F.col("main.component") if most is None else (
            F.pmod(F.xxhash64(F.lit(most), "value", "id"), F.col("all")) < most)
        leaders = rows.where(chosen).select("value", F.col("id").alias("leader"), F.col("component").alias("of"),
                                            F.col("n_shingles").alias("size"), F.col("opens").alias("leader_opens"),
                                            F.col("parity").alias("leader_parity"))
    near_size = 100 * F.least("n_shingles", "size") >= SIMILAR * F.greatest("n_shingles", "size")
    bits = sum((F.bit_count(F.col(f"parity.{p}").bitwiseXOR(F.col(f"leader_parity.{p}"))) for p in PARITY), F.lit(0))
    near_parity = (100 + SIMILAR) * bits <= (100 - SIMILAR) * (F.col("n_shingles") + F.col("size"))
    smaller_opens = F.when(F.col("n_shingles") <= F.col("size"), F.col("opens")).otherwise(F.col("leader_opens"))
    return (rows.select("value", "id", "component", "n_shingles", "opens", "parity").join(leaders, "value")
            .where("component != of").where(near_size & smaller_opens & near_parity)
            .select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct())


def _similar(size_a: Column, size_b: Column, both: Column) -> Column:
    return 100 * both >= SIMILAR * (size_a + size_b - both)


def confirmed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs over the threshold.  Union sketches filter first, so that few full sets travel."""
    small = sets.select("id", F.slice("values", 1, SKETCH).alias("sketch"), F.size("values").alias("n"))
    full = sets.select("id", "values")
    a, b = (small.select(*[F.col(c).alias(f"{c}_{x}") for c in small.columns]) for x in "ab")
    met = pairs.join(a, F.col("a") == F.col("id_a")).join(b, F.col("b") == F.col("id_b"))
    near_size = 100 * F.least("n_a", "n_b") >= SIMILAR * F.greatest("n_a", "n_b")
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    likely = met.where(near_size).where(shared >= F.least(F.ceil(F.size(union) * SIMILAR / 100), F.lit(SHARED)))
    x, y = (full.select(F.col("id").alias(k), F.col("values").alias(f"of_{k}")) for k in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (likely.select("a", "b").join(x, "a").join(y, "b")
            .where(_similar(F.size("of_a"), F.size("of_b"), both)).select("a", "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc, version, n_shingles, component) per document: ``component`` is the smallest id reachable by links."""
    prints = saved(sketch_documents(docs), "sketches")
    classes = prints.where("n_shingles > 0").groupBy("hi", "lo").agg(
        F.min(F.struct("doc", "version")).alias("one"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"))
    # Two texts may share an id, so a class is numbered by both; the number keeps the order of the ids.
    classes = saved(classes.select("hi", "lo", "n_shingles", "sketch", "one.*", F.xxhash64("hi", "lo").alias("id")), "classes")
    met = inverted_lists(classes, SHARED, SKETCH).select("id").distinct()
    wanted = classes.join(met, "id").select("id", "doc", "version")
    texts = docs.select(id_or_last(F.col("doc_id")).alias("doc"), version_of(F.col("text")).alias("version"), "text")
    sets = saved(map_columns(texts.join(wanted, ["doc", "version"]).select("id", "text"),
                             f"id long, values array<long>, {' long, '.join(PARITY)} long", _sets).dropDuplicates(["id"]), "sets")
    fine = sets.select("id", F.size("values").cast("long").alias("n_shingles"), F.slice("values", 1, FINE_SKETCH).alias("sketch"))
    lists = saved(inverted_lists(fine, FINE_SHARED, FINE_SKETCH).join(
        sets.select("id", F.struct(*PARITY).alias("parity")), "id"), "lists")

    lists, links = lists.withColumn("component", F.col("id")), None
    for most in (*LEADERS, None):
        pairs = saved(_leader_pairs(lists, most), "pairs")
        if not pairs.head(1):
            continue  # leaders may all differ from their lists in size, and a later round has others
        found = confirmed_links(pairs, sets)
        links = smallest_members(found if links is None else links.unionByName(found))
        members = links.select(F.col("a").alias("id"), F.col("b").alias("to"))
        lists = lists.drop("component").join(members, "id", "left").select(
            "value", "id", "n_shingles", "shared", "opens", "parity", F.coalesce("to", "id").alias("component"))

    group = F.col("id")
    if links is not None:
        classes = classes.join(links.withColumnRenamed("a", "id"), "id", "left")
        group = F.coalesce("b", "id")
    grouped = classes.select("hi", "lo", "doc", group.alias("group"))
    least = grouped.groupBy("group").agg(F.min("doc").alias("component"))
    found = grouped.join(least, "group").select("hi", "lo", "component")
    return prints.join(found, ["hi", "lo"], "left").select(
        "doc", "version", "n_shingles", F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), "doc").alias("component"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with its own columns.

    Documents without words stay, but a row repeated with the same id and text is kept once.
    """
    kept = near_duplicates(docs).where("doc = component").select("doc", "version").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       id_or_last(F.col("doc_id")).alias("doc"), version_of(F.col("text")).alias("version"))
    return rows.join(kept, ["doc", "version"]).dropDuplicates(["doc", "version"]).select("row.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set, the smallest id of its group, and whether it stays."""
    rows = near_duplicates(read_table(spark, folder, "documents"))
    doc_id = F.when(F.col("doc") != 2**63 - 1, F.col("doc"))
    return rows.select(doc_id.alias("doc_id"), "n_shingles",
                       F.when(F.col("component") != 2**63 - 1, F.col("component")).alias("component_id"),
                       (F.col("doc") == F.col("component")).alias("kept"))
