"""A Merkle manifest of a dataset: proves that a document is part of it, and unchanged.

Every document is a leaf, a digest of its fields.  The leaves of a source, in
order of their ids, are the bottom of a tree: each run of ``WIDTH`` digests is
hashed into one, until one is left.  The sources' digests form a tree of the
same kind, whose top stands for the whole dataset.

The trees are stored as records from a digest to the digests below it.  A
document's rank, written in base ``WIDTH``, is the way down to it.  A request
descends from the top by these digits and collects the digests it passes by on
each level; turned round, they are the proof that leads from the leaf back to
the top.  Requests that share the upper part of their way descend it as one, so
each level has at most a sixteenth of the rows of the one below it, and no level
has a hot key.

Defined cases: a null field counts as ``-``; documents without an id come last in
their source; rows that repeat are leaves of their own, ordered by digest; the
null source comes first; an empty table has no root.  Columns that aren't part of
a leaf are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleyard.llm.text import id_or_last, lower_ascii, read_table, saved
from saleyard.operators.joins import checked_broadcast
from saleyard.operators.ranking import distributed_rank

WIDTH = 16
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_SEGMENTS = "array<struct<before: string, after: string>>"


def leaf_digest(text: Column | str = "text") -> Column:
    """Digest of a document's fields, each by its length and value; ``text`` may be another text to judge."""
    values = [F.col(f).cast("string") for f in LEAF_FIELDS[:-1]] + [F.col(text) if isinstance(text, str) else text]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _levels(size: int) -> int:
    """How often ``size`` digests are hashed in runs until one is left."""
    levels = 0
    while size > 1:
        size, levels = -(-size // WIDTH), levels + 1
    return levels


@dataclass
class Forest:
    """Trees over digests: ``records[k]`` leads from a digest on level k + 1 to those below it, and
    ``tops[k]`` holds (tree, digest) of the trees that end on level k."""

    records: list[DataFrame]
    tops: list[DataFrame]

    def roots(self) -> DataFrame:
        out = self.tops[0]
        for more in self.tops[1:]:
            out = out.unionByName(more)
        return out


def grow(leaves: DataFrame, largest: int, name: str) -> Forest:
    """Build the trees over ``leaves``: (tree, size, place, digest), places counting from 0 in each tree.

    ``size`` is the tree's number of leaves and ``largest`` the greatest of them.
    """
    forest, level = Forest([], []), leaves.select("tree", "size", "place", "digest")
    for step in range(_levels(largest) + 1):
        forest.tops.append(level.where("size = 1").select("tree", "digest"))
        if step == _levels(largest):
            return forest
        run = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x.digest)
        level = saved(level.where("size > 1")
                      .groupBy("tree", F.ceil(F.col("size") / WIDTH).alias("size"), F.floor(F.col("place") / WIDTH).alias("place"))
                      .agg(run.alias("below")).withColumn("digest", F.sha2(F.array_join("below", ""), 256)), f"{name}_{step}")
        forest.records.append(level.select("digest", "below"))
    raise AssertionError("unreachable")


def descend(forest: Forest, ways: DataFrame, requests: DataFrame, name: str) -> DataFrame:
    """The ``requests`` (tree, size, place and columns of their own) with their ``digest`` and ``way``.

    ``ways`` has the way to each tree (tree, way and columns to hand on).  A way lists, from the top down, the digests
    ``before`` and ``after`` the chosen one on each level.
    """
    own = [c for c in requests.columns if c not in ("tree", "size", "place")]
    handed = [c for c in ways.columns if c not in ("tree", "way")]

    def started(level: int) -> DataFrame:
        return forest.tops[level].join(ways, "tree").withColumn("place", F.lit(0).cast("long"))

    # The distinct digits that requests take on each level, from the leaves up.
    asked = []
    for level in range(len(forest.records)):
        taken = (requests.where("size > 1").select("tree", "size", "place", *own) if level == 0 else
                 asked[-1].where("size > 1").select("tree", "size", "place"))
        digit = F.struct((F.col("place") % WIDTH).cast("int").alias("digit"), *(own if level == 0 else []))
        asked.append(saved(taken.groupBy("tree", F.ceil(F.col("size") / WIDTH).alias("size"),
                                         F.floor(F.col("place") / WIDTH).alias("place"))
                           .agg(F.collect_list(digit).alias("digits")), f"{name}_asked_{level}"))
    front = None
    for level in range(len(forest.records) - 1, -1, -1):
        here = started(level + 1)
        front = here if front is None else front.unionByName(here)
        one_each = forest.records[level].groupBy("digest").agg(F.first("below").alias("below"))  # equal runs, equal records
        opened = (front.join(asked[level].select("tree", "place", "digits"), ["tree", "place"]).join(one_each, "digest")
                  .select("tree", (F.col("place") * WIDTH).alias("first"), "way", "below", *handed, F.explode("digits").alias("d")))
        passed = F.struct(F.array_join(F.slice("below", F.lit(1), F.col("d.digit")), "").alias("before"),
                          F.array_join(F.slice("below", F.col("d.digit") + 2, F.lit(WIDTH)), "").alias("after"))
        front = opened.select("tree", (F.col("first") + F.col("d.digit")).alias("place"), F.get("below", F.col("d.digit")).alias("digest"),
                              F.concat("way", F.array(passed)).alias("way"), *handed, *([f"d.{c}" for c in own] if level == 0 else []))
        if level:
            front = saved(front, f"{name}_{level}")
    alone = started(0).join(requests.where("size = 1").select("tree", *own), "tree")
    return alone if front is None else front.unionByName(alone)


def folded(leaf: Column, way: Column) -> Column:
    """The digest at the top that ``leaf`` leads to, by the digests its way passes."""
    return F.aggregate(F.reverse(way), leaf, lambda done, level: F.sha2(F.concat(level.before, done, level.after), 256))


def proof_of(way: Column) -> Column:
    """The digests that a leaf's proof needs, from the leaf up, joined."""
    return F.array_join(F.transform(F.reverse(way), lambda level: F.concat(level.before, level.after)), "")


def prove(docs: DataFrame, carried: dict[str, Column] | None = None) -> DataFrame:
    """Every document's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``way``, and the ``carried`` columns."""
    carried = carried or {}
    leaves = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", leaf_digest().alias("leaf"),
                               *[c.alias(n) for n, c in carried.items()]), "leaves")
    ranked = distributed_rank(leaves, [F.col("source").asc_nulls_first(), id_or_last(F.col("doc_id")), F.col("leaf")], "rank")
    sources = saved(ranked.groupBy("source").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("size")), "sources")
    counted = sources.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    by_source = sources.withColumnRenamed("source", "of")
    placed = ranked.join(checked_broadcast(by_source), F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", "size", (F.col("rank") - F.col("tree")).alias("place"), "doc_id", "leaf", *carried)

    trees = grow(placed.withColumnRenamed("leaf", "digest"), counted[1], "tree")
    subroots = distributed_rank(trees.roots().select(F.col("tree").alias("of"), F.col("digest").alias("subroot")), [F.col("of")], "place")
    subroots = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(counted[0]).alias("size"), "place", "of", "subroot")
    top = grow(subroots.withColumnRenamed("subroot", "digest"), counted[0], "top")
    start = top.roots().select("tree", F.col("digest").alias("root"), F.array().cast(_SEGMENTS).alias("way"))
    to_sources = descend(top, start, subroots, "source_ways").select(F.col("of").alias("tree"), "subroot", "root", "way")
    return descend(trees, saved(to_sources, "source_ways"), placed, "ways").select("doc_id", "leaf", "subroot", "root", "way", *carried)


def tamper_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the manifest, and whether it still proves to belong there.

    As a trial of the proofs, every fifth document, by the checksum of its id, is judged with its text in lower case.
    """
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    shown = F.when(changed, leaf_digest(lower_ascii(F.col("text"))))
    proofs = prove(read_table(spark, folder, "documents"), {"shown": shown})
    return (proofs.withColumn("folded_root", folded(F.coalesce("shown", "leaf"), F.col("way")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(proof_of(F.col("way")), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
