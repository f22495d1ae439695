"""The manifest against plain Python: digests, proofs and changed documents."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from saleyard.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, tree int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return digest(*values)


def climb(level: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree and, for each leaf, the digests beside its way up."""
    beside, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for leaf, place in enumerate(at):
            run = place // 16 * 16
            beside[leaf] += level[run:place] + level[place + 1:run + 16]
            at[leaf] = place // 16
        level = [digest(*level[k:k + 16]) for k in range(0, len(level), 16)]
    return level[0], beside


def expected(rows: list[tuple]) -> list[tuple]:
    order = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        leaves = sorted((2**63 if r[0] is None else r[0], leaf_of(r)) for r in rows if r[3] == source)
        trees[source] = leaves, *climb([leaf for _, leaf in leaves])
    root, above = climb([trees[s][1] for s in order])
    return [(None if i == 2**63 else i, leaf, trees[s][1], root, digest(*own, *above[k]))
            for k, s in enumerate(order) for (i, leaf), own in zip(trees[s][0], trees[s][2])]


def made_rows() -> list[tuple]:
    """Invented rows: a source with most rows, one with a single row, a null source, nulls and repeats."""
    rng = random.Random(1)
    rows = [(i, f"Text {i} é", rng.choice(["en", None]), "hot" if i % 3 else rng.choice(["é", "z", "A", None]), i)
            for i in range(700)]
    lone = [(f := 1000 + k, "x" * k, "en", f"lone{f}", None) for k in range(30)]
    return [*rows, *lone, (2000, None, None, "empty", None), (2001, "", "", "", 0), rows[5], rows[5], (None, "No id", None, "hot", 1)]


def prove(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", 7) for r in rows], SCHEMA).repartition(3)
    return manifest.prove(docs, {"shown": manifest.leaf_digest(F.upper("text"))})


def test_digests_and_proofs(spark):
    rows = made_rows()
    proofs = prove(spark, rows).withColumn("proof", F.sha2(manifest.proof_of(F.col("way")), 256)).checkpoint()
    found = [tuple(r) for r in proofs.select("doc_id", "leaf", "subroot", "root", "proof").collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected(rows)))
    root = F.col("root")
    assert proofs.where(manifest.folded(F.col("leaf"), F.col("way")) != root).count() == 0
    unchanged = proofs.where(manifest.folded(F.col("shown"), F.col("way")) == root).count()
    assert unchanged == sum(1 for r in rows if (r[1] or "").upper() == (r[1] or ""))


def test_one_document_and_none(spark):
    one = (7, "only", None, None, None)
    row = prove(spark, [one]).first()
    assert (row.leaf, row.subroot, row.root, row.way) == (*[leaf_of(one)] * 3, [])
    assert prove(spark, []).count() == 0
