"""The whole corpus pipeline, targets of the mix, and one very long text for every operator."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from saleyard.llm import (classifier, fingerprints, infill, lines, manifest, mixing, neardup, packing, quality, secret_scan,
                          substrings, suffix_tree)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(["the", "of", "and", "is", "to", *(f"{a}{b}t" for a in "bdfgklmnprst" for b in ("a", "e", "ou", "ie"))], k=n)) + "."


def made_documents() -> list[tuple]:
    """Invented documents: prose, copies, junk, nulls in every column, and repeated rows."""
    rng = random.Random(10)
    good = [(i, prose(rng, 120), "en", f"s{i % 3}", 1) for i in range(30)]
    return [*good, (100, good[0][1], "en", "s1", None), (101, good[1][1] + " more", None, None, 1), good[2], good[2],
            (102, "### " * 80, "en", "s0", 1), (103, None, None, None, None), (104, "", "en", "s0", 0), (None, prose(rng, 90), "en", "s2", 2)]


def test_pipeline(spark, scratch):
    rows = made_documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in packed if r.length > 1}  # an exact copy is left without text by the line dedup
    assert kept and kept <= set(range(30)) | {None} and not kept & {100, 101, 102, 103, 104}
    ends = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert ends[r.sequence_id] == r.offset
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_targets_and_taken_words(spark):
    rng = random.Random(11)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), None, rng.choice(["a", "a", "a", "a", "é", "Z", None]), None) for i in range(600)]
    size = defaultdict(int)
    for _, text, _, source, _ in rows:
        size[source] += len(text.split())
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(size.values())
    while True:
        given = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if given[s] > 2 * size[s]}
        if not over:
            target.update(given)
            break
        target.update({s: 2 * size[s] for s in over})
        left -= sum(2 * size[s] for s in over)
        free -= over
    taken = defaultdict(int)
    for r in mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect():
        assert r.target == pytest.approx(target[r.row.source]) and r.source_size == size[r.row.source]
        taken[r.row.source] += r.copies * r["size"]
    assert all(abs(taken[s] - target[s]) <= 40 for s in order)


def test_signs_and_repeated_lines(spark):
    texts = ["# a\n# a\n\n \n# a \nb|<>&", None, "x\nx\nX", "$%*"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.judge(rows).collect():
        text, seen, repeated = texts[r.row.doc_id] or "", set(), 0
        for line in text.split("\n"):
            repeated += bool(line.strip()) and line in seen
            seen.add(line)
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), repeated)


def test_very_long_texts(spark):
    long = prose(random.Random(12), 300_000)
    docs = spark.createDataFrame([(1, long, "en", "s", 1), (2, "A short text.", "en", "s", 1), (3, long + " and an end", "en", "t", 1)], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, quality int")
    assert quality.judge(docs).where("n_words = 300000").count() == 1
    assert {r.row.doc_id: len(r.kept) for r in lines.drop_repeated_lines(docs).collect()}[1] == len(long)
    assert {r.doc: r.component for r in neardup.near_duplicates(docs).collect()} == {1: 1, 2: 2, 3: 1}
    assert {r.row.doc_id: r.n_removed for r in substrings.remove_repeated_passages(docs).collect()}[1] >= 299_999
    assert mixing.mix(docs).count() == 3
    assert packing.packed_documents(docs).agg(F.max("piece")).first()[0] > 100
    assert secret_scan.find_secrets(docs).count() == 3
    assert fingerprints.compare_neighbours(docs).where("doc_id = 3").first().near_next < 0.1
    assert suffix_tree.score_documents(docs, F.lit(False)).where("n_tokens = 300001").count() == 1
    assert manifest.prove(docs).count() == 3
    assert infill.with_digests(infill.fill_in_middle(infill.framed_texts(docs))).where(F.col("restored_sha256") == F.sha2(F.lit(long), 256)).count() == 1
    assert classifier.score_quality(docs, labels, F.lit(True)).count() == 3
    assert suffix_tree.score_documents(docs.where("false"), F.lit(False)).count() == 0
