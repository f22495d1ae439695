"""The quality classifier: held-out documents, its risk against a search, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleyard.llm import classifier


def made_texts(n: int) -> list[tuple[int, str, int]]:
    """Invented prose (good), and shouted, marked or repeated words (bad); a third is bad."""
    rng = random.Random(6)
    vocabulary = ["the", "of", "and", *(f"{a}{b}en" for a in "klmnprst" for b in "aeiou")]
    rows = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(30, 300))
        spoil = [lambda w: w.upper() + "!!", lambda w: w + "###", lambda w: words[0]][i // 3 % 3]
        rows.append((i, " ".join(map(spoil, words) if i % 3 == 0 else words), int(i % 3 > 0)))
    return rows


def test_held_out_documents(spark):
    rows = made_texts(1200)
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(5000, None, ""), (5001, "", ""), (None, "x y", "")],
                                 "doc_id long, text string, score string")
    # Labels of held-out documents are turned round, which shows if they were used.
    labels = spark.createDataFrame([(i, q if i % 5 else 1 - q) for i, _, q in rows] + [(1, 0), (None, 1)], "doc_id long, quality int")
    found = classifier.score_quality(docs, labels, F.col("doc_id") % 5 != 0).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == 1203 and all(0 <= s <= 1 for s in scores.values())
    held_out = [(q, scores[i] >= 0.3) for i, _, q in rows if i % 5 == 0]
    assert sum(q == p for q, p in held_out) >= 0.97 * len(held_out)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in classifier.score_quality(docs, labels, F.lit(True)).collect()} == {0.5}
    assert classifier.score_quality(docs.where("false"), labels, F.lit(True)).count() == 0


@pytest.mark.parametrize("prior", [0.2, 0.9])  # a fitting prior, and one so high that the risk would turn negative
def test_no_other_weights_have_less_risk(prior):
    rng = np.random.default_rng(2)
    everything = np.hstack([rng.integers(0, 2, (200, 3)), np.ones((200, 1))])
    trusted = everything[everything[:, 0] == 1]
    products = [x.T @ x / len(x) for x in (everything, trusted)]

    def risk(w):
        missed, passed = np.mean((1 - trusted @ w) ** 2) / 4, np.mean((1 + trusted @ w) ** 2) / 4
        return prior * missed + max(0, np.mean((1 + everything @ w) ** 2) / 4 - prior * passed) + 0.01 * w @ w / 2

    best = classifier.least_risk(*products, prior, 0.01)
    assert all(risk(best) <= risk(best + rng.normal(0, s, 4)) + 1e-9 for s in (1e-3, 0.01, 0.1, 1) for _ in range(200))
