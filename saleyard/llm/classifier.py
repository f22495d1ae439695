"""A quality classifier learned from trusted good documents and unlabelled text.

Only documents known to be good are labelled for learning; all others are a mix
of good and bad.  With the share of good ones (the class prior), the risk of
calling the mix bad tells the risk on bad documents, without any of them being
labelled.  That difference can't really be negative, so where it would be, it
counts as 0: the non-negative unbiased risk.

Texts are told apart by ``MEASURES`` of words, signs and repetition, each cut into
ranges at quantiles of the corpus.  The loss is quadratic, so the risk depends on
the documents only through counts of ranges that occur together.  One pass over
the corpus sums them in Spark; their number depends on the measures alone.  No
document is left out, and none reaches the driver.

The prior is estimated from the same two groups.  Among documents that look most
like the trusted ones, nearly all are good, so the mix holds them as often as the
trusted group does, times the prior.

Defined cases: a null or empty text is measured as one without words; rows that
repeat are scored alike; a document is trusted if any of its labels says so;
without trusted documents every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleyard.llm.quality import STOP_WORDS
from saleyard.llm.text import hash_words, map_columns, mix, read_table, saved, text_or_empty

MEASURES = ("words", "word_length", "symbols", "punctuation", "capitals", "digits", "bare_marks", "vocabulary",
            "repeated_pairs", "repeated_lines", "stop_words", "line_words")
QUANTILES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8, 0.9, 0.95, 0.98, 0.99)
SURE_SHARE = 0.5  # of the trusted documents, at least, tell the prior
THRESHOLD = 0.3

_MOST = 10  # the greatest likeness to trusted documents that is told apart, in steps of a hundredth
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SMALL = _CAPITALS.lower()
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>{}[]\\^~@=+_/"
_PUNCTUATION = b".,;:!?\"'()-"
_STOPS = frozenset(w.encode() for words in STOP_WORDS.values() for w in words.split())


def measures(text: bytes) -> list[float]:
    """The measures of one UTF-8 text."""
    words, size = text.split(), max(1, len(text))
    if not words:
        return [0.0] * len(MEASURES)

    def share(signs: bytes, of: int = size) -> float:
        return (len(text) - len(text.translate(None, signs))) / max(1, of)

    capitals, small = share(_CAPITALS, 1), share(_SMALL, 1)
    hashes = hash_words(words)
    pairs = mix(hashes[:-1], hashes[1:])
    lines = [line for line in text.split(b"\n") if line.strip()]
    bare = sum(1 for w in words if not w.isalnum() and w.isascii() and not any(c in _SMALL or c in _CAPITALS or c in _DIGITS for c in w))
    return [np.log(len(words)), (len(text) - len(words) + 1) / len(words), share(_SYMBOLS), share(_PUNCTUATION),
            capitals / max(1, capitals + small), share(_DIGITS), bare / len(words),
            np.log(len(np.unique(hashes))) / np.log(len(words)) if len(words) > 1 else 1.0,
            1 - len(np.unique(pairs)) / len(pairs) if len(pairs) else 0.0, 1 - len(set(lines)) / len(lines),
            sum(w in _STOPS for w in text.lower().split()) / len(words), np.log(len(words) / len(lines))]


def measured_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``measures`` of every document."""
    def measure(doc_id: pa.Array, text: pa.Array) -> Iterator[dict]:
        yield {"doc_id": doc_id, "measures": [measures(t.as_buffer().to_pybytes() if len(t.as_buffer()) else b"") for t in text]}

    return map_columns(docs.select(F.col("doc_id").cast("long"), text_or_empty(F.col("text")).cast("binary")),
                       "doc_id long, measures array<float>", measure)


def _ranges(measured: pa.Array, edges: np.ndarray) -> np.ndarray:
    """For each document the ranges its measures fall into, as columns of 0 and 1, and a last column of 1."""
    values = measured.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))
    steps = edges.shape[1] + 1
    out = np.zeros((len(values), len(MEASURES) * steps + 1), np.float32)
    out[:, -1] = 1
    for k, own in enumerate(edges):
        out[np.arange(len(values)), k * steps + np.searchsorted(own, values[:, k], side="left")] = 1
    return out


def _together(measured: DataFrame, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often ranges occur together in all documents, and in the trusted ones."""
    size = len(MEASURES) * (edges.shape[1] + 1) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                part = batch.slice(at, 10_000)
                rows = _ranges(part.column(0), edges)
                trusted = rows[part.column(1).to_numpy(zero_copy_only=False)]
                sums += rows.T @ rows, trusted.T @ trusted
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells].astype(np.int64))], names=["cell", "n"])

    found = measured.select("measures", "trusted").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    sums = np.zeros(2 * size * size)
    for cell, n in found:
        sums[cell] = n
    return tuple(sums.reshape(2, size, size))


@dataclass
class QualityModel:
    """Weights of the ranges; ``prior`` is the estimated share of good documents."""

    edges: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, measured: DataFrame) -> DataFrame:
        """Adds ``score``, the chance that a document is good."""
        edges, weights = self.edges, self.weights

        @F.pandas_udf("double")
        def chance(values):
            found = _ranges(pa.array(values), edges) @ weights
            return values.iloc[:0].astype(float) if not len(values) else type(values)(np.clip((1 + found) / 2, 0, 1).astype(float))

        return measured.withColumn("score", chance("measures"))


def least_risk(everything: np.ndarray, trusted: np.ndarray, prior: float, ridge: float) -> np.ndarray:
    """Weights of the least non-negative risk, from mean products of ranges over all and over trusted documents.

    The risk is the greater of two parabolas: that of missing good documents, and the same plus that of passing bad
    ones.  Its least value lies at the least of a mean of both, so the share between them is searched for.
    """
    good, eye = trusted[-1], ridge * np.eye(len(trusted))

    def best(share: float) -> np.ndarray:
        square = prior * (1 - share) * trusted + share * everything
        return np.linalg.solve(square / 2 + eye, (prior * (1 + share) * good - share * everything[-1]) / 2)

    def passing_bad(w: np.ndarray) -> float:
        return (1 + 2 * everything[-1] @ w + w @ everything @ w - prior * (1 + 2 * good @ w + w @ trusted @ w)) / 4

    low, high = 0.0, 1.0
    if passing_bad(best(high)) >= 0:
        return best(high)
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if passing_bad(best(middle)) >= 0 else (low, middle)
    return best(low)


def estimate_prior(measured: DataFrame, edges: np.ndarray, likeness: np.ndarray) -> float:
    """The share of good documents, from how the two groups spread over their likeness to trusted ones."""
    weights = 2 * likeness / _MOST
    weights[-1] -= 1  # so that the score is the likeness by _MOST
    step = F.floor(F.col("score") * _MOST * 100).cast("int")
    counts = np.zeros((2, _MOST * 100 + 1))
    scored = QualityModel(edges, weights, 1.0).score(measured)
    for at, n, trusted in scored.groupBy(step).agg(F.count(F.lit(1)), F.count(F.when(F.col("trusted"), 1))).collect():
        counts[:, at] = n, trusted
    above = np.cumsum(counts[:, ::-1], axis=1)
    everything, trusted = above / above[:, -1:]
    enough = trusted >= SURE_SHARE
    return float(np.clip(np.min(everything[enough] / trusted[enough]), 0.01, 1))


def learn_quality(measured: DataFrame) -> QualityModel | None:
    """Learn from ``measures`` and ``trusted``, a boolean column; None where no document is trusted."""
    cuts = measured.agg(*[F.percentile_approx(F.get("measures", F.lit(k)), list(QUANTILES), 10_000) for k in range(len(MEASURES))]).first()
    if cuts[0] is None:
        return None
    edges = np.array(cuts, float)
    everything, trusted = _together(measured, edges)
    if not trusted[-1, -1]:
        return None
    ridge = 1e-4 + 10 / trusted[-1, -1]  # the fewer are trusted, the less their rare ranges count
    everything, trusted = everything / everything[-1, -1], trusted / trusted[-1, -1]
    # How much more often trusted documents are found in a document's ranges than all documents are.
    likeness = np.linalg.solve(everything + ridge * np.eye(len(everything)), trusted[-1])
    prior = estimate_prior(measured, edges, likeness)
    return QualityModel(edges, least_risk(everything, trusted, prior, ridge), prior)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """``doc_id`` and ``score`` of every document; ``learn_from`` says whose labels (doc_id, quality) may be used."""
    good = (labels.where(learn_from & (F.col("quality") == 1)).select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
            .withColumn("trusted", F.lit(True)))
    measured = saved(measured_texts(docs), "measured_texts")
    known = saved(measured.join(good, "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False))), "known_texts")
    model = learn_quality(known)
    scored = model.score(known) if model else known.withColumn("score", F.lit(0.5))
    return scored.select("doc_id", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good; one in five, by the checksum of its id, is held out of the labels."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), fold != 0)
    return scored.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
