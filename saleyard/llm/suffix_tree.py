"""Score texts by a probabilistic suffix tree over words.

The tree predicts the next word from up to ``DEPTH`` words before it.  A longer
context becomes a state only where a divergence test finds that it predicts
better than the context without its first word.  Each state's distribution is
smoothed by that of the next shorter one, down to single word frequencies.

The tree is a set of tables that grow with the corpus.  Every phrase of
``DEPTH + 1`` words is counted, and the phrases of held-out documents are listed
with a count of 0.  So each table has a row for all that any document asks for,
the test of a context sees all words that follow it, and a document's score is
one join away.  Beside it stands the plain score of single word frequencies.

Words never seen in training are one word, as likely as the rarest words
suggest.  A context seen once is no state, as it can't show what varies.

Defined cases: a null or empty text is the end token alone.  Documents with a
null id are learned from.  Repeated rows count as often as they occur.  Without
training documents every word is unseen and certain.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleyard.llm.text import hash_words, map_columns, read_table, saved, slices, text_or_empty

DEPTH = 3
MIN_GAIN = 8.0  # nats by which a context must improve on the shorter one, over all its occurrences
END = b""
START = np.zeros(DEPTH, np.int64)  # stands before the first word
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PHRASE = [*(f"before_{k}" for k in range(DEPTH, 0, -1)), "word"]


def _phrases(row: pa.Array, doc_id: pa.Array, held_out: pa.Array, text: pa.Array) -> Iterator[dict]:
    """Every word of the texts, hashed, with the words before it."""
    for first, last in slices(text, 2_000_000):
        words = [hash_words([*t.encode("utf-8").lower().split(), END]).view(np.int64)
                 for t in text.slice(first, last - first).to_pylist()]
        of = np.repeat(np.arange(len(words)), [len(w) for w in words])
        at = np.arange(len(of)) + DEPTH * (of + 1)
        line = np.concatenate([part for w in words for part in (START, w)])
        source = pa.array(first + of)
        yield {"row": row.take(source), "doc_id": doc_id.take(source), "held_out": held_out.take(source),
               **{name: line[at - back] for name, back in zip(PHRASE, range(DEPTH, -1, -1))}}


def predict(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Every phrase with the ``chance`` of its last word after the others, and how often that word was ``seen``.

    ``phrases`` has the training count ``n`` of each, ``words`` the chance of each word by itself.
    """
    known = words
    for length in range(1, DEPTH + 1):
        phrase = PHRASE[DEPTH - length:]
        context = phrase[:-1]
        counts = phrases if length == DEPTH else phrases.groupBy(*phrase).agg(F.sum("n").alias("n"))
        shorter = saved(counts.join(known, phrase[1:]), f"phrases_{length}")
        total = F.sum("n")
        gain = F.sum(F.col("n") * (F.log("n") - F.log("chance"))) - total * F.log(total)
        states = shorter.where("n > 0").groupBy(*context).agg(
            total.alias("total"), F.count(F.lit(1)).alias("followers"), gain.alias("gain")).where(
            (F.col("total") > 1) & (F.col("gain") >= MIN_GAIN))
        smoothed = (F.col("n") + F.col("followers") * F.col("chance")) / (F.col("total") + F.col("followers"))
        known = shorter.join(states, context, "left").select(*phrase, "seen", F.coalesce(smoothed, "chance").alias("chance"))
    return known


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark removes what a query shuffled when the query ends, not when its plan is forgotten."""
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def score_documents(docs: DataFrame, held_out) -> DataFrame:
    """``doc_id``, ``held_out`` and the counts and scores of every document; ``held_out`` is a boolean column."""
    with shuffles_removed(docs.sparkSession):
        return saved(_scores(docs, held_out), "scores")


def _scores(docs: DataFrame, held_out) -> DataFrame:
    # Rows are numbered, as repeated ones share an id.
    found = map_columns(docs.select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"),
                                    F.coalesce(held_out, F.lit(False)), text_or_empty(F.col("text"))),
                        f"row long, doc_id long, held_out boolean, {' long, '.join(PHRASE)} long", _phrases)
    phrases = saved(found.groupBy(*PHRASE).agg(F.sum(F.when(F.col("held_out"), 0).otherwise(1)).alias("n")), "phrases")
    vocabulary = saved(phrases.groupBy("word").agg(F.sum("n").alias("seen")), "vocabulary")
    tokens, distinct, once, twice = vocabulary.agg(F.coalesce(F.sum("seen"), F.lit(0)), *[
        F.count(F.when(c, 1)) for c in (F.col("seen") > 0, F.col("seen") == 1, F.col("seen") == 2)]).first()

    # What the rarest words tell is taken off every count and given to the unseen word.
    less = (once + 1) / (once + 2 * twice + 2)
    chance = F.when(F.col("seen") > 0, F.col("seen") - less).otherwise(less * (distinct + 1)) / (tokens + less)
    known = predict(phrases, vocabulary.withColumn("chance", chance))

    key = F.xxhash64(*PHRASE).alias("phrase")
    return (found.select("row", "doc_id", "held_out", key).join(known.select(key, "seen", "chance"), "phrase")
            .groupBy("row", "doc_id", "held_out").agg(
                F.count(F.lit(1)).alias("n_tokens"), F.count(F.when(F.col("seen") > 0, 1)).alias("n_known"),
                F.lit(tokens).cast("long").alias("train_tokens"),
                F.sum(F.log10((F.col("seen") + 1) / (tokens + distinct + 1))).alias("base_score"),
                F.sum(F.log10("chance")).alias("score")).drop("row"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's scores; one document in seven, by the checksum of its id, is held out of training."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
