"""Mix document sources to target weights by capped water-filling.

Every source gets a share of the mix by its weight.  A source that would be
repeated more than ``max_epochs`` times is clamped there, and the words it
leaves over are dealt to the others by weight, until none is above its limit.

A source's target is then met by whole repetitions of all its documents and
one fractional repetition: documents in a seeded random order until the next
one would go over, and last the one document that fits the remaining gap best.

Defined cases: a null or empty text has no words and is never repeated beyond
the whole repetitions; a null source is a source of its own; rows repeated with
the same id and text are taken or left together; an empty table gives an empty
mix.  Other columns pass through, whatever their names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleyard.llm.text import WORD, read_table, saved, text_or_empty
from saleyard.operators.joins import MAX_BROADCAST_ROWS
from saleyard.operators.ranking import distributed_rank

MIX_SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 20_240_501


def word_count(text: Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def repeating_weights(sources: DataFrame, pattern: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """``sources`` with a ``weight``: the pattern over the sources by code point, null last."""
    ranked = distributed_rank(sources, [F.col("source").isNull(), F.col("source")], "place")
    weights = F.array(*[F.lit(float(w)) for w in pattern])
    return ranked.withColumn("weight", F.get(weights, (F.col("place") % len(pattern)).cast("int"))).drop("place")


def fill_targets(sources: DataFrame, share: float = MIX_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): the words each source gives to the mix.

    ``level`` is the words per unit of weight.  Clamping a source frees words
    for the others and so raises the level; it is done when no further source
    reaches its limit.  Each step reads back two sums and a count.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        at_limit, weight, count = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(full, 1))).first()
        if count == clamped or not weight:
            break
        level, clamped = max(level, (wanted - at_limit) / weight), count
    if not weight:
        return sources.withColumn("target", limit)
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def per_source(targets: DataFrame):
    """How to join a table of one row per source: by broadcast while there are few sources."""
    return F.broadcast if targets.count() <= MAX_BROADCAST_ROWS else lambda table: table


def sampling_rule(tickets: DataFrame, targets: DataFrame, share_out) -> DataFrame:
    """How to take each source: ``whole`` repetitions, then the tickets before
    ``start`` or up to ``last``, and the ticket ``closing``.

    ``tickets`` has (source, size, ticket) per document; the ticket is its
    place in the random order.  The order is cut in two steps, first into
    about as many buckets as a bucket has documents, so that no window holds
    more than the square root of a source's rows.
    """
    rows = max(tickets.count(), 2)
    shift = 64 - max(1, math.ceil(math.log2(rows) / 2))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    quotas = targets.select("source", whole.cast("long").alias("whole"),
                            (F.col("target") - whole * F.col("source_size")).alias("quota"))
    quotas = share_out(quotas.withColumnRenamed("source", "of"))
    dealt = tickets.withColumn("bucket", F.shiftright("ticket", shift))
    same = F.col("source").eqNullSafe(F.col("of"))

    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (dealt.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .join(quotas, same).where("before <= quota").groupBy("of", "whole", "quota")
            .agg(F.max(F.struct("bucket", "before")).alias("cut"))
            .select("of", "whole", "quota", "cut.bucket", "cut.before",
                    F.shiftleft("cut.bucket", shift).alias("start")))
    cuts = saved(cuts.withColumnRenamed("bucket", "cut"), "mix_cuts")

    running = Window.partitionBy("source").orderBy("ticket")
    last = (dealt.join(share_out(cuts), same & (F.col("bucket") == F.col("cut")))
            .groupBy("source", "quota", "before", "ticket").agg(F.sum("size").alias("size"))
            .withColumn("end", F.col("before") + F.sum("size").over(running)).where("end <= quota")
            .groupBy("source").agg(F.max("ticket").alias("last"), F.max("end").alias("end"))
            .withColumnRenamed("source", "s"))
    rule = cuts.join(last, F.col("of").eqNullSafe(F.col("s")), "left").select(
        "of", "whole", "start", "last", (F.col("quota") - F.coalesce("end", "before")).alias("gap"))
    rule = saved(rule, "mix_rule")

    left = dealt.join(share_out(rule), same).where(~_in_order() & (F.abs(F.col("size") - F.col("gap")) < F.col("gap")))
    closing = left.groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "ticket")).alias("best"))
    return rule.join(closing.select(F.col("source").alias("s"), F.col("best.ticket").alias("closing")),
                     F.col("of").eqNullSafe(F.col("s")), "left").select("of", "whole", "start", "last", "closing")


def _in_order() -> Column:
    """Whether a ticket comes before the place where its source's random order is cut."""
    return (F.col("ticket") < F.col("start")) | F.coalesce(F.col("ticket") <= F.col("last"), F.lit(False))


def mix(docs: DataFrame, weigh=repeating_weights, share: float = MIX_SHARE, max_epochs: float = MAX_EPOCHS,
        seed: int = SEED) -> DataFrame:
    """``row`` (the input row) with its size, its source's size and target, and the ``copies`` the mix takes.

    ``weigh`` adds a ``weight`` to the table (source, source_size).
    """
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("ticket"))
    tickets = saved(sized.select("source", "size", "ticket"), "mix_tickets")
    sizes = tickets.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = fill_targets(saved(weigh(sizes), "mix_weights"), share, max_epochs)
    share_out = per_source(targets)
    rule = sampling_rule(tickets, targets, share_out)
    plan = share_out(rule.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source", "weight"))
    extra = _in_order() | F.coalesce(F.col("ticket") == F.col("closing"), F.lit(False))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("row", "size", "source_size", "target", (F.col("whole") + extra.cast("long")).alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    taken = mix(docs, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*")


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words, its source's words and target, and the words the mix takes of it."""
    return mix(read_table(spark, folder, "documents")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
