"""Document quality rules: a table of thresholds compiled into one Spark projection.

``measures`` gives every document its counts (words, characters, symbols,
repeated lines, repeated phrases, stop words), and ``verdict`` turns the
threshold table ``RULES`` into one boolean column over them.  Everything is a
built-in Spark function, so there is no shuffle and no Python in the plan.

Defined cases: a null or empty text has zero of everything and fails.  Rows
are judged one by one, so repeated rows get the same verdict each.  Columns of
the input never clash, as the measures are computed on a copy of the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleyard.llm.text import WHITE_SPACE, WORD_BREAK, read_table, text_or_empty

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which one you were all her she there would their we him been has when who will no more if out so up what",
    "de": "der die das und in zu den ist nicht von sie es mit dem sich auf für ein eine als auch an er so dass war des im aus bei nach wie oder aber einen einer werden hat wir ich am um noch nur",
    "fr": "le la les de des du et en un une que qui est dans pour pas sur au aux avec ce se il elle ne plus par son sa ses mais ou nous vous je été être ont sont cette",
    "es": "el la los las de del y en un una que es por con para no se su al lo como más pero sus le ya o este sí porque esta entre cuando muy sin sobre ser",
}

SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A document fails when ``ratio`` (an SQL expression over the measures) leaves [low, high]."""
    name: str
    ratio: str
    low: float = float("-inf")
    high: float = float("inf")


# A ratio of a document without words or lines is null, and no rule holds for it.
BASE_RULES = (
    Rule("enough words", "n_words", low=50),
    Rule("few repeated phrases", "try_divide(100 * n_repeat_words, n_words)", high=50),
)
RULES = (
    Rule("word length", "try_divide(word_chars, n_words)", low=2, high=16),
    Rule("few symbols", "try_divide(n_symbols, n_words)", high=0.25),
    Rule("prose has stop words", "if(has_stop_list, try_divide(n_stop_words, n_words), 1)", low=0.04),
    Rule("few repeated lines", "try_divide(n_dup_lines, n_lines)", high=0.5),
)


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """One boolean column: true where every rule of the table holds; false for a document without words."""
    holds = F.col("n_words") > 0
    for r in rules:
        if r.low != float("-inf"):
            holds = holds & (F.expr(r.ratio) >= F.lit(r.low))
        if r.high != float("inf"):
            holds = holds & (F.expr(r.ratio) <= F.lit(r.high))
    return F.coalesce(holds, F.lit(False))


def _with(table: DataFrame, **columns: Column) -> DataFrame:
    """``table`` with further columns, each computed once.

    Columns added by ``select`` alone may be copied by the optimiser into every
    place that uses them, even into the steps of a loop over an array.
    """
    return table.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (the input row as a struct) with the counts of its whole text.

    ``has_stop_list`` tells whether the text's ``lang`` is one of ``STOP_WORDS``;
    texts in other languages, or in none that is given, aren't judged by stop words.

    ``n_repeat_words`` counts the words inside three-word phrases that the
    text holds at least twice.  Phrases are compared by 64-bit hashes within
    one text.  Sorting (hash, position) pairs brings equal phrases together,
    so the work per document is n log n however repetitive it is.
    """
    stop_words = sorted({w for words in STOP_WORDS.values() for w in words.split()})
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    listed = F.lower(F.substring_index(F.translate(lang, "_", "-"), "-", 1)).isin(list(STOP_WORDS))
    table = docs.select(F.coalesce(listed, F.lit(False)).alias("has_stop_list"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        text_or_empty(F.col(f"`{text_col}`")).alias("body"))
    table = _with(table, words=F.filter(F.split("body", WORD_BREAK), lambda w: w != ""),
                  lines=F.filter(F.split("body", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""))
    table = _with(table, marks=F.transform("words", lambda w: F.xxhash64(w)))
    table = _with(table, phrases=F.sort_array(F.transform(
        F.slice("marks", 1, F.greatest(F.size("marks") - 2, F.lit(0))),
        lambda m, i: F.struct(F.xxhash64(m, F.get("marks", i + 1), F.get("marks", i + 2)).alias("h"), i.alias("i")))))
    repeated = F.filter("phrases", lambda p, k: (p.h == F.get("phrases", k - 1).h) | (p.h == F.get("phrases", k + 1).h))
    table = _with(table, starts=F.sort_array(F.transform(repeated, lambda p: p.i)))
    # A phrase covers three words, fewer where the next repeated one begins earlier.
    covered = F.aggregate(F.transform("starts", lambda i, k: F.least(F.coalesce(F.get("starts", k + 1) - i, F.lit(3)), F.lit(3))),
                          F.lit(0), lambda total, n: total + n)
    return _with(table, n_words=F.size("words").cast("long"),
                 word_chars=F.length(F.array_join("words", "")).cast("long"),
                 n_symbols=F.regexp_count("body", F.lit(SYMBOLS)).cast("long"),
                 n_lines=F.size("lines").cast("long"),
                 n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                 n_repeat_words=covered.cast("long"),
                 n_stop_words=F.size(F.filter("words", lambda w: w.isin(stop_words))).cast("long")).select(
        "row", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words", "has_stop_list")


def judge(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept`` (both tables of rules hold)."""
    m = measures(docs, text_col).withColumn("base_failed", ~compile_rules(BASE_RULES))
    return m.withColumn("kept", ~F.col("base_failed") & compile_rules(rules))


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their own columns."""
    return judge(docs, text_col).where("kept").select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and verdict of every document."""
    return judge(read_table(spark, folder, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
