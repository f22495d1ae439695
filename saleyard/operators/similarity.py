"""Name similarity for fuzzy place matching, as Spark SQL expressions.

The score of two names a and b (case-sensitive; an empty side scores 0):

* ``ratio(x, y) = 200 * LCS(x, y) / (|x| + |y|)``, LCS being the longest
  common character subsequence (an insert/delete similarity, so Spark's
  ``levenshtein`` is not a substitute);
* ``token_sort``: ratio of each side's words sorted and joined by spaces;
* ``token_set``: with I the sorted shared distinct words and A, B each side's
  other distinct words sorted, 100 when I is non-empty and A or B is empty,
  else the best ratio over (I, I+A), (I, I+B) and (I+A, I+B);
* with r the longer length over the shorter: r < 1.5 gives
  ``max(ratio, 0.95 token_sort, 0.95 token_set)``; 1.5 <= r <= 8 gives
  ``max(ratio, 90 if the shorter is a substring of the longer)``; r > 8
  gives ratio.

Spark's native ``levenshtein`` already tells the LCS of most similar names.  The
distance is at least the difference in length.  Where it equals that, the shorter
name is a subsequence of the longer; where it is one more, all but one of the
shorter name's characters are.  Otherwise LCS runs bit-parallel on 64-bit integers
when the first string has at most 62 characters (one pass over the second string,
no array copies), and as a plain dynamic program for longer ones.  Everything stays
in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIT_LCS_MAX = 62  # longest first string whose bit vector cannot overflow a signed long


def lcs_sql(x: str, y: str) -> str:
    """SQL for the LCS length of the string expressions ``x`` and ``y``."""
    full = f"(shiftleft(1L, length({x})) - 1L)"
    masks = (f"transform(sequence(1, length({y})), j -> aggregate(sequence(1, length({x})), 0L, "
             f"(acc, i) -> acc | IF(substr({x}, i, 1) = substr({y}, j, 1), shiftleft(1L, i - 1), 0L)))")
    bits = (f"length({x}) - bit_count(aggregate({masks}, {full}, "
            f"(v, m) -> ((v + (v & m)) | (v - (v & m))) & {full}))")
    table = (f"element_at(aggregate(sequence(1, length({x})), array_repeat(0, length({y}) + 1), "
             f"(p, i) -> aggregate(sequence(1, length({y})), array(0), "
             f"(c, j) -> array_append(c, IF(substr({x}, i, 1) = substr({y}, j, 1), "
             f"p[j - 1] + 1, greatest(p[j], c[j - 1]))))), -1)")
    edits = f"(levenshtein({x}, {y}) - abs(length({x}) - length({y})))"
    return (f"CASE WHEN {x} IS NULL OR {y} IS NULL THEN NULL "
            f"WHEN length({x}) = 0 OR length({y}) = 0 THEN 0 "
            f"WHEN {edits} <= 1 THEN least(length({x}), length({y})) - {edits} "
            f"WHEN length({x}) <= {BIT_LCS_MAX} THEN {bits} ELSE {table} END")


def ratio_sql(x: str, y: str) -> str:
    """SQL for ``200 * LCS / (|x| + |y|)``; 0 when both are empty."""
    return (f"CASE WHEN length({x}) + length({y}) = 0 THEN 0D "
            f"ELSE 200D * ({lcs_sql(x, y)}) / (length({x}) + length({y})) END")


def lcs(x: Column | str, y: Column | str) -> Column:
    """LCS length of two string columns (named columns)."""
    return F.expr(lcs_sql(_name(x), _name(y)))


def _name(c: Column | str) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass column names")


def _words(c: str) -> Column:
    return F.filter(F.split(F.col(c), r"(?U)\s+", -1), lambda w: w != "")


def _ratio_bound(x: str, y: str) -> Column:
    """Upper bound of ratio(x, y) from the Levenshtein distance, which never exceeds the insert/delete one."""
    total = F.length(x) + F.length(y)
    return F.when(total == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.lit(1.0) - F.levenshtein(F.col(x), F.col(y)) / total))


def _computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added by a generator, so that each is computed once per row.

    Spark merges plain projections and filters, and would then repeat an expression at each of its uses.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def score_pairs(df: DataFrame, a: str, b: str, out: str = "score", min_score: float | None = None) -> DataFrame:
    """Add the similarity score of columns ``a`` and ``b`` as ``out`` (double).

    With ``min_score``, every score of at least ``min_score`` is exact and
    lower scores may be reported lower still: a part of the score is only
    computed exactly (by LCS) where its cheap upper bound, from Spark's
    native ``levenshtein``, can still reach ``min_score``.  Pairs whose
    lengths differ by a factor of 1.5 or more need no LCS at all once
    ``min_score`` is above 80, since their ratio cannot exceed 80.
    """
    t = _computed(df, {"_wa": _words(a), "_wb": _words(b)})
    t = _computed(t, {
        "_i": F.array_sort(F.array_intersect("_wa", "_wb")),
        "_xa": F.array_sort(F.array_except("_wa", "_wb")),
        "_xb": F.array_sort(F.array_except("_wb", "_wa")),
        "_sa": F.array_join(F.array_sort("_wa"), " "),
        "_sb": F.array_join(F.array_sort("_wb"), " ")})
    t = _computed(t, {
        "_ti": F.array_join("_i", " "),
        "_tia": F.array_join(F.concat("_i", "_xa"), " "),
        "_tib": F.array_join(F.concat("_i", "_xb"), " "),
        "_la": F.length(a),
        "_lb": F.length(b)})

    def part(x: str, y: str, weight: float = 1.0) -> Column:
        exact = F.expr(ratio_sql(f"`{x}`", f"`{y}`"))
        if min_score is None:
            return exact
        return F.when(F.lit(weight) * _ratio_bound(x, y) >= F.lit(min_score), exact).otherwise(F.lit(0.0))

    r = F.greatest("_la", "_lb") / F.least("_la", "_lb")
    ratio = part(a, b)
    token_sort = part("_sa", "_sb", 0.95)
    token_set = (F.when((F.size("_i") > 0) & ((F.size("_xa") == 0) | (F.size("_xb") == 0)), F.lit(100.0))
                 .otherwise(F.greatest(part("_ti", "_tia", 0.95), part("_ti", "_tib", 0.95),
                                       part("_tia", "_tib", 0.95))))
    longer = F.when(F.col("_la") >= F.col("_lb"), F.col(a)).otherwise(F.col(b))
    shorter = F.when(F.col("_la") >= F.col("_lb"), F.col(b)).otherwise(F.col(a))
    substring = F.when(F.instr(longer, shorter) > 0, F.lit(90.0)).otherwise(F.lit(0.0))
    skip_ratio = min_score is not None and min_score > 80
    mid_ratio = F.lit(0.0) if skip_ratio else part(a, b)
    score = (F.when(F.col(a).isNull() | F.col(b).isNull(), F.lit(None).cast("double"))
             .when((F.col("_la") == 0) | (F.col("_lb") == 0), F.lit(0.0))
             .when(r < 1.5, F.greatest(ratio, F.lit(0.95) * token_sort, F.lit(0.95) * token_set))
             .when(r <= 8, F.greatest(mid_ratio, substring))
             .otherwise(F.lit(0.0) if skip_ratio else part(a, b)))
    return _computed(t, {out: score.cast("double")}).drop(
        "_wa", "_wb", "_sa", "_sb", "_i", "_xa", "_xb", "_ti", "_tia", "_tib", "_la", "_lb")
