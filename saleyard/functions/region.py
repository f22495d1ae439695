"""Postcode to region by an ordered list of inclusive postcode ranges.

The first rule that matches wins, so a postcode listed under two regions goes
to the earlier one (2329 is Hunter, 2831 Northern NSW, and Newcastle, listed
after Hunter over a sub-range of it, is never assigned).  Callers can pass
their own rule list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Range = tuple[int, int]
Rule = tuple[str, Sequence[Range]]

UNKNOWN_REGION = "Unknown"

# The region rules in priority order: region name and its inclusive postcode ranges.
NSW_REGION_RULES: tuple[Rule, ...] = (
    ("Sydney Metropolitan", ((2000, 2234),)),
    ("Central Coast", ((2250, 2263),)),
    ("Illawarra", ((2500, 2530),)),
    ("Shoalhaven", ((2535, 2536), (2538, 2541))),
    ("Southern Highlands", ((2533, 2533), (2571, 2571), (2575, 2579))),
    ("Hunter", ((2280, 2330),)),
    ("Newcastle", ((2280, 2326),)),
    ("Blue Mountains", ((2773, 2787),)),
    ("Northern NSW", ((2431, 2490), (2830, 2844))),
    ("Riverina", ((2640, 2737),)),
    ("Central West and Orana", ((2329, 2329), (2798, 2798))),
    ("Far West", ((2831, 2831), (2877, 2879))),
)

# Raw postcode text that counts as an integer: optional sign, ASCII digits,
# white space allowed around it.  '2000.0' and 'NSW 2000' do not count.
INTEGER_PATTERN = r"(?U)^\s*[+-]?[0-9]+\s*\z"


def postcode_number(raw: Column | str) -> Column:
    """Integer value of raw postcode text, or null when it is not an integer."""
    s = F.col(raw) if isinstance(raw, str) else raw
    trimmed = F.regexp_replace(s, r"(?U)^\s+|\s+\z", "")
    return F.when(s.rlike(INTEGER_PATTERN), trimmed.try_cast("decimal(38,0)"))


def classify_region(raw_postcode: Column | str, rules: Sequence[Rule] = NSW_REGION_RULES) -> Column:
    """Region name of a raw postcode; ``Unknown`` when nothing matches or it is not an integer."""

    def region_of(number: Column) -> Column:
        expr = None
        for name, ranges in rules:
            cond = None
            for lo, hi in ranges:
                c = number.between(lo, hi) if lo != hi else (number == lo)
                cond = c if cond is None else (cond | c)
            expr = F.when(cond, name) if expr is None else expr.when(cond, name)
        return F.lit(UNKNOWN_REGION) if expr is None else expr.otherwise(UNKNOWN_REGION)

    # As a lambda's argument the number is read from the text once, not again for every range.
    # A number too large for a bigint lies in no range.
    return F.get(F.transform(F.array(postcode_number(raw_postcode).try_cast("bigint")), region_of), F.lit(0))
