"""Text column functions: title case, white-space handling, join keys, addresses.

Every function maps Column -> Column and stays inside Spark's JVM expressions,
so it runs in whole-stage code generation next to the scan that feeds it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space: tabs, no-break spaces and other separators, not
# just ASCII blanks (Spark's trim only removes spaces).
_WS = r"(?U)\s"
_WS_CHARS = "".join(map(chr, (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))

# Title case is computed with initcap, which lower-cases a string and then
# upper-cases every character that follows a plain space.  A marker (a
# private-use character and a space) is put in front of each run of letters so
# that every run starts after a space, and removed again afterwards.  A string
# that already holds the marker character takes the slower array-based path.
# Most names are letters and spaces only and need no marker.
_MARK = "\ue000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.btrim(_col(c), F.lit(_WS_CHARS))


def collapse_ws(c: Column | str) -> Column:
    """Replace each run of Unicode white space by one plain space."""
    return F.regexp_replace(_col(c), rf"{_WS}+", " ")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each maximal run of letters, lower-case the rest.

    Any non-letter starts a new run, so ``O'CONNELL`` gives ``O'Connell`` and
    ``1ST`` gives ``1St``.  Spacing is left as it is.  Null stays null.
    """
    s = _col(c)
    marked = F.regexp_replace(s, r"(?<!\p{L})(\p{L})", _MARK + " $1")
    fast = F.regexp_replace(F.initcap(marked), _MARK + " ", "")
    runs = F.regexp_extract_all(s, F.lit(r"\p{L}+|\P{L}+"), 0)
    slow = F.array_join(F.transform(runs, lambda x: F.initcap(x)), "")
    return F.when(s.rlike(r"^[A-Za-z ]*\z"), F.initcap(s)).when(F.instr(s, _MARK) > 0, slow).otherwise(fast)


def display_name(c: Column | str) -> Column:
    """Title case, then white space at both ends removed: localities and streets for display."""
    return strip_ws(title_case(c))


def locality_key(c: Column | str) -> Column:
    """Join key for place names: white space collapsed, ends stripped, title-cased.

    ``' box \\t hill '`` gives ``Box Hill``; all-space text gives ``''``.
    """
    return title_case(F.regexp_replace(collapse_ws(c), r"^ | \z", ""))


def postcode_key(c: Column | str) -> Column:
    """Digits only, left-padded with zeros to four characters, never truncated.

    ``800`` gives ``0800``, ``NSW 2000`` gives ``2000``, ``2000.0`` gives
    ``20000`` and text without digits gives ``0000``.  Null stays null.
    """
    digits = F.regexp_replace(_col(c), r"(?U)\D", "")
    return F.when(F.length(digits) < 4, F.lpad(digits, 4, "0")).otherwise(digits)


def _blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def assemble_address(unit, house, street, locality, postcode) -> Column:
    """``unit house street locality, postcode`` from stripped, non-blank parts.

    The unit, house and street are joined by spaces, the locality and postcode
    by ``', '``, and the two halves by a space.  All blank gives ``''``.
    The street and locality are expected already title-cased.
    """
    parts = [_blank_to_null(strip_ws(p)) for p in (unit, house, street, locality, postcode)]
    left = _blank_to_null(F.concat_ws(" ", *parts[:3]))
    right = _blank_to_null(F.concat_ws(", ", *parts[3:]))
    return F.concat_ws(" ", left, right)
