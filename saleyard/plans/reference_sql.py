"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is one SELECT over the input tables registered
as views under their own names (``dat_lines``, ``gazetteer``,
``locality_aliases``).  Files whose names start with ``_`` are shared
sub-queries, pasted in where a query names them: ``{sale_fields}``,
``{gazetteer_keys}`` and ``{alias_scan}``; ``{ws}`` stands for the Unicode
white-space class.  Queries over the ZIP archives have no reference SQL,
since SQL cannot open them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
WHITE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _expand(sql: str) -> str:
    parts = {"{sale_fields}": "_sale_fields", "{gazetteer_keys}": "_gazetteer_keys",
             "{alias_scan}": "alias_scan"}
    for token, name in parts.items():
        if token in sql:
            sql = sql.replace(token, _expand(_text(name)))
    return sql.replace("{ws}", WHITE_SPACE)


def reference_sql(name: str) -> str:
    """The single-statement DuckDB query for ``name``."""
    return _expand(_text(name)).strip().rstrip(";")


def all_reference_sql() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
