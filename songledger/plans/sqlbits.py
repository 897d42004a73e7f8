"""Small DuckDB SQL fragments used to write the result SQL of the jobs.

The result SQL states, in a second engine, what a job must return; the
tests run it over the same Parquet tables and compare.  These helpers mirror
the column functions of :mod:`songledger.functions`.
"""

from __future__ import annotations

DECIMAL_RE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def blank(c: str) -> str:
    return f"({c} IS NULL OR {strip(c)} = '')"


def nonblank(c: str) -> str:
    return f"(NOT {blank(c)})"


def dec(c: str) -> str:
    return f"(CASE WHEN regexp_matches({strip(c)}, '{DECIMAL_RE}') THEN TRY_CAST({strip(c)} AS DOUBLE) END)"


def isrc_key(c: str) -> str:
    k = f"replace(upper({strip(c)}), '-', '')"
    return f"(CASE WHEN {k} <> '' THEN {k} END)"


def sum0(terms) -> str:
    return "(" + " + ".join(f"coalesce({t}, 0.0)" for t in terms) + ")"
