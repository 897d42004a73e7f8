"""Delimited files kept as text in a table, one row per file.

Such files are small and many, so each is one row, and Spark spreads the
files.  Records and fields are cut by pattern inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songledger.operators.tables import with_computed

_END = r"\r?\n|\z"
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def _field(separator: str) -> str:
    """A quoted field must end where the field ends; any other text is taken
    as it is."""
    return rf"(?>{_QUOTED}(?={separator}|{_END})|[^{separator}\n]*+)"


def _fields(record: Column, separator: str) -> Column:
    """Fields of one record, quotes removed; empty ones are null."""
    cut = F.regexp_extract_all(F.concat(F.lit(separator), record), F.lit(f"{separator}({_field(separator)})"), F.lit(1))
    bare = lambda f: F.when(f.rlike(rf"\A{_QUOTED}\z"), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.transform(cut, lambda f: F.nullif(bare(f), F.lit("")))


def separated(files: DataFrame, separator: str = "\t", content: str = "content") -> DataFrame:
    """``files`` with ``headings`` and ``records`` instead of the content.

    Fields are separated by tabs, or commas, and may be quoted; lines end in
    ``\\n`` or ``\\r\\n``, and blank lines are skipped.  Records with more fields than
    headings are left out and counted in ``left_out``; shorter ones stay short.
    """
    record = rf"(?:{_field(separator)}{separator})*+{_field(separator)}(?:{_END})"
    lines = F.transform(F.regexp_extract_all(F.col(content), F.lit(record), F.lit(0)), lambda r: F.regexp_replace(r, r"\r?\n\z", ""))
    lines = F.coalesce(F.filter(lines, lambda r: r != ""), F.array().cast("array<string>"))
    cut = with_computed(files, _lines=lines)
    cut = with_computed(cut, headings=F.coalesce(_fields(F.get("_lines", F.lit(0)), separator), F.array().cast("array<string>")),
                        _all=F.transform(F.slice("_lines", F.lit(2), F.greatest(F.size("_lines") - 1, F.lit(0))), lambda r: _fields(r, separator)))
    kept = with_computed(cut, records=F.filter("_all", lambda r: F.size(r) <= F.size("headings")))
    return kept.withColumn("left_out", F.size("_all") - F.size("records")).drop(content, "_lines", "_all")
