"""Column expressions that clean and normalise text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space (Python's ``str.strip`` set, ASCII part).
_EDGE_SPACE = r"^\s+|\s+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def is_blank(c) -> Column:
    """Null, or nothing but white space."""
    c = col_(c)
    return c.isNull() | (strip_ws(c) == "")


def non_blank(c) -> Column:
    return ~is_blank(c)


def blank_to_null(c) -> Column:
    c = col_(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


# --- house ASCII fold -------------------------------------------------------

# The house character map applied to registration sheets before validation:
# single letters folded to ASCII, in the order the sheet cleaner lists them.
# Some folds are deliberately odd (Œ and Ç to CE, ß to B, ý to v, ð to o,
# Þ to d, þ to b) because stored keys were produced with them.
HOUSE_LETTER_MAP = {
    "Š": "S", "Œ": "CE", "Ž": "Z", "š": "s", "œ": "oe", "ž": "z", "Ÿ": "Y",
    "À": "A", "Á": "A", "Â": "A", "Ã": "A", "Ä": "A", "Å": "A", "Æ": "AE",
    "Ç": "CE", "È": "E", "É": "E", "Ê": "E", "Ë": "E", "Ì": "I", "Í": "I",
    "Î": "I", "Ï": "I", "Ð": "D", "Ñ": "N", "Ò": "O", "Ó": "O", "Ô": "O",
    "Õ": "O", "Ö": "O", "×": "x", "Ø": "O", "Ù": "U", "Ú": "U", "Û": "U",
    "Ü": "U", "Ý": "Y", "Þ": "d", "ß": "B", "à": "a", "á": "a", "â": "a",
    "ã": "a", "ä": "a", "å": "a", "æ": "ae", "ç": "c", "è": "e", "é": "e",
    "ê": "e", "ë": "e", "ì": "i", "í": "i", "î": "i", "ï": "i", "ð": "o",
    "ñ": "n", "ò": "o", "ó": "o", "ô": "o", "õ": "o", "ö": "o", "ø": "o",
    "ù": "u", "ú": "u", "û": "u", "ü": "u", "ý": "v", "þ": "b", "ÿ": "y",
}

# Fractions spelled out, and markers deleted, before letters are folded.
HOUSE_FRACTIONS = {"¾": "3/4", "½": "1/2", "¼": "1/4"}
HOUSE_DELETED = ["÷", "#REF", "#N/A"]


def fold_to_ascii(c, letter_map: dict | None = None) -> Column:
    """Fold a text cell to plain ASCII with the house map.

    In order: curly apostrophe to ``'``; runs of two or more spaces to one;
    fractions spelled out; ``÷``, ``#REF`` and ``#N/A`` deleted; letters
    mapped; tab and newline to a space; every remaining non-ASCII run to one
    space; white space stripped from both ends.  Spaces are collapsed before
    new ones are made, as the house cleaner does.
    """
    letter_map = HOUSE_LETTER_MAP if letter_map is None else letter_map
    out = F.replace(col_(c), F.lit("’"), F.lit("'"))
    out = F.regexp_replace(out, " {2,}", " ")
    for src, dst in HOUSE_FRACTIONS.items():
        out = F.replace(out, F.lit(src), F.lit(dst))
    for token in HOUSE_DELETED:
        out = F.replace(out, F.lit(token), F.lit(""))
    singles = {k: v for k, v in letter_map.items() if len(v) == 1}
    for src, dst in letter_map.items():
        if len(dst) != 1:
            out = F.replace(out, F.lit(src), F.lit(dst))
    out = F.translate(out, "".join(singles), "".join(singles.values()))
    out = F.translate(out, "\t\n", "  ")
    out = F.regexp_replace(out, r"[^\x00-\x7F]+", " ")
    return strip_ws(out)


# --- identifiers --------------------------------------------------------------

ISRC_PATTERN = r"^[A-Z]{2}[A-Z0-9]{3}[0-9]{7}$"


def isrc_key(c) -> Column:
    """Comparable ISRC: stripped, upper-cased, hyphens removed; blank is null."""
    k = F.replace(F.upper(strip_ws(c)), F.lit("-"), F.lit(""))
    return F.when(k != "", k)


def isrc_trim_upper(c) -> Column:
    """ISRC stripped and upper-cased with hyphens kept; blank is null."""
    k = F.upper(strip_ws(c))
    return F.when(k != "", k)


def clean_song_code(c) -> Column:
    """First rule that applies: ``_`` gives ''; ``DNI//`` is removed;
    otherwise bracketed notes are removed and spaces trimmed."""
    c = col_(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c.contains("_"), F.lit(""))
        .when(c.contains("DNI//"), F.replace(c, F.lit("DNI//"), F.lit("")))
        .otherwise(F.trim(F.regexp_replace(c, r"\([^)]*\)", "")))
    )


# --- service payload text -------------------------------------------------------

def blank_non_ascii(c) -> Column:
    """Each non-ASCII character becomes one space."""
    return F.regexp_replace(col_(c), r"[^\x00-\x7F]", " ")


def format_iso_duration(c) -> Column:
    """ISO 8601 duration to ``HH:MM:SS``: weeks and days fold into hours,
    surplus minutes and seconds carry over, fractions of a second are cut.

    Hours may exceed 99 (``format_string`` never truncates).  Text that is
    not a duration passes through unchanged.
    """
    c = col_(c)
    pattern = r"^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?$"

    def part(i):
        return F.coalesce((F.nullif(F.regexp_extract(c, pattern, i), F.lit(""))).try_cast("bigint"), F.lit(0))

    ok = c.rlike(pattern) & (c != "P") & ~c.endswith("T")
    seconds = (((part(1) * 7 + part(2)) * 24 + part(3)) * 60 + part(4)) * 60 + part(5)
    return F.when(ok, F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)).otherwise(c)


def hms_seconds(c) -> Column:
    """``HH:MM:SS`` to seconds; anything else gives null."""
    c = strip_ws(c)
    ok = c.rlike(r"^\d{2}:[0-5]\d:[0-5]\d$")
    parts = F.split(c, ":")
    secs = ((parts[0]).try_cast("int") * 3600 + (parts[1]).try_cast("int") * 60
            + (parts[2]).try_cast("int"))
    return F.when(ok, secs)


def minutes_seconds_text(seconds) -> Column:
    """Seconds as ``minutes.SS`` text: 3,723 s gives ``62.03``."""
    s = col_(seconds)
    return F.when(s.isNotNull(), F.format_string("%d.%02d", F.floor(s / 60).cast("int"), (s % 60).cast("int")))


# --- lyrics and lookup text ----------------------------------------------------------

def normalize_words(c) -> Column:
    """Lower-case and keep only ASCII letters and white space."""
    return F.regexp_replace(F.lower(col_(c)), r"[^a-z\s]", "")


def word_tokens(c) -> Column:
    """Tokens of :func:`normalize_words`, split on white space, none empty."""
    return F.filter(F.split(normalize_words(c), r"\s+"), lambda t: t != "")


def strip_accents(c) -> Column:
    """Decompose every character (NFKD) and drop combining marks."""
    @F.arrow_udf("string")
    def decomposed(text: pa.Array) -> pa.Array:
        return pc.utf8_normalize(text, form="NFKD")

    return F.regexp_replace(decomposed(col_(c)), r"\p{M}+", "")


def slug(c) -> Column:
    """Accents stripped (NFKD), characters other than letters, digits,
    white space and '-' dropped, lower-cased, trimmed."""
    out = F.regexp_replace(strip_accents(c), r"(?U)[^\p{L}\p{N}\s-]", "")
    return F.regexp_replace(F.lower(out), r"(?U)^\s+|\s+$", "")
