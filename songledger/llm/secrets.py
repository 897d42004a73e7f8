"""Secret scan with linking of multipart credentials.

Assignments to secret-like names, access identifiers and long hex strings
are reported wherever they stand.  Weaker candidates are common in harmless
text: a random-looking string, an access identifier cut short, a service
address.  They are reported only where complementary parts of one credential
stand in the same scope: an interval join of the parts of each text, done as
one sweep over their sorted positions in either direction.
"""

from __future__ import annotations

import bisect
import itertools
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Candidates that mean something only together.
_IDENTIFIER = re.compile(r"""(?<![A-Za-z0-9])(?:AKIA|ASIA|client_id(?:[=: ]{1,3}|["']?\x20*[:=]\x20*["']?))[A-Za-z0-9-]{4,}""")
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}")
_ENDPOINT = re.compile(r"(?:https?|wss?|jdbc:[a-z]+|(?<![a-z])[a-z]+db|redis|amqp)://[^\s\"'<>]{4,}")
_SCHEME = "://"

#: Roles of the kinds in a credential: who (1), proof (2), where (4).
_ROLE = {"assign": 2, "access": 1, "hex": 2, "identifier": 1, "key": 2, "endpoint": 4}


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind index, end) of what is reported wherever it stands."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def linked_spans(text: str, strong: list[tuple[int, int, int]], scope: int) -> list[tuple[int, int, int]]:
    """Weak candidates within ``scope`` characters of a part with another
    role, at least one of the two being a proof or an identifier."""
    weak = []
    if strong or _SCHEME in text or "client_id" in text or "AKIA" in text or "ASIA" in text:
        for kind, pattern in ((3, _IDENTIFIER), (4, _KEY), (5, _ENDPOINT)):
            weak += [(m.start(), kind, m.end()) for m in pattern.finditer(text)]
    begun = [s for s, _, _ in strong]
    reach = list(itertools.accumulate((e for _, _, e in strong), max))
    free = []
    for s, kind, e in weak:
        before = bisect.bisect_left(begun, e)
        if before == 0 or reach[before - 1] <= s:
            free.append((s, kind, e))
    parts = sorted(strong + free)
    by_end = sorted(range(len(parts)), key=lambda i: parts[i][2])
    roles = [_ROLE[KINDS[kind]] for _, kind, _ in parts]
    linked = [False] * len(parts)
    # Parts that overlap, such as an address and its own path, don't complete
    # each other: only those that end before a part, or begin after it, count.
    ends: dict[int, int] = {}  # role: last end before the part
    at = 0
    for i, (s, _, _) in enumerate(parts):
        while parts[by_end[at]][2] <= s:
            ends[roles[by_end[at]]] = parts[by_end[at]][2]
            at += 1
        linked[i] = any(other != roles[i] and s - end <= scope for other, end in ends.items())
    starts: dict[int, int] = {}  # role: first start after the part
    at = len(parts) - 1
    for i in reversed(by_end):
        e = parts[i][2]
        while parts[at][0] >= e:
            starts[roles[at]] = parts[at][0]
            at -= 1
        linked[i] |= any(other != roles[i] and start - e <= scope for other, start in starts.items())
    return [p for p, ok in zip(parts, linked) if ok and p[1] > 2]


def secret_spans(text: Column, scope: int = 200) -> Column:
    """Array of (start, end, kind) over a text column, in text order; code
    points, end exclusive.  Null and empty texts have none."""

    @F.arrow_udf("array<struct<start:int,end:int,kind:string>>")
    def scan(column: pa.Array) -> pa.Array:
        rows = []
        for value in column:
            value = value.as_py() or ""
            strong = base_spans(value)
            spans = sorted(strong + linked_spans(value, strong, scope))
            rows.append([{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in spans])
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))

    return scan(text)


def scan_secrets(docs: DataFrame, scope: int = 200, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets`` of the spans in each whole text;
    it replaces a column of that name."""
    return docs.withColumn("secrets", secret_spans(docs[text_col], scope))
