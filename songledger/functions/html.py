"""Text extraction from landed HTML pages.

Lyrics pages nest elements inside the lyrics containers, which regular
expressions cannot match reliably, so pages are parsed with the standard
library's HTML parser inside an Arrow-batched UDF, one page per call.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Lyrics containers, tried in order: (attribute, value) of a div.
LYRICS_SELECTORS = [("data-lyrics-container", "true"), ("class", "lyrics"), ("class", "Lyrics__Container")]
VOID_TAGS = {"br", "img", "hr", "meta", "link", "input", "area", "base", "col", "embed", "source", "track", "wbr"}


def _matches(attrs: dict, selector: tuple[str, str]) -> bool:
    name, value = selector
    have = attrs.get(name)
    if have is None:
        return False
    if name == "class":
        return value in have.split()
    return have == value


class _Containers(HTMLParser):
    """Collects the text nodes inside the outermost divs matching each selector."""

    def __init__(self, selectors):
        super().__init__(convert_charrefs=True)
        self.selectors = selectors
        self.texts = [[] for _ in selectors]
        self.stack: list[list[bool]] = []  # per open tag: which selectors it opened
        self.depth = [0] * len(selectors)
        self.node: list[str] = []  # the text node being read, which may come in pieces

    def end_node(self, *_):
        text = "".join(self.node).strip()
        self.node = []
        for texts, depth in zip(self.texts, self.depth):
            if text and depth > 0:
                texts.append(text)

    handle_comment = handle_decl = handle_pi = unknown_decl = end_node

    def handle_starttag(self, tag, attrs):
        self.end_node()
        if tag in VOID_TAGS:
            return
        opened = [False] * len(self.selectors)
        if tag == "div":
            a = {k: (v or "") for k, v in attrs}
            for i, sel in enumerate(self.selectors):
                if _matches(a, sel):
                    opened[i] = True
                    self.depth[i] += 1
        self.stack.append((tag, opened))

    def handle_endtag(self, tag):
        self.end_node()
        # An end tag also ends what was left open inside its element.
        while any(tag == t for t, _ in self.stack):
            name, opened = self.stack.pop()
            for i, o in enumerate(opened):
                self.depth[i] -= o
            if name == tag:
                break

    def handle_data(self, data):
        self.node.append(data)


def lyrics_text(html: str | None, selectors=None) -> str | None:
    """Text of the first selector whose matched elements hold any: their text
    nodes in document order without white space at the ends, one a line, and
    without blank lines."""
    if not html:
        return None
    parser = _Containers(selectors or LYRICS_SELECTORS)
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        return None
    parser.end_node()
    return next((re.sub("\n+", "\n", "\n".join(nodes)) for nodes in parser.texts if nodes), None)


@pandas_udf(StringType())
def _lyrics_udf(bodies: pd.Series) -> pd.Series:
    return pd.Series([lyrics_text(b) if isinstance(b, str) else None for b in bodies], dtype="object")


def lyrics_from_page(body: Column) -> Column:
    return _lyrics_udf(body)


@pandas_udf(StringType())
def _unescape_udf(texts: pd.Series) -> pd.Series:
    import html

    return pd.Series([html.unescape(t) if isinstance(t, str) else None for t in texts], dtype="object")


def unescape_entities(text: Column) -> Column:
    """HTML character references (named and numeric) decoded."""
    return _unescape_udf(text)


def _ship_by_value() -> None:
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
