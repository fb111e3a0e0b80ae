"""Column expressions for wiki dump text: tag extraction, title and link normalization.

Every function returns a Spark ``Column`` built from JVM-side expressions, so the
parsing stays inside whole-stage code generation and never goes through Python.
Regexes are used only to find elements and links; trimming and character mapping use
``btrim`` and ``translate``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record tags that delimit one page block in a dump.
PAGE_START = "<page>"
PAGE_END = "</page>"

# Patterns, all in DOTALL mode so that matches cross line ends.
TITLE_ELEMENT = r"(?s)<title>.*?</title>"
TEXT_ELEMENT = r"(?s)<text.*?</text>"
WIKI_LINK = r"(?s)\[\[(.*?)\]\]"

# Java's String.trim() removes every code point up to U+0020 at both ends,
# not just spaces as Spark's trim does.
_JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# Java's regex class \s: space, tab, line feed, vertical tab, form feed, carriage return.
_LINK_WHITESPACE = " \t\n\x0b\x0c\r"

# Characters a tab-separated line layout cannot hold inside a field.
LINE_BREAKERS = r"[\t\n\r]"


def java_trim(c: Column) -> Column:
    """Strip all characters <= U+0020 from both ends."""
    return F.btrim(c, F.lit(_JAVA_TRIM_CHARS))


def kept_text(xml: Column) -> Column:
    """The part of a block that counts: the text from its last ``<page>`` start on.

    A block holding several starts is an unclosed page that swallowed the next one;
    only the last page is whole.
    """
    return F.substring_index(xml, PAGE_START, -1)


def raw_title(text: Column) -> Column:
    """Exact text between the first ``<title>`` and the next ``</title>``; null if absent."""
    m = F.regexp_substr(text, F.lit(TITLE_ELEMENT))
    return m.substr(F.lit(len("<title>") + 1), F.length(m) - len("<title></title>"))


def normalize_title(raw: Column) -> Column:
    """Page title as used for matching: Java-trimmed, spaces turned into ``_``."""
    return F.translate(java_trim(raw), " ", "_")


def page_title(text: Column) -> Column:
    """Normalized title, empty if there is none. One search of the text, also where a filter on the
    title is evaluated apart from it."""
    return normalize_title(F.regexp_extract(text, r"(?s)<title>(.*?)</title>", 1))


def body(text: Column) -> Column:
    """First ``<text`` … ``</text>`` span with attributes and tags; null if there is none.

    A self-closing ``<text … />`` alone is no body, while ``<text></text>`` is one.
    """
    return F.regexp_substr(text, F.lit(TEXT_ELEMENT))


def raw_links(body_col: Column) -> Column:
    """Inner text of every ``[[…]]`` in order; a link ends at the first ``]]``."""
    found = F.regexp_extract_all(body_col, F.lit(WIKI_LINK), F.lit(1))
    return F.coalesce(found, F.array().cast("array<string>"))


def normalize_link(x: Column) -> Column:
    """Normalize one raw link text into a target title.

    Order matters: brackets go, then the trim, then the cut at the first pipe, then each
    whitespace character becomes ``_``. So ``[[ B |x]]`` gives ``B_``. Empty results are
    removed by :func:`normalize_links`.
    """
    x = F.translate(x, "[]", "")
    x = java_trim(x)
    x = F.substring_index(x, "|", 1)
    return F.translate(x, _LINK_WHITESPACE, "_" * len(_LINK_WHITESPACE))


def normalize_links(links: Column) -> Column:
    """Normalize every raw link of an array and drop the ones that end up empty."""
    return F.filter(F.transform(links, normalize_link), lambda t: t != F.lit(""))


def empty_string_array() -> Column:
    return F.array().cast("array<string>")


def format_rank(rank: Column) -> Column:
    """A double printed the Java way: shortest round-trip text, E-notation below 1e-3
    and from 1e7 (``1.0E-4``). Reading it back with ``cast('double')`` is exact."""
    return rank.cast("string")


def has_line_breaker(c: Column) -> Column:
    return c.rlike(LINE_BREAKERS)
