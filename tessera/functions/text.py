"""Column expressions for splitting text into tokens, terms and lines.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that separates word-count tokens: space, tab, line feed,
# carriage return and form feed. Other Unicode spaces belong to tokens.
WHITESPACE_TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A term is a maximal run of Unicode letters, decimal digits and underscores.
TERM_PATTERN = r"[\p{L}\p{Nd}_]+"

# A term is kept only when its first character is an ASCII digit or a-z.
TERM_START_PATTERN = r"^[0-9a-z]"

# Line separators of a line-oriented reader: CR LF, a lone LF or a lone CR.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Array of maximal runs of non-whitespace characters, case and punctuation kept."""
    return F.regexp_extract_all(_col(text), F.lit(WHITESPACE_TOKEN_PATTERN), 0)


def term_candidates(text: Column | str, case_sensitive: bool = False) -> Column:
    """Array of letter/digit/underscore runs, lower-cased unless ``case_sensitive``.

    The first-character test is applied after exploding (see ``is_term``) so that
    it stays a plain codegen filter instead of a higher-order function.
    """
    t = _col(text)
    if not case_sensitive:
        t = F.lower(t)
    return F.regexp_extract_all(t, F.lit(TERM_PATTERN), 0)


def is_term(term: Column | str) -> Column:
    """True when a candidate starts with an ASCII digit or a lower-case ASCII letter."""
    return _col(term).rlike(TERM_START_PATTERN)


def text_lines(text: Column | str) -> Column:
    """Array of the lines of a text as a line reader yields them.

    Separators are not part of a line, a trailing separator adds no empty last
    line, and an empty text has no lines.
    """
    parts = F.split(_col(text), LINE_BREAK_PATTERN, -1)
    n = F.size(parts)
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, n - 1)).otherwise(parts)
