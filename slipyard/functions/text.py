"""Text column functions: trimming, blank tests, search patterns and name canonicalisation.

Everything here except ``canonical_name`` is a built-in Spark expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from slipyard.session import ship_by_value

ship_by_value(__name__)

# The characters Python's str.strip() removes (those for which str.isspace() is
# true): U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.  U+200B (zero-width space) is not one of them.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Strip outer white space as Python's ``str.strip()`` does; NULL stays NULL.

    Spark's ``trim`` removes only the ASCII space, so tabs, no-break and
    ideographic spaces would survive it.
    """
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or empty once stripped."""
    return F.coalesce(F.length(strip_ws(c)) == 0, F.lit(True))


def stripped_or_null(c: str | Column) -> Column:
    """The stripped value, or NULL when nothing is left."""
    s = strip_ws(c)
    return F.when(F.length(s) > 0, s)


def search_term(term: str | None) -> str | None:
    """Normalise a search term: stripped, and None when blank (no filter)."""
    if term is None:
        return None
    term = term.strip()
    return term or None


def contains_pattern(c: str | Column, term: str) -> Column:
    """Case-insensitive substring match where the term is a SQL LIKE pattern.

    ``%`` and ``_`` in the term are wildcards and backslash escapes, as in
    ``lower(col) LIKE '%' || lower(term) || '%'``.  Both sides are lower-cased by
    Spark, so case folding is the same on column and term.  Accents and Unicode
    forms are compared as they are.  When the term has no wildcard the optimizer
    rewrites the LIKE into a plain ``Contains``.
    """
    pattern = F.concat(F.lit("%"), F.lower(F.lit(term)), F.lit("%"))
    return F.like(F.lower(col_of(c)), pattern)


def contains_literal(c: str | Column, term: str) -> Column:
    """Case-insensitive substring match taking the term literally (no wildcards)."""
    return F.contains(F.lower(col_of(c)), F.lower(F.lit(term)))


def _canonical(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


@F.pandas_udf(T.StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """Canonical form of a supplier name, to find spelling variants.

    NFKD decomposition, combining marks removed, lower-cased, runs of white space
    (``str.isspace``) collapsed to one space and the ends trimmed.  Spark has no
    Unicode normalisation function, so this is an Arrow-batched pandas UDF; it is
    applied to distinct names only, never to every note.
    """
    return names.map(_canonical)
