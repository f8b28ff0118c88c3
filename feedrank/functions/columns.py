"""Scalar column functions.

Each function takes and returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation and no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dash-like characters folded to an ASCII hyphen in identifiers:
# U+2010 hyphen, U+2011 non-breaking hyphen, U+2012 figure dash, U+2013 en dash,
# U+2014 em dash, U+2015 horizontal bar, and U+2212 minus sign.
DASHES = "‐‑‒–—―−"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Strip U+0020 spaces at both ends; an empty result becomes NULL.

    Only the ASCII space is stripped: tabs, newlines and no-break spaces stay, so
    a value padded with them is kept as landed and later rules can see it.
    """
    return F.nullif(F.trim(_col(c)), F.lit(""))


def canonical_id(c: Column | str) -> Column:
    """Normalise an identifier: dashes to ``-``, strip spaces, upper-case, empty to NULL.

    Normalising does not validate; quality rules decide what a valid id is. The
    function is idempotent.
    """
    raw = _col(c)
    # Only non-ASCII text can hold a dash character, so ASCII text skips the
    # translation (byte length equals character length exactly for ASCII).
    ascii_only = F.octet_length(raw) == F.char_length(raw)
    folded = F.when(ascii_only, raw).otherwise(F.translate(raw, DASHES, "-" * len(DASHES)))
    # A dash never becomes a space, so emptiness is decided on the raw text and
    # the normalised value is computed once.
    return F.when(F.trim(raw) != F.lit(""), F.upper(F.trim(folded)))


def strict_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text that is exactly ``fmt`` and a real calendar date, else NULL.

    The text is not trimmed: padded, one-digit, signed or impossible dates give NULL.
    """
    text = _col(c)
    # Spark also reads years with a sign or more than four digits.
    exact = (F.char_length(text) == len(fmt)) & ~text.startswith("-") & ~text.startswith("+")
    return F.when(exact, F.try_to_date(text, fmt))


def utc_date(c: Column | str) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def safe_double(c: Column | str) -> Column:
    """Read text as a double; unparseable text is NULL, ``NaN`` and ``inf`` parse."""
    return _col(c).try_cast("double")


def token_flag(c: Column | str, token: str) -> Column:
    """True when the space-trimmed, lower-cased text equals ``token``; NULL stays NULL."""
    value = _col(c)
    return F.when(value.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.lower(F.trim(value)) == F.lit(token.lower())
    )


def split_list(c: Column | str, separator: str = ",") -> Column:
    """Split delimited text on the separator and the white space around it.

    Empty items are dropped, order and repeats are kept, the outer ends of the
    list are not trimmed, and NULL gives an empty array.
    """
    pattern = r"\s*" + re.escape(separator) + r"\s*"
    parts = F.split(F.coalesce(_col(c), F.lit("")), pattern)
    return F.array_remove(parts, "")


def capture(c: Column | str, pattern: str, group: int = 1) -> Column:
    """The regex group of the first match, or NULL when there is no (non-empty) match."""
    return F.nullif(F.regexp_extract(_col(c), pattern, group), F.lit(""))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a double half up as a decimal, so 0.00005 goes up at 4 places."""
    as_decimal = _col(c).try_cast("decimal(38,18)")
    return F.round(as_decimal, places).cast("double")


def exact_mean(c: Column | str, places: int) -> Column:
    """Aggregate: the mean of non-NULL values, rounded half up from the exact mean.

    Values are summed as decimals, so the rounding does not depend on the order
    of a floating-point sum. NaN and infinities are not decimals and are ignored.
    """
    as_decimal = _col(c).try_cast("decimal(20,10)")
    return F.round(F.avg(as_decimal), places).cast("double")


def file_name(path: Column | str) -> Column:
    """The part of a path after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def glob_regex(pattern: str) -> str:
    """Translate a file-name glob (``*``, ``?``) into an anchored Java regex."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + r"\z"


def matches_glob(path: Column | str, pattern: str) -> Column:
    """Whether the file name of ``path`` matches the glob ``pattern``.

    Globs of the forms ``*x``, ``x*`` and ``*x*`` (no other wildcard) become
    plain string tests, which are cheaper than a regex when Catalyst copies
    the predicate onto a large table through a join.
    """
    name = file_name(path)
    body = pattern.strip("*")
    if body and "*" not in body and "?" not in body:
        starts, ends = pattern.startswith("*"), pattern.endswith("*")
        if starts and ends:
            return name.contains(body)
        if starts:
            return name.endswith(body)
        if ends:
            return name.startswith(body)
    return name.rlike(glob_regex(pattern))
