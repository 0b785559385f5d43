"""Cleaning and safe parsing of raw feed text.

Feeds deliver every field as text. These expressions turn text into typed
values and give NULL, never an error, for text that does not fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is exact decimal with nine places.
MONEY = DecimalType(38, 9)

# All characters that Unicode counts as white space.
_WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_DECIMAL_LITERAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER_LITERAL = r"^[+-]?[0-9]+\z"
_STRICT_TIMESTAMP = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
_DATE_PREFIX = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?![0-9])"
# A word starts after white space or one of - / & #.
_WORD_BREAK = r"(?<=[\s\-/&#])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_all(c: Column | str) -> Column:
    """Strip leading and trailing white space, including tabs and newlines."""
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """The trimmed text, or NULL when it is NULL or blank."""
    t = trim_all(c)
    return F.when(t != "", t)


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    Words start after white space or one of ``- / & #``, so ``t-shirts & tops``
    becomes ``T-Shirts & Tops``.
    """
    parts = F.split(_col(c), _WORD_BREAK)
    cased = F.transform(
        parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


def map_labels(c: Column | str, labels: list[str]) -> Column:
    """Case-blind lookup of trimmed text in ``labels``; other text is title-cased; NULL stays NULL."""
    t = trim_all(c)
    low = F.lower(t)
    out = None
    for label in labels:
        cond = low == label.lower()
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(title_case(t))


def parse_money(c: Column | str) -> Column:
    """Exact decimal value of text that is a plain decimal literal, else NULL."""
    s = _col(c)
    return F.when(s.rlike(_DECIMAL_LITERAL), s.try_cast(MONEY))


def parse_integer(c: Column | str) -> Column:
    """Integer value of an optionally signed run of digits, else NULL (``3.5`` and ``x`` give NULL)."""
    s = _col(c)
    return F.when(s.rlike(_INTEGER_LITERAL), s.try_cast("bigint"))


def parse_boolean(c: Column | str) -> Column:
    """True or false only for the words true and false in any case; anything else is NULL."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def parse_strict_date(c: Column | str) -> Column:
    """Date part of a full ``y-m-d h:m:s`` timestamp text with one- or two-digit fields, else NULL."""
    s = _col(c)
    return F.when(
        s.rlike(_STRICT_TIMESTAMP), F.to_date(F.try_to_timestamp(s, F.lit("yyyy-M-d H:m:s")))
    )


def parse_lenient_date(c: Column | str) -> Column:
    """The date that text begins with, with or without a time, else NULL."""
    prefix = F.regexp_extract(_col(c), _DATE_PREFIX, 1)
    return F.when(prefix != "", F.to_date(F.try_to_timestamp(prefix, F.lit("yyyy-M-d"))))


def parse_date(c: Column | str, strict: bool = True) -> Column:
    return parse_strict_date(c) if strict else parse_lenient_date(c)
