"""Pseudonymising personal data for analyst tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def initial(c: Column | str) -> Column:
    """Upper-cased first character plus a full stop; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lit("."))


def initials_name(first: Column | str, last: Column | str) -> Column:
    """``A. B.`` from two names; NULL when either is NULL."""
    f = F.col(first) if isinstance(first, str) else first
    g = F.col(last) if isinstance(last, str) else last
    return F.concat(F.upper(F.substring(f, 1, 1)), F.lit(". "), F.upper(F.substring(g, 1, 1)), F.lit("."))


def email_hash(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text. Unsalted, so it is a stable pseudonym, not a secret."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sha2(col, 256)


def mask_phone(c: Column | str) -> Column:
    """``XXXX-XXX-`` plus the last four digits of the phone's digits (fewer if it has fewer)."""
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(col, "[^0-9]", "")
    return F.concat(F.lit("XXXX-XXX-"), F.right(digits, F.lit(4)))
