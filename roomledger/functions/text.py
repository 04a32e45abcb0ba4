"""Text comparison and text rules as Spark column expressions.

The hotel data is compared case-insensitively, ignoring trailing spaces, but
accent-sensitively: 'Люкс ' equals 'люкс', 'е' and 'ё' stay apart, and a
composed accent differs from a decomposed one.  ``fold`` gives that key; it
only lowers case and drops trailing spaces, so no normalisation merges
different code points.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# x@y.z shape of an e-mail address: an ASCII letter or digit, '@', later an ASCII
# letter or digit directly followed by '.', later an ASCII letter or digit.
# Reluctant quantifiers find the same matches as greedy ones, with less backtracking.
EMAIL_SHAPE = r"(?s)[A-Za-z0-9]@.*?[A-Za-z0-9]\..*?[A-Za-z0-9]"
# Characters an e-mail address must not contain.
EMAIL_BANNED = r'["<>]'
PHONE_PREFIX = "89"
PHONE_LENGTH = 11


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Comparison key: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(col(c)))


def folded_in(c: str | Column, values: Iterable[str]) -> Column:
    """``c`` matches one of ``values`` ignoring case and trailing spaces (NULL stays NULL)."""
    keys = sorted({v.lower().rstrip(" ") for v in values})
    return fold(c).isin(keys)


def folded_equals(c: str | Column, value: str) -> Column:
    return fold(c) == F.lit(value.lower().rstrip(" "))


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units after trailing spaces are removed."""
    return (F.octet_length(F.encode(F.rtrim(col(c)), "UTF-16LE")) / 2).cast("int")


def too_long(c: str | Column, limit: int) -> Column:
    """True when the value exceeds ``limit`` UTF-16 units (NULL passes as False).

    A string of at most limit/2 code points cannot exceed the limit, so the
    encoding is only computed for the few long values.
    """
    c = col(c)
    return F.when(F.length(c) * 2 <= limit, F.lit(False)).otherwise(
        F.coalesce(utf16_length(c) > limit, F.lit(False)))


def phone_ok(c: str | Column) -> Column:
    """Phone rule: prefix '89' and 11 characters without trailing spaces; NULL passes."""
    c = col(c)
    return c.isNull() | (c.startswith(PHONE_PREFIX) & (F.length(F.rtrim(c)) == PHONE_LENGTH))


def digits_ok(c: str | Column, width: int) -> Column:
    """An integer whose decimal text, sign included, has ``width`` characters; NULL passes."""
    c = col(c)
    return c.isNull() | (F.length(c.cast("string")) == width)


def email_shape(c: str | Column) -> Column:
    """True when the text holds the x@y.z shape anywhere (NULL gives NULL)."""
    return col(c).rlike(EMAIL_SHAPE)


def email_valid(c: str | Column) -> Column:
    """1 when the e-mail has the shape and none of the banned characters, else 0."""
    c = col(c)
    ok = email_shape(c) & ~c.rlike(EMAIL_BANNED)
    return F.when(ok, F.lit(1)).otherwise(F.lit(0))


def contact_ok(c: str | Column) -> Column:
    """Booking contact rule: a '89' phone prefix or the e-mail shape; NULL passes."""
    c = col(c)
    return c.isNull() | c.startswith(PHONE_PREFIX) | email_shape(c)


def contact_kind(c: str | Column) -> Column:
    c = col(c)
    return (F.when(c.startswith(PHONE_PREFIX), F.lit("phone"))
            .when(email_shape(c), F.lit("email"))
            .otherwise(F.lit("invalid")))
