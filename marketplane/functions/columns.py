"""Scalar column rules shared by the pipelines.

Every function returns a ``Column`` built from Spark's own functions, so it runs inside whole-stage code
generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written as text: optional sign, then digits, nothing else (no spaces, no fraction).
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# Separator between the country, state and city parts of an address hash.
GEO_HASH_SEPARATOR = "~!~"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: str | Column) -> Column:
    """True when the text is an optional sign and digits that fit in 64 bits; NULL for NULL input."""
    c = col_(c)
    return c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull()


def parse_id(c: str | Column) -> Column:
    """Read an id stored as text: sign and digits only, fitting 64 bits; anything else gives NULL.

    Spark's cast alone would trim spaces and raise on garbage, so the pattern guards it.
    """
    c = col_(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def parse_id_trimmed(c: str | Column) -> Column:
    """Like ``parse_id`` after removing leading and trailing white space."""
    return parse_id(F.trim(col_(c)))


def parse_number_as_id(c: str | Column) -> Column:
    """Read a decimal number written as text and round it half up to a 64-bit id ('12.5' gives 13).

    The value passes through ``decimal(38,0)``, never through a double, so large ids keep every digit.
    """
    return col_(c).try_cast("decimal(38,0)").try_cast("bigint")


def geo_hash(country: str | Column, state: str | Column, city: str | Column) -> Column:
    """Lower-hex MD5 of ``country~!~state~!~city``; a NULL part counts as empty text, nothing is trimmed."""
    parts = [F.coalesce(col_(p), F.lit("")) for p in (country, state, city)]
    return F.md5(F.concat_ws(GEO_HASH_SEPARATOR, *parts))


def decode(c: str | Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Simple CASE: map exact values of ``c`` to literals, everything else to ``default``."""
    c = col_(c)
    out = None
    for key, value in mapping.items():
        out = F.when(c == F.lit(key), F.lit(value)) if out is None else out.when(c == F.lit(key), F.lit(value))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def to_money(c: str | Column, precision: int = 38, scale: int = 2) -> Column:
    """Decimal cast that rounds half up (Spark's decimal cast rounding)."""
    return col_(c).cast(f"decimal({precision},{scale})")


def title_case_word(c: str | Column) -> Column:
    """Initial capital, rest lower case, for single-word codes such as ``FILLED``."""
    c = col_(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def truncate_text(c: str | Column, n: int = 255) -> Column:
    return F.substring(col_(c), 1, n)


def is_not(c: str | Column) -> Column:
    """Three-valued NOT of an integer 1/0 or boolean flag; NULL stays NULL."""
    return ~col_(c).cast("boolean")


def ts_to_second(c: str | Column) -> Column:
    """Cut a zone-less timestamp to the whole second, keeping it zone-less."""
    return F.date_trunc("second", col_(c)).cast("timestamp_ntz")
