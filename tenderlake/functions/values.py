"""Lenient parsing of published text values and exact rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A published amount: optional minus, digits, optional '.' and digits.
AMOUNT = r"\A-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CPV_WITH_CHECK = r"\A[0-9]{8}-[0-9]\z"
EIGHT_DIGITS = r"\A[0-9]{8}\z"
CIG_FORMAT = r"\A[0-9A-Z]{10}\z"
ISTAT_FORMAT = r"\A[0-9]{6}\z"
INTEGER_TEXT = r"\A([0-9]+)(\.0+)?\z"
BLANK = r"(?U)\A\s*\z"
# White-space characters a blank value may consist of (ASCII controls, the
# no-break spaces, the ideographic space and the Unicode space separators).
WHITE_SPACE = (
    " \t\n\r\f\v\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
REPLACEMENT_CHAR = "�"
NOT_AVAILABLE_CPV = "99999999"

# Procedure labels of this prefix are direct awards.
DIRECT_AWARD_PREFIX = "AFFIDAMENTO DIRETTO"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_amount(c) -> Column:
    return F.coalesce(_col(c).rlike(AMOUNT), F.lit(False))


def amount_double(c) -> Column:
    """Parsed amount as a double, null when the text is not an amount."""
    c = _col(c)
    return F.when(is_amount(c), c.try_cast("double"))


def amount_exact(c, precision: int = 38, scale: int = 6) -> Column:
    """Parsed amount as an exact decimal, null when the text is not an amount."""
    c = _col(c)
    return F.when(is_amount(c), c.try_cast(f"decimal({precision},{scale})"))


def iso_date(c) -> Column:
    """Date of text 'YYYY-MM-DD' naming a real calendar day, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def integer_text(c) -> Column:
    """Integer of digits with an optional '.0' ending ('2', '02', '7.0'), else null."""
    c = _col(c)
    return F.when(
        c.rlike(INTEGER_TEXT), F.regexp_extract(c, INTEGER_TEXT, 1).try_cast("int")
    )


def is_direct_award(procedure) -> Column:
    return F.coalesce(_col(procedure).startswith(DIRECT_AWARD_PREFIX), F.lit(False))


def share_pct(numerator, denominator) -> Column:
    """100 * numerator / denominator rounded to one decimal, halves away from zero.

    Integer arithmetic on the exact ratio, so no binary or decimal
    intermediate rounding can move a half. Null when the denominator is 0.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    x = n * 2000 + d
    y = d * 2
    tenths = F.when(d > 0, ((x - F.pmod(x, y)) / y).cast("long"))
    return (tenths / F.lit(10.0)).cast("double")


def round_whole(c) -> Column:
    """Round to whole units, halves away from zero, as a double."""
    return F.round(_col(c), 0).cast("double")
