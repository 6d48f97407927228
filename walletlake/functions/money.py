"""Exact and floating money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from walletlake.functions.timefn import col_


def as_double(c) -> Column:
    return col_(c).cast("double")


def reciprocal(c) -> Column:
    """1 / x as a double; NULL for NULL or zero instead of an error."""
    return F.try_divide(F.lit(1.0), as_double(c))


def safe_div(a, b) -> Column:
    """a / b as doubles, NULL when b is NULL or zero."""
    return F.try_divide(as_double(a), as_double(b))


def implied_decimal(digits, scale: int, precision: int = 38) -> Column:
    """Digits with ``scale`` implied decimals as an exact decimal.

    A field of only zeros (or only spaces) gives NULL, like the processor's
    own loader, which strips leading zeros and then finds nothing left.
    """
    text = F.trim(col_(digits))
    stripped = F.regexp_replace(text, r"^0+", "")
    whole = F.nullif(stripped, F.lit("")).try_cast(f"decimal({precision},0)")
    return (whole / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def signed(amount, sign, negative: str = "-") -> Column:
    """Apply a separate sign column: ``negative`` flips the amount."""
    return F.when(col_(sign) == F.lit(negative), -col_(amount)).otherwise(col_(amount))


def mid(a, b) -> Column:
    return (as_double(a) + as_double(b)) / F.lit(2.0)
