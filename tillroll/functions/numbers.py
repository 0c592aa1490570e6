"""Number parsing and exact money arithmetic.

Money is summed and rounded as decimals, never as doubles: a double sum depends
on row order (and so on partitioning), and rounding a double such as 1.005 to
cents is not half away from zero. Values are converted to ``double`` only at
the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used for money: six places, as the stored values are rounded to
# six decimal places before any sum.
MONEY_TYPE = "decimal(38,6)"

# Text of a whole number with an optional minus sign.
WHOLE_TEXT = r"^-?[0-9]+\z"
# Text of a decimal number: optional minus sign, digits with an optional
# fraction, or a fraction alone.
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Number text as it appears inside JSON values, exponent allowed.
JSON_NUMBER_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def to_whole_number(text: Column) -> Column:
    """Text holding a whole number (optional minus sign) as ``bigint``, else null."""
    return F.when(text.rlike(WHOLE_TEXT), text.try_cast("bigint"))


def to_decimal_number(text: Column) -> Column:
    """Text holding a decimal number as ``double``; anything else gives null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def to_double_number(text: Column) -> Column:
    """JSON-style number text (exponent allowed) as ``double``."""
    return F.when(text.rlike(JSON_NUMBER_TEXT), text.try_cast("double"))


def whole_from_number_text(text: Column) -> Column:
    """JSON-style number text as ``bigint`` when its value is whole, else null."""
    dec = F.when(text.rlike(JSON_NUMBER_TEXT), text.try_cast("decimal(38,10)"))
    return F.when(dec == F.floor(dec), dec.try_cast("bigint"))


def money(x: Column) -> Column:
    """A money value rounded to six decimal places, as an exact decimal."""
    return x.cast(MONEY_TYPE)


def round_cents(dec: Column) -> Column:
    """Round an exact decimal to cents, half away from zero, then to double."""
    return F.round(dec, 2).cast("double")


def exact_pct_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100`` to two places, exactly.

    Both inputs are integers or exact decimals. The quotient comes from integer
    division on decimals (``div``), so no intermediate rounding can move a
    value across a half-hundredth: for ``d = current - previous`` and
    ``b = previous`` the result is
    ``sign(d / b) * floor((|d| * 20000 + |b|) / (2 |b|)) / 100``.
    Null when ``previous`` is null or zero, or ``current`` is null.
    """
    cur = current.cast("decimal(38,6)")
    prev = previous.cast("decimal(38,6)")
    diff = cur - prev
    num = F.abs(diff) * F.lit(20000) + F.abs(prev)
    den = F.abs(prev) * F.lit(2)
    hundredths = F.call_function("div", num, den)
    negative = (diff < 0) != (prev < 0)
    signed = F.when(negative & (diff != 0), -hundredths).otherwise(hundredths)
    return F.when(
        current.isNotNull() & previous.isNotNull() & (previous != 0),
        signed.cast("double") / F.lit(100.0),
    )


def seconds_floor_zero(ms: Column) -> Column:
    """Milliseconds to seconds as double, with a floor of zero; null stays null."""
    return F.when(ms.isNotNull(), F.greatest(F.lit(0.0), ms.cast("double") / F.lit(1000.0)))
