"""Timestamps without time zone: strict parsing, month start, text and labels.

All functions work on ``timestamp_ntz`` wall-clock values and never pass
through a zoned timestamp, so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted text form of a sale time: 'YYYY-MM-DD HH:MM:SS'.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def strict_timestamp_text(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' naming a real time; any other text gives null."""

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    seconds = part(18, 2)
    parsed = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds.cast("decimal(8,6)")
    )
    return F.when(text.rlike(TIMESTAMP_TEXT) & (seconds < 60), parsed)


def parse_timestamp_text(text: Column, what: str = "timestamp text") -> Column:
    """Strict parse that fails the job on any non-null text that is not a real time.

    Null text gives null. The failure is raised by the executor that meets the
    value, so a write that uses this column commits nothing.
    """
    parsed = strict_timestamp_text(text)
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"not a valid {what} 'YYYY-MM-DD HH:MM:SS': "), text)).cast("timestamp_ntz")
    )


def month_start(ts: Column) -> Column:
    """Midnight of the first day of the calendar month, without time zone."""
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def timestamp_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text of a wall-clock value, fractions dropped."""
    return F.substring(ts.cast("string"), 1, 19)


def month_label(ts: Column) -> Column:
    """Label such as 'Mar 2024' from a wall-clock value."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.when(
        ts.isNotNull(),
        F.concat(F.element_at(names, F.month(ts)), F.lit(" "), F.lpad(F.year(ts).cast("string"), 4, "0")),
    )


def timestamp_offset(ts: Column, days: Column | int = 0, hours: Column | int = 0) -> Column:
    """``ts`` moved by whole days and hours (either may be negative), without zone."""
    as_col = [F.lit(v) if isinstance(v, int) else v for v in (days, hours)]
    return ts + F.make_dt_interval(as_col[0].cast("int"), as_col[1].cast("int"))


def wall_clock_literal(value: _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal holding exactly this wall-clock value.

    A Python datetime literal would be read as a zoned instant and shifted by
    the session time zone; going through text keeps the value as written.
    """
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock time of a zoned timestamp, in any session time zone."""
    seconds = F.unix_micros(instant).cast("decimal(20,0)") * F.lit(Decimal("0.000001"))
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def time_slot(micros: Column, width: int) -> Column:
    """The number of the slot of ``width`` microseconds that a count of microseconds since 1970 falls in."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(width)), F.lit(width))
