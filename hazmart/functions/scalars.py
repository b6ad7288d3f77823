"""Column expressions shared by the reporting jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and can be folded or pushed down by the optimizer.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Warehouses whose storage bins are reported (two-character ids, matched exactly).
BIN_WAREHOUSE_IDS: tuple[str, ...] = (
    "02", "03", "05", "08", "09", "10", "11", "12", "13", "14", "15", "16", "17", "18",
    "19", "20", "21", "22", "23", "24", "25", "26", "27", "28", "29", "30", "31", "32",
    "33", "34", "35", "36", "37", "38", "39", "40", "41", "42", "44", "47", "48", "49",
)

# Transaction type of a pick in the warehouse log.
PICK_TRAN_TYPE = "301"

# Order types of live customer orders; other types are liquidations, returns
# to vendor and transfers.
LIVE_ORDER_TYPES: tuple[int, ...] = (38, 414, 416, 419)

# Catalog status of a product that is on sale, matched exactly.
LIVE_STATUS = "Live Product"

# Trailing history of the shipping reports, in calendar months.
DEFAULT_MONTHS = 24


def resolve_as_of(as_of: dt.date | dt.datetime | str | None) -> dt.date:
    """The run date: today when not given, resolved once per job."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def minus_months(day: dt.date, months: int) -> dt.date:
    """``day`` moved back by whole calendar months, the day clamped to the month's end."""
    index = day.year * 12 + (day.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def ntz_literal(moment: dt.date | dt.datetime) -> Column:
    """A zone-free timestamp literal (midnight for a date), foldable into scan filters."""
    if not isinstance(moment, dt.datetime):
        moment = dt.datetime.combine(moment, dt.time())
    return F.lit(moment.isoformat(sep=" ")).cast(T.TimestampNTZType())


def trailing_window(as_of: dt.date, months: int = DEFAULT_MONTHS) -> tuple[dt.datetime, dt.datetime]:
    """Inclusive bounds of the trailing window: midnight ``months`` before ``as_of``, and midnight of ``as_of``."""
    start = minus_months(as_of, months)
    return dt.datetime.combine(start, dt.time()), dt.datetime.combine(as_of, dt.time())


def in_trailing_window(ts: Column, as_of: dt.date, months: int = DEFAULT_MONTHS) -> Column:
    start, end = trailing_window(as_of, months)
    return ts.between(ntz_literal(start), ntz_literal(end))


def month_label(ts: Column) -> Column:
    """English month name and year, such as ``March 2024``."""
    return F.date_format(ts, "MMMM yyyy")


def month_start(ts: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def warehouse_label(warehouse_id: Column, city: Column) -> Column:
    """``<warehouse id> - <city>``; NULL when either part is NULL."""
    return F.concat(warehouse_id, F.lit(" - "), city)


def parse_int64(text: Column) -> Column:
    """A signed 64-bit integer from text, or NULL.

    Accepts an optionally signed run of ASCII digits after trimming blanks
    (leading zeros allowed); anything else, including decimals, empty strings
    and values outside the 64-bit range, gives NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast(T.LongType()))


def max_by_code_point(col: str) -> Column:
    """Maximum of a column; strings compare by code point (binary UTF-8 order)."""
    return F.max(col).alias(col)
