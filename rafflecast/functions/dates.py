"""Date parsing, day differences, calendar mapping and campaign-day keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day text with one- or two-digit month and day ("2025-3-7", "2025-03-07").
YMD_PATTERN = "yyyy-M-d"
# Day-first text ("21/06/2025"), as typed in hand-written request lists.
DMY_PATTERN = "d/M/yyyy"
# Day zero of spreadsheet date serials.
SERIAL_EPOCH = "1899-12-30"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c) -> Column:
    """Parse year-month-day text; null when null or not parseable (never raises)."""
    text = _col(c).cast("string")
    return F.when(text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(text, YMD_PATTERN))


def parse_dmy(c) -> Column:
    """Parse day-first text such as '21/06/2025'; null when not parseable."""
    return F.try_to_date(_col(c), DMY_PATTERN)


def parse_date(c, pattern: str | None = None) -> Column:
    """Parse text with an explicit pattern, or with Spark's default ISO rules."""
    return F.try_to_date(_col(c), pattern) if pattern else F.try_to_date(_col(c))


def days_between(later, earlier) -> Column:
    """Whole calendar days from ``earlier`` to ``later`` (0 on the same day)."""
    return F.datediff(_col(later), _col(earlier))


def floor_days_between(later_ts, earlier_ts) -> Column:
    """Elapsed whole days between two timestamps, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier_ts), _col(later_ts))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def date_serial(d) -> Column:
    """Spreadsheet day number: days since 1899-12-30."""
    return F.datediff(_col(d), F.lit(SERIAL_EPOCH).cast("date"))


def day_key(d, campaign_id) -> Column:
    """Digits of the date serial followed by the digits of the campaign id, as BIGINT."""
    return F.concat(date_serial(d).cast("string"), _col(campaign_id).cast("string")).cast("long")


def calendar_date(draw_date, days_left) -> Column:
    """Calendar day of a forecast day: day 1 falls on the draw date."""
    return F.date_sub(_col(draw_date), _col(days_left) - F.lit(1))
