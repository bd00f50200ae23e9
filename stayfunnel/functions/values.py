"""Lenient parsing, date arithmetic and NULL-safe ratios.

Spark runs with ANSI mode on, where a bad cast or a division by zero raises.
The log data is dirty, so every conversion here yields NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits, optional fraction.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A whole number as text, optionally written with a zero fraction ("3.0").
WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+(\.0+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c="booking_amount") -> Column:
    """Whole value of a number written as text ('1234', '1234.0'); else NULL."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(NUMBER_TEXT),
                  text.try_cast("double").try_cast("bigint"))


def parse_whole_int(c, to: str = "int") -> Column:
    """Integer (of type ``to``) from text such as '3' or '3.0'; any other text gives NULL."""
    text = _col(c)
    return F.when(text.rlike(WHOLE_NUMBER_TEXT),
                  F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast(to))


def parse_date(c) -> Column:
    """A real calendar date written yyyy-MM-dd; anything else gives NULL."""
    text = _col(c)
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def parse_timestamp(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with up to six fraction digits, as timestamp_ntz."""
    text = _col(c)
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def lead_days(ts="ts", check_in="check_in") -> Column:
    """Calendar days from the search day to check-in (negative when past)."""
    return F.datediff(_col(check_in), F.to_date(_col(ts)))


def days_between(start, end) -> Column:
    """Calendar days from ``date(start)`` to ``date(end)``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def seconds_between(start, end) -> Column:
    """Seconds with their fraction from ``start`` to ``end``, in any session time zone."""
    def clock(c):
        return (F.hour(c) * 3600 + F.minute(c) * 60).cast("double") + F.extract(F.lit("SECOND"), c).cast("double")
    start, end = _col(start), _col(end)
    return days_between(start, end) * F.lit(86400.0) + clock(end) - clock(start)


def recency_days(ts, as_of=None) -> Column:
    """Calendar days from a booking's day to ``as_of`` (today when None)."""
    anchor = F.current_date() if as_of is None else F.lit(str(as_of)[:10]).cast("date")
    return F.datediff(anchor, F.to_date(_col(ts)))


def mean_booking_gap(first, last, n) -> Column:
    """Average days between bookings: (last day - first day) / (n - 1); NULL for n <= 1."""
    return safe_ratio(days_between(first, last), _col(n) - 1)


def inactivity_ratio(recency, gap) -> Column:
    """Days since the anchor booking (first or last) over the average gap; NULL for a NULL or zero gap."""
    return safe_ratio(recency, gap)


def room_nights(check_in="check_in", check_out="check_out") -> Column:
    """Length of stay in nights (not multiplied by rooms)."""
    return F.datediff(_col(check_out), _col(check_in))


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; NULL for a NULL or zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def nightly_price(amount="amount", nights="room_nights") -> Column:
    """Price per night; NULL when either is NULL or the stay has zero nights."""
    return safe_ratio(amount, nights)


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def iso_weekday(c) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(_col(c)) + 5) % 7) + 1
