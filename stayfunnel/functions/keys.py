"""Composite keys built from log columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_key(user="user_name", ts="ts", check_in="check_in") -> Column:
    """``user#yyyy-MM-dd#yyyy-MM-dd`` of the search day and the check-in day.

    ``concat`` (not ``concat_ws``) keeps the key NULL when any part is NULL,
    so incomplete searches never invent a session.
    """
    return F.concat(
        _col(user), F.lit("#"),
        F.to_date(_col(ts)).cast("string"), F.lit("#"),
        _col(check_in).cast("string"),
    )


def session_user(key="session_key") -> Column:
    """Text before the first ``#`` of a session key (truncates names with ``#``)."""
    return F.split(_col(key), "#", 2).getItem(0)


def hotel_key(city_id="city_id", hotel_name="hotel_name") -> Column:
    """``cityid_hotelname``; NULL when either part is NULL."""
    return F.concat(_col(city_id), F.lit("_"), _col(hotel_name))
