"""Band and flag columns of the profile and the session features.

Band edges are inclusive on both ends. With the default ``close_gaps=False``
a value that falls between two bands (for example an inactivity ratio of
0.255, or a nightly price of 1000.5) matches no band and gives NULL, which is
how the feature table has always been defined. ``close_gaps=True`` turns each
band into ``(previous upper edge, upper edge]`` so every non-negative value
gets a band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Loyalty tiers by number of bookings.
LOYALTY_GOLD_MIN = 5
LOYALTY_SILVER = (3, 4)
LOYALTY_BRONZE = 1

# Activity bands of the inactivity ratio, (label, low, high), most active last.
ACTIVITY_BANDS = [
    ("low", 0.76, 1.0),
    ("mid", 0.51, 0.75),
    ("high", 0.26, 0.5),
    ("very_high", 0.0, 0.25),
]

# Lead-time bands in days between search and check-in, (label, low, high).
LEAD_BANDS = [
    ("0", 0, 0),
    ("1", 1, 1),
    ("2-5", 2, 5),
    ("6-10", 6, 10),
    ("11-30", 11, 30),
    ("31-60", 31, 60),
]

# Nightly-price bands, (label, low, high); above the last edge is '>5000'.
PRICE_BANDS = [
    ("0-1000", 0, 1000),
    ("1001-2000", 1001, 2000),
    ("2001-5000", 2001, 5000),
]


def loyalty_bucket(n="num_txn", close_gaps: bool = False) -> Column:
    """Gold for 5+ bookings, Silver for 3-4, Bronze for 1, else New.

    Exactly two bookings fall to New unless ``close_gaps`` makes them Bronze.
    """
    n = _col(n)
    bronze = (n >= 1) & (n <= 2) if close_gaps else (n == LOYALTY_BRONZE)
    return (F.when(n >= LOYALTY_GOLD_MIN, "Gold")
            .when(n.between(*LOYALTY_SILVER), "Silver")
            .when(bronze, "Bronze")
            .otherwise("New"))


def activity_bucket(ratio="inactivity_ratio", close_gaps: bool = False) -> Column:
    """NULL ratio 'Not_Available'; above 1 'very_low'; then the four bands."""
    r = _col(ratio)
    expr = F.when(r.isNull(), "Not_Available").when(r > 1.0, "very_low")
    if close_gaps:
        uppers = [hi for _, _, hi in ACTIVITY_BANDS]
        lowers = uppers[1:] + [None]
        for (label, _, hi), lo in zip(ACTIVITY_BANDS, lowers):
            cond = (r <= hi) & (r > lo) if lo is not None else (r <= hi) & (r >= 0.0)
            expr = expr.when(cond, label)
    else:
        for label, lo, hi in ACTIVITY_BANDS:
            expr = expr.when(r.between(lo, hi), label)
    return expr


def lead_bucket(days="ap_period", negative: str | None = None) -> Column:
    """Lead-time band; negative leads give ``negative`` (NULL by default)."""
    d = _col(days)
    expr = F.when(d.isNull(), "NA")
    for label, lo, hi in LEAD_BANDS:
        expr = expr.when(d.between(lo, hi), label)
    expr = expr.when(d > 60, ">60")
    if negative is not None:
        expr = expr.when(d < 0, negative)
    return expr


def price_bucket(price="nightly_price", close_gaps: bool = False,
                 other: str | None = None) -> Column:
    """Nightly-price band; NULL price 'NA'; a price in no band gives ``other``."""
    p = _col(price)
    expr = F.when(p.isNull(), "NA")
    if close_gaps:
        prev = None
        for label, lo, hi in PRICE_BANDS:
            cond = (p >= lo) & (p <= hi) if prev is None else (p > prev) & (p <= hi)
            expr = expr.when(cond, label)
            prev = hi
    else:
        for label, lo, hi in PRICE_BANDS:
            expr = expr.when(p.between(lo, hi), label)
    expr = expr.when(p > 5000, ">5000")
    if other is not None:
        expr = expr.otherwise(other)
    return expr


def label_missing(c, label: str = "NA") -> Column:
    """Replace NULL by a label (city type, loyalty)."""
    return F.coalesce(_col(c), F.lit(label))


def is_favourite(hotel_city, favourite_city) -> Column:
    """1 when the booked hotel's city is the user's favourite, else 0 (also NULL)."""
    return F.when(_col(hotel_city) == _col(favourite_city), 1).otherwise(0)


def booked_flag(bounced_at="bounced_at") -> Column:
    """1 when the search ended in a booking (bounced_at = 0); NULL counts as 0."""
    return F.when(_col(bounced_at) == 0, 1).otherwise(0)


def booked_label(txn="txn") -> Column:
    """The 0/1 booked label of a session."""
    return F.when(_col(txn) > 0, 1).otherwise(0)


def orientation_flag(n) -> Column:
    """1 when a count, as a float, exceeds 0.5; NULL gives 0."""
    return F.when(_col(n).cast("double") > 0.5, 1).otherwise(0)
