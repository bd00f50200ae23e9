"""Column expressions used across the jobs."""

from stayfunnel.functions.buckets import (
    activity_bucket, booked_flag, booked_label, is_favourite, label_missing,
    lead_bucket, loyalty_bucket, orientation_flag, price_bucket,
)
from stayfunnel.functions.keys import hotel_key, session_key, session_user
from stayfunnel.functions.values import (
    days_between, inactivity_ratio, iso_weekday, lead_days, mean_booking_gap, month_start,
    nightly_price, parse_amount, parse_date, parse_timestamp, parse_whole_int, recency_days,
    room_nights, safe_ratio, seconds_between,
)

__all__ = [
    "activity_bucket", "booked_flag", "booked_label", "is_favourite", "label_missing",
    "lead_bucket", "loyalty_bucket", "orientation_flag", "price_bucket",
    
    "hotel_key", "session_key", "session_user",
    "days_between", "inactivity_ratio", "iso_weekday", "lead_days", "mean_booking_gap",
    "month_start", "nightly_price", "parse_amount", "parse_date", "parse_timestamp",
    "parse_whole_int", "recency_days", "room_nights", "safe_ratio", "seconds_between",
]
