"""One row per logical record.

A search that was re-sent appears again as an exact copy of its row, and a
booking exported twice appears twice: rows that share an id are equal in
every column. Keeping one row per id is therefore ``distinct()`` over the
columns a job needs. Spark plans that as a hash aggregate on the row with a
map-side partial step, which drops most copies before the shuffle and
needs no sort (``dropDuplicates`` on the id alone would keep ``first()`` of
every other column, which Spark runs as a sort-based aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_searches(search_log: DataFrame) -> DataFrame:
    """One row per search_id (the input must keep the search_id column)."""
    return search_log.distinct()


def distinct_bookings(booking_log: DataFrame) -> DataFrame:
    """One row per booking_id (the input must keep the booking_id column)."""
    return booking_log.distinct()
