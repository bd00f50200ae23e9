"""What had happened up to the moment of each row.

A window over all rows of a user sorts them in one task. That is cheap for
nearly everyone, but one account can hold a tenth of the log. The time of such
busy accounts is cut into hours: each hour is a window of its own and begins
with a row that carries the totals of the hours before it. Only the busy
accounts' events are shuffled a second time, to add up their hours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: At most so many values count as busy; any other one holds less than a thousandth of the rows.
BUSIEST = 1000
FRAME_ENDS = {"before": "INTERVAL '0.000001' SECOND PRECEDING", "at": "CURRENT ROW"}


def busiest(logs: list[DataFrame], key: str) -> DataFrame:
    """``_busy``: hashes of the values of ``key`` with the most rows in ``logs``, from a small sketch of each task.

    Estimated: it decides how rows are spread, never what they add up to.
    """
    rows = reduce(DataFrame.unionByName, [log.select(F.xxhash64(key).alias("_busy")) for log in logs])
    top = rows.agg(F.expr(f"approx_top_k(_busy, {BUSIEST})").alias("top"))
    return top.select(F.explode("top.item").alias("_busy"))


def running_totals(events: DataFrame, keys: list[str], totals: dict[str, tuple[str, str]], busy: DataFrame,
                   upto: str = "before") -> DataFrame:
    """Add to each event the totals over the earlier events of the same keys.

    ``totals`` maps a new column to (kind, column), the kind being ``sum``,
    ``min`` or ``max``. Events need a non-NULL ``ts``. ``upto="before"`` counts
    events with a smaller ``ts`` only, ``"at"`` also those of the same
    instant. A sum over nothing is 0, a minimum or maximum NULL. ``busy`` is
    what :func:`busiest` finds for the first key.
    """
    is_busy, hour = F.xxhash64(keys[0]) == F.col("_busy"), F.date_trunc("hour", "ts").cast("timestamp_ntz")
    hours = (events.join(F.broadcast(busy), is_busy, "left_semi").groupBy(*keys, hour.alias("_hour"))
             .agg(*[F.expr(f"{kind}({column})").alias(f"_{name}") for name, (kind, column) in totals.items()]))
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*keys, "_hour", F.expr("_hour - INTERVAL '0.000001' SECOND").alias("ts"), F.lit(True).alias("_carried"), *[
        F.expr(f"{kind}(_{name})").over(earlier).alias(f"_{name}") for name, (kind, _) in totals.items()])

    rows = (events.join(F.broadcast(busy), is_busy, "left")
            .select(*events.columns, F.when(F.col("_busy").isNotNull(), hour).alias("_hour"), F.lit(False).alias("_carried"),
                    *[F.col(column).alias(f"_{name}") for name, (_, column) in totals.items()])
            .unionByName(carried, allowMissingColumns=True))
    over = (f"OVER (PARTITION BY {', '.join(keys)}, _hour ORDER BY ts "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {FRAME_ENDS[upto]})")
    return (rows.select("*", *[F.expr(f"{kind}(_{name}) {over}").alias(name) for name, (kind, _) in totals.items()])
            .where(~F.col("_carried"))
            .select(*events.columns, *[F.coalesce(name, F.lit(0)).alias(name) if kind == "sum" else name
                                       for name, (kind, _) in totals.items()]))
