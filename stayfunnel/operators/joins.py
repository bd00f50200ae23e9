"""Left joins that spread rows with a NULL key.

A left row whose join key is NULL can never match, yet a shuffled join still
hashes all such rows to one partition, which turns a column with many NULLs
into one overloaded task. Here such rows carry a further key, a hash of the whole
row, that spreads them; the result is the same as a plain left join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join(left: DataFrame, right: DataFrame, keys: str | list[str]) -> DataFrame:
    """``left.join(right, keys, "left")`` with NULL-key rows spread over all partitions."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    spread = F.when(has_key, F.lit(0).cast("long")).otherwise(F.xxhash64(*left.columns))
    return (left.withColumn("_spread", spread)
            .join(right.withColumn("_spread", F.lit(0).cast("long")), [*keys, "_spread"], "left").drop("_spread"))
