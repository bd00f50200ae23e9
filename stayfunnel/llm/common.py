"""Helpers shared by the text operators: table loading and Arrow text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of text that one step inside a task works on; a longer text stands alone.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_slices(batches: Iterable[pa.RecordBatch], at: int,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about ``max_bytes`` of column ``at``."""
    for batch in batches:
        ends = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
        ends = ends.astype("int64").cumsum()
        start = 0
        while start < batch.num_rows:
            done = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def small_slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches to at most ``rows`` rows."""
    return (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows))


def column_index(df: DataFrame, name: str) -> int:
    return [c.lower() for c in df.columns].index(name.lower())


def add_text_columns(df: DataFrame, text_col: str, ddl: str,
                     compute: Callable[[list[str]], list], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns ``ddl`` that ``compute`` makes from lists of texts, about ``slice_bytes`` each.

    NULL texts reach ``compute`` as empty ones. A column of ``df`` that bears
    the name of a new column gives way to it; all others stay as they are.
    """
    new = T.StructType.fromDDL(ddl)
    taken = {f.name.lower() for f in new}
    keep = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]
    at = column_index(df, text_col)
    schema = T.StructType([df.schema[i] for i in keep] + list(new))
    names, kinds = [f.name for f in schema], to_arrow_schema(new).types

    def run(batches):
        for part in text_slices(batches, at, slice_bytes):
            made = compute([t or "" for t in part.column(at).to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column(i) for i in keep] 
                                             + [c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(made, kinds)], names=names)

    return df.mapInArrow(run, schema)


class WordCache:
    """What ``encode`` makes of words, remembered for about ``most`` of the words met last.

    Words are kept in two generations. When the younger one is full, the older
    one is forgotten; a word that is met again moves to the younger one.
    """

    def __init__(self, encode: Callable[[list[str]], dict[str, bytes]], most: int):
        self.encode, self.most = encode, most
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def look_up(self, words: set[str]) -> dict[str, bytes]:
        """A dictionary that holds all ``words``, among others."""
        missing = words.difference(self.young)  # looks only the words up; a minus would go through the whole dictionary
        found = {w: self.old[w] for w in missing & self.old.keys()}
        found |= self.encode(list(missing - found.keys()))
        if len(self.young) + len(found) > self.most // 2:
            self.old, self.young = self.young, {}
            found |= {w: self.old[w] for w in words.difference(found)}
        self.young |= found
        return self.young
