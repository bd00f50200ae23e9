"""CSV readers and writers, cleaning helpers and repeatable shuffling."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from stayfunnel.tables import write_table


def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_stored_tables_are_compressed_well(spark, scratch):
    stored = write_table(spark.range(1000).selectExpr("id", "concat('user', id) name"), f"{scratch}/compressed")
    assert stored.count() == 1000
    groups = [pq.ParquetFile(f).metadata.row_group(0) for f in glob.glob(f"{scratch}/compressed/*.parquet")]
    assert {g.column(i).compression for g in groups for i in range(2)} == {"ZSTD"}
