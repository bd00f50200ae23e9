"""Names and schemas of the raw tables, and a loader for a folder of them.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Column names are snake_case; every column is nullable.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEARCH_LOG = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("bounced_at", T.IntegerType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("device_id", T.IntegerType()),
    T.StructField("flavor", T.StringType()),
    T.StructField("check_in", T.DateType()),
    T.StructField("num_people", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("city_id", T.StringType()),
    T.StructField("num_rooms", T.IntegerType()),
    T.StructField("check_out", T.DateType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

BOOKING_LOG = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("search_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("check_in", T.DateType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("city_id", T.StringType()),
    T.StructField("check_out", T.DateType()),
    T.StructField("room_nights", T.IntegerType()),
    T.StructField("booking_amount", T.StringType()),
])

CITY_MASTER = T.StructType([
    T.StructField("city_name", T.StringType()),
    T.StructField("city_type", T.StringType()),
    T.StructField("city_id", T.StringType()),
])

HOTEL_MAP = T.StructType([
    T.StructField("hotel_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("city_id", T.StringType()),
    T.StructField("hotel_uuid", T.StringType()),
])

HOTEL_ROOMS = T.StructType([
    T.StructField("city_id", T.StringType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("rooms", T.IntegerType()),
])

BOOKING_TIMES = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

TRAVELERS = T.StructType([T.StructField("user_name", T.StringType())])

UPLOAD_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "search_log": SEARCH_LOG,
    "booking_log": BOOKING_LOG,
    "city_master": CITY_MASTER,
    "hotel_map": HOTEL_MAP,
    "hotel_rooms": HOTEL_ROOMS,
    "booking_times": BOOKING_TIMES,
    "travelers": TRAVELERS,
    "upload_lines": UPLOAD_LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table, keeping exactly the declared columns in order."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the raw tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` has files; an error other than a missing path is passed on."""
    try:
        spark.read.text(path)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a Parquet table, replacing the previous one, and return it read back.

    Reading the stored table back cuts the lineage: later stages start from
    the files, not from the plan that produced them.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
