"""Uploaded CSV files, stored as one row per text line (file_name, line_no, line).

Each file's first line is its header and names the fields in whatever order
the uploader used. Lines are parsed with Spark's CSV parser (``from_csv``:
double quotes enclose commas, a doubled quote is a quote, no trimming), so
parsing stays inside the JVM. A file's header reaches its data lines through
an equi-join on the file name; a huge file is split by AQE's skew handling.

Fields are typed leniently -- anything that is not a valid value becomes
NULL -- and lines lacking a required field are kept, with the reason, in the
quarantined part of the stored table instead of being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.functions import parse_date, parse_timestamp, parse_whole_int
from stayfunnel.session import job_dir
from stayfunnel.tables import Tables

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": "", "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# (field, type) of uploaded search and booking files, in the standard header order.
SEARCH_FIELDS = [("bounced_at", "int"), ("user_name", "text"), ("ts", "timestamp"),
                 ("device_id", "int"), ("flavor", "text"), ("check_in", "date"),
                 ("num_people", "int"), ("city_name", "text"), ("city_id", "text"),
                 ("num_rooms", "int"), ("check_out", "date")]
SEARCH_REQUIRED = ["user_name", "city_name", "city_id", "check_in", "check_out"]

BOOKING_FIELDS = [("booking_id", "text"), ("user_name", "text"), ("ts", "timestamp"),
                  ("check_in", "date"), ("city_name", "text"), ("hotel_name", "text"),
                  ("city_id", "text"), ("check_out", "date"), ("room_nights", "int"),
                  ("booking_amount", "int")]
BOOKING_REQUIRED = ["check_out", "ts", "check_in"]

STANDARD_SEARCH_HEADER = ",".join(name for name, _ in SEARCH_FIELDS)

_TYPERS = {"text": lambda c: c, "int": parse_whole_int, "date": parse_date,
           "timestamp": parse_timestamp}


def _parse_csv(c: str, width: int):
    schema = ", ".join(f"c{i} string" for i in range(width))
    return F.from_csv(F.col(c), schema, CSV_OPTIONS)


def _as_array(c: str, width: int):
    return F.array(*[F.col(c)[f"c{i}"] for i in range(width)])


def parse_upload_lines(upload_lines: DataFrame, prefix: str, fields) -> DataFrame:
    """Data lines of files under ``prefix`` with every field typed by its header name.

    Data lines are all lines after the first that are non-empty and not equal
    to the file's header. Returns file_name, line_no, line and one column per
    field.
    """
    files = upload_lines.where(F.col("file_name").startswith(prefix))
    headers = (files.where(F.col("line_no") == 1)
               .select("file_name", F.col("line").alias("header")))
    data = (files.where((F.col("line_no") > 1) & (F.col("line") != ""))
            .join(headers, "file_name", "left")
            .where(F.col("header").isNull() | (F.col("line") != F.col("header"))))
    # as many fields as the widest header can name
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    # parse each line once; the arrays then index the parsed structs
    data = (data.select("file_name", "line_no", "line",
                        _parse_csv("header", width).alias("_h"), _parse_csv("line", width).alias("_v"))
            .select("file_name", "line_no", "line",
                    _as_array("_h", width).alias("_names"), _as_array("_v", width).alias("_values")))
    typed = []
    for name, kind in fields:
        pos = F.array_position("_names", name).cast("int")
        raw = F.when(pos > 0, F.element_at("_values", pos))
        typed.append(_TYPERS[kind](raw).alias(name))
    return data.select("file_name", "line_no", "line", *typed)


def check_upload_lines(upload_lines: DataFrame, prefix: str, fields, required: list[str],
                       defaults: dict) -> DataFrame:
    """Every data line with its typed fields, ``reason`` and ``status``.

    ``reason`` lists the missing required fields ('' when none); ``status``
    is 'accepted' or 'quarantined'. Defaults fill missing optional fields.
    """
    parsed = parse_upload_lines(upload_lines, prefix, fields)
    reasons = [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in required]
    reason = F.concat_ws(",", *reasons)
    typed = [F.coalesce(F.col(n), F.lit(defaults[n])).cast(_sql_type(k)).alias(n) if n in defaults
             else F.col(n) for n, k in fields]
    return parsed.select("file_name", "line_no", "line", *typed, reason.alias("reason"),
                         F.when(reason == "", "accepted").otherwise("quarantined").alias("status"))


def ingest_uploads(upload_lines: DataFrame, prefix: str, fields, required: list[str],
                   defaults: dict, output: str) -> tuple[DataFrame, DataFrame]:
    """Store checked lines under ``output`` and return (accepted rows, quarantined lines).

    All lines are written in one pass, partitioned by status, and the two
    results are read back by partition. Filtering the parsed lines directly
    would let the optimizer push the filter below the parse and re-parse
    each line once per field the filter touches.
    """
    checked = check_upload_lines(upload_lines, prefix, fields, required, defaults)
    checked.write.mode("overwrite").partitionBy("status").parquet(output)
    stored = upload_lines.sparkSession.read.schema(checked.schema).parquet(output)
    accepted = stored.where(F.col("status") == "accepted") \
                     .select("file_name", "line_no", *[n for n, _ in fields])
    quarantined = stored.where(F.col("status") == "quarantined") \
                        .select("file_name", "line_no", "line", "reason")
    return accepted, quarantined


def _sql_type(kind: str) -> str:
    return {"int": "int", "text": "string", "date": "date", "timestamp": "timestamp_ntz"}[kind]


def ingest_search_uploads(upload_lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Accepted uploaded searches (missing booked flag = 1) and quarantined lines."""
    return ingest_uploads(upload_lines, "searches/", SEARCH_FIELDS, SEARCH_REQUIRED, {"bounced_at": 1},
                          output)


def ingest_booking_uploads(upload_lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Accepted uploaded bookings (missing amount = 99) and quarantined lines."""
    return ingest_uploads(upload_lines, "bookings/", BOOKING_FIELDS, BOOKING_REQUIRED,
                          {"booking_amount": 99}, output)


def user_search_counts_from_text(upload_lines: DataFrame,
                                 header: str = STANDARD_SEARCH_HEADER) -> DataFrame:
    """Search lines per user, reading the user as the second comma-separated field.

    No quoting rules: every comma splits. Lines equal to the standard header
    and empty lines are skipped; everything else counts, including header
    lines of files whose columns are in another order.
    """
    lines = upload_lines.where(F.col("file_name").startswith("searches/")
                               & (F.col("line") != header) & (F.col("line") != ""))
    fields = F.split(F.col("line"), ",", -1)
    user = F.when(F.size(fields) >= 2, F.element_at(fields, 2)).otherwise(F.lit(""))
    return lines.groupBy(user.alias("user_name")).agg(F.count(F.lit(1)).alias("lines"))


def _ingest_job(spark, folder, ingest, name, output):
    accepted, _ = ingest(Tables(spark, folder).upload_lines, output or job_dir(spark, name, folder))
    return accepted


def ingest_search_uploads_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse uploaded search files; store accepted and quarantined lines, replacing the last ones; return accepted."""
    return _ingest_job(spark, folder, ingest_search_uploads, "search_uploads", output)


def ingest_booking_uploads_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse uploaded booking files; store accepted and quarantined lines; return accepted."""
    return _ingest_job(spark, folder, ingest_booking_uploads, "booking_uploads", output)


def user_search_counts_from_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_search_counts_from_text(Tables(spark, folder).upload_lines)
