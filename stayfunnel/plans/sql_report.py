"""Questions in SQL over the raw tables and the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayfunnel.plans.features import session_features_job
from stayfunnel.plans.profile import user_profile_job
from stayfunnel.session import job_dir, materialize
from stayfunnel.sources.files import sql_over_views, write_csv
from stayfunnel.tables import Tables

RAW_NAMES = ["search_log", "booking_log", "city_master", "hotel_map"]
#: Results that a question can name, and the jobs that store them.
RESULTS = {"user_profile": user_profile_job, "session_features": session_features_job}

LEAD_BY_TIER = """
WITH searches AS (
    SELECT DISTINCT search_id, user_name, datediff(check_in, to_date(ts)) AS lead FROM search_log WHERE user_name IS NOT NULL),
per_user AS (
    SELECT user_name, count(*) AS searches, sum(lead) AS leads, count(lead) AS dated FROM searches GROUP BY user_name)
SELECT p.loyalty_bucket, count(*) AS users, coalesce(sum(s.searches), 0) AS searches, try_divide(sum(s.leads), sum(s.dated)) AS mean_lead
FROM user_profile p LEFT JOIN per_user s ON s.user_name = p.user_name
GROUP BY p.loyalty_bucket
"""


def sql_report(spark: SparkSession, folder: str, sql: str, output: str) -> DataFrame:
    """The rows that ``sql`` asks for; also written to ``output`` as CSV with a header, replacing the last answer.

    Results that the text names are built and stored first; the others are not.
    """
    own = spark.newSession()
    raw = Tables(own, folder)
    tables = {name: getattr(raw, name) for name in RAW_NAMES}
    tables |= {name: job(own, folder, output=f"{output}/{name}") for name, job in RESULTS.items() if name in sql.lower()}
    answer = materialize(sql_over_views(own, tables, sql))
    write_csv(answer, f"{output}/answer")
    return answer


def sql_report_job(spark: SparkSession, folder: str, sql: str = LEAD_BY_TIER, output: str | None = None) -> DataFrame:
    return sql_report(spark, folder, sql, output or job_dir(spark, "sql_report", folder))
