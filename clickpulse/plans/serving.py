"""The serving layer: three tables registered as views, answering SQL with named parameters.

``product_analytics`` is the unkeyed history of product versions as served
(NULL metrics stored as 0, NULL names as 'null'), ``user_sessions`` the session
versions conformed the same way, and ``active_users`` the decoded records of
the active-users topic.  Queries use named parameters (``:start``) so values
are bound as typed literals, never spliced into text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import reports
from clickpulse.sources import records, tables

# What each table saw on each day between two instants: a quick look at whether all three keep up.
DAILY_ACTIVITY = """
WITH activity AS (
  SELECT update_time AS moment, product_id AS product, NULL AS session, NULL AS users FROM product_analytics
  UNION ALL SELECT session_start, NULL, session_id, NULL FROM user_sessions
  UNION ALL SELECT window_start, NULL, NULL, active_users FROM active_users)
SELECT to_date(moment) AS day, count(DISTINCT product) AS products_updated, count(DISTINCT session) AS sessions_started,
       max(users) AS busiest_minute
FROM activity WHERE moment BETWEEN :start AND :end
GROUP BY to_date(moment) ORDER BY day
"""


def register_serving_tables(spark: SparkSession, products: DataFrame, sessions: DataFrame,
                            active_users: DataFrame) -> None:
    """Register the three serving tables as temporary views of this session."""
    products.createOrReplaceTempView("product_analytics")
    sessions.createOrReplaceTempView("user_sessions")
    active_users.createOrReplaceTempView("active_users")


def register_from_folder(spark: SparkSession, data_dir: str) -> None:
    """Serving tables from the stored upsert logs and topic records."""
    register_serving_tables(
        spark,
        reports.conform_products(tables.product_updates(spark, data_dir)),
        reports.conform_sessions(tables.session_updates(spark, data_dir)),
        records.active_user_records(tables.sink_records(spark, data_dir)))


def answer(spark: SparkSession, sql: str, params: dict | None = None) -> DataFrame:
    """Run ad hoc SQL against the registered tables with named parameters."""
    return spark.sql(sql, args=params or {})


def serving_sql(spark: SparkSession, data_dir: str, sql: str = DAILY_ACTIVITY, params: dict | None = None) -> DataFrame:
    """Register the serving tables of a folder and answer one SQL statement.

    By default it tells what each table saw per day of the default report range.
    """
    register_from_folder(spark, data_dir)
    if params is None:
        params = {"start": reports.DEFAULT_START, "end": reports.DEFAULT_END}
    return answer(spark, sql, params)
