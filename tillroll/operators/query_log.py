"""Reports on the warehouse query log: running time and credits, sessions, and anomalies.

Times are compared as microseconds since 1970, so the session time zone never matters.
Where a report needs rows in time order, rows that surely belong together are first
combined map-side: what reaches the ordering window is at most one row per time slot,
however many queries a warehouse or user has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ids import row_key
from tillroll.functions.times import time_slot
from tillroll.plans.reports import DEFAULT_ROLE

SECOND = 1_000_000
DAY = 86_400 * SECOND

# Schemas that the ingestion role may use.
GRANTED_SCHEMAS = ("STAGING", "CORE")


def _start() -> Column:
    return F.unix_micros("start_time")


def _end() -> Column:
    """When a query ended; its start if it has no end or one before its start."""
    return F.greatest(_start(), F.unix_micros("end_time"))


def unique_log_rows(query_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Some columns of the log with exact repeated rows once.

    Rows are told apart by a digest, so long query texts are not shuffled.
    """
    return query_log.select(*columns, row_key(query_log).alias("_row_key")).distinct().drop("_row_key")


def warehouse_credit_burn(query_log: DataFrame, idle_sec: int = 60, credits_per_hour: float = 1.0) -> DataFrame:
    """Per warehouse and UTC day: the seconds it ran, and the credits they cost.

    A query keeps its warehouse running from its start until ``idle_sec`` after its
    end; times covered by several queries count once. Queries that start within one
    idle time of each other overlap, so each such slot is one interval from the start.
    """
    idle = idle_sec * SECOND
    intervals = query_log.where(F.col("warehouse_name").isNotNull()).select(
        "warehouse_name", _start().alias("start"), (_end() + idle).alias("stop"))
    slots = intervals.groupBy("warehouse_name", time_slot(F.col("start"), max(idle, 1)).alias("slot")).agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"))
    earlier = Window.partitionBy("warehouse_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # What each interval adds to those before it.
    added = slots.select("warehouse_name", F.greatest("start", F.max("stop").over(earlier)).alias("start"), "stop").where(
        "start < stop")
    days = added.select("*", F.explode(F.sequence(
        time_slot(F.col("start"), DAY), time_slot(F.col("stop") - 1, DAY))).alias("day"))
    within = F.least("stop", (F.col("day") + 1) * DAY) - F.greatest("start", F.col("day") * DAY)
    per_day = days.groupBy("warehouse_name", "day").agg((F.sum(within) / SECOND).alias("running_sec"))
    return per_day.select(
        "warehouse_name", F.date_from_unix_date(F.col("day").cast("int")).alias("usage_date"), "running_sec",
        (F.col("running_sec") / 3600 * credits_per_hour).alias("credits"))


WAREHOUSE_CREDIT_BURN_SQL = """
WITH q AS (
  SELECT warehouse_name, epoch_us(start_time) AS s,
         greatest(epoch_us(start_time), coalesce(epoch_us(end_time), epoch_us(start_time))) + 60000000 AS e
  FROM query_history WHERE warehouse_name IS NOT NULL
), seen AS (
  SELECT *, max(e) OVER (PARTITION BY warehouse_name ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM q
), added AS (
  SELECT warehouse_name, greatest(s, coalesce(p, s)) AS s, e FROM seen WHERE p IS NULL OR e > p
), days AS (
  SELECT *, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS day FROM added
), sums AS (
  SELECT warehouse_name, day,
         SUM(least(e, (day + 1) * 86400000000) - greatest(s, day * 86400000000)) / 1e6 AS running_sec
  FROM days GROUP BY warehouse_name, day
)
SELECT warehouse_name, CAST(DATE '1970-01-01' + CAST(day AS INTEGER) AS DATE) AS usage_date, running_sec,
       running_sec / 3600 AS credits
FROM sums
"""


def query_sessions(query_log: DataFrame, pause_min: int = 30) -> DataFrame:
    """Each user's queries grouped into sessions that end after ``pause_min`` minutes without a query.

    A query opens a session when it starts more than the pause after the latest end of
    all the user's queries before it. Queries that start within one pause of each other
    are always in one session, so each slot and schema is one row from the start.
    """
    pause = pause_min * 60 * SECOND
    failed = F.when(F.col("execution_status").isin("FAIL", "INCIDENT"), 1)
    queries = unique_log_rows(query_log, "user_name", "schema_name", "rows_produced", failed.alias("failed"),
                              _start().alias("start"), _end().alias("end"))
    slots = queries.groupBy("user_name", "schema_name", time_slot(F.col("start"), max(pause, 1)).alias("slot")).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("queries"),
        F.count("failed").alias("failed"), F.coalesce(F.sum("rows_produced"), F.lit(0)).alias("rows_produced"))
    in_order = Window.partitionBy("user_name").orderBy("start", "slot", "schema_name")
    latest_end = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("start") - latest_end > pause).cast("int"), F.lit(1))
    sessions = slots.withColumn("opens", opens).withColumn(
        "session", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy("user_name", "session").agg(
        F.timestamp_micros(F.min("start")).alias("session_start"), F.timestamp_micros(F.max("end")).alias("session_end"),
        F.sum("queries").alias("queries"), F.sum("failed").alias("failed_queries"),
        F.count_distinct("schema_name").alias("schemas"), F.sum("rows_produced").alias("rows_produced")).drop("session")


QUERY_SESSIONS_SQL = """
WITH q AS (
  SELECT *, greatest(start_time, coalesce(end_time, start_time)) AS last FROM (SELECT DISTINCT * FROM query_history)
), seen AS (
  SELECT *, max(last) OVER (PARTITION BY user_name ORDER BY start_time, query_id, last
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM q
), numbered AS (
  SELECT *, SUM(CASE WHEN before IS NULL OR start_time > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_name ORDER BY start_time, query_id, last ROWS UNBOUNDED PRECEDING) AS session
  FROM seen
)
SELECT user_name, min(start_time) AS session_start, max(last) AS session_end, count(*) AS queries,
       count(*) FILTER (execution_status IN ('FAIL', 'INCIDENT')) AS failed_queries,
       count(DISTINCT schema_name) AS schemas, CAST(coalesce(sum(rows_produced), 0) AS BIGINT) AS rows_produced
FROM numbered GROUP BY user_name, session
"""


def audit_anomalies(query_log: DataFrame, spike: int = 3, role: str = DEFAULT_ROLE,
                    granted: Sequence[str] = GRANTED_SCHEMAS) -> DataFrame:
    """Findings of the audit log, one row each, by UTC day and user.

    ``outside_grants``: queries of ``role`` in a schema that it was not granted.
    ``volume_spike``: a day on which a user's queries produced more than ``spike`` times
    ``baseline_rows``, the mean of the days with queries among the seven days before.
    """
    day = time_slot(_start(), DAY).alias("day")
    produced = F.coalesce(F.sum("rows_produced"), F.lit(0)).alias("rows_produced")
    queries = F.count(F.lit(1)).alias("queries")
    outside = (F.col("role_name") == role) & F.col("schema_name").isNotNull() & ~F.col("schema_name").isin(*granted)
    per_schema = unique_log_rows(
        query_log, day, "user_name", F.coalesce(outside, F.lit(False)).alias("outside"),
        F.when(outside, F.col("schema_name")).alias("schema_name"), "rows_produced",
    ).groupBy("day", "user_name", "outside", "schema_name").agg(queries, produced)
    strayed = per_schema.where("outside").select(
        F.lit("outside_grants").alias("kind"), "day", "user_name", "schema_name", "queries", "rows_produced",
        F.lit(None).cast("double").alias("baseline_rows"))

    per_day = per_schema.groupBy("day", "user_name").agg(
        F.sum("queries").alias("queries"), F.sum("rows_produced").alias("rows_produced"))
    week = Window.partitionBy("user_name").orderBy("day").rangeBetween(-7, -1)
    before = per_day.withColumn("rows_before", F.sum("rows_produced").over(week)).withColumn(
        "days_before", F.count("rows_produced").over(week))
    # Compared without dividing, so that exactly ``spike`` times the mean is no finding.
    spikes = before.where(F.col("rows_produced") * F.col("days_before") > spike * F.col("rows_before")).select(
        F.lit("volume_spike").alias("kind"), "day", "user_name", F.lit(None).cast("string").alias("schema_name"),
        "queries", "rows_produced", (F.col("rows_before") / F.col("days_before")).alias("baseline_rows"))
    return strayed.unionByName(spikes).select(
        "kind", F.date_from_unix_date(F.col("day").cast("int")).alias("log_date"), "user_name", "schema_name",
        "queries", "rows_produced", "baseline_rows")


AUDIT_ANOMALIES_SQL = """
WITH q AS (SELECT *, CAST(epoch_us(start_time) // 86400000000 AS INTEGER) AS day
           FROM (SELECT DISTINCT * FROM query_history)),
days AS (SELECT day, user_name, count(*) AS queries, coalesce(sum(rows_produced), 0) AS produced FROM q GROUP BY ALL),
spikes AS (
  SELECT d.day, d.user_name, any_value(d.queries) AS queries, any_value(d.produced) AS produced, avg(p.produced) AS baseline
  FROM days d JOIN days p ON p.user_name = d.user_name AND p.day BETWEEN d.day - 7 AND d.day - 1
  GROUP BY d.day, d.user_name HAVING any_value(d.produced) > 3 * avg(p.produced)
)
SELECT 'outside_grants' AS kind, CAST(DATE '1970-01-01' + day AS DATE) AS log_date, user_name, schema_name,
       count(*) AS queries, CAST(coalesce(sum(rows_produced), 0) AS BIGINT) AS rows_produced,
       CAST(NULL AS DOUBLE) AS baseline_rows
FROM q WHERE role_name = 'INGESTOR_ROLE' AND schema_name NOT IN ('STAGING', 'CORE') GROUP BY day, user_name, schema_name
UNION ALL
SELECT 'volume_spike', CAST(DATE '1970-01-01' + day AS DATE), user_name, NULL, queries, CAST(produced AS BIGINT), baseline
FROM spikes
"""
