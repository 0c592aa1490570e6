"""What a result cache would have saved: repeated queries with no write in between."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.times import time_slot
from tillroll.operators.query_log import SECOND, unique_log_rows

RUN_TYPES = ("SELECT",)
WRITE_TYPES = ("INSERT", "MERGE", "COPY", "CALL", "CREATE_TABLE")
#: Rows of one key are ordered within slots of this length; what earlier slots held is carried over.
SLOT = 60 * SECOND


def _with_latest(rows: DataFrame, by: list[str], keep_for: int, name: str) -> DataFrame:
    """Add to each row the largest ``value`` of the rows up to it with the same ``by``, as ``name``.

    Rows are in order of ``time``, then ``turn``. Values at least ``keep_for`` microseconds old
    may be missing. One task orders one slot of a key, or the slots of two such spans of time,
    never all rows of a key.
    """
    span = -(-keep_for // SLOT)
    rows = rows.withColumn("slot", time_slot(F.col("time"), SLOT))
    own = time_slot(F.col("slot"), span)
    # Each slot's largest value also counts in the next span, so that a span knows the whole one before it.
    slots = rows.groupBy(*by, "slot").agg(F.max("value").alias("value")).select(
        *by, "slot", "value", F.explode(F.array(own, own + 1)).alias("span"))
    before = Window.partitionBy(*by, "span").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.withColumn("carried", F.max("value").over(before)).where(F.col("span") == own).select(
        *by, "slot", "carried")
    within = Window.partitionBy(*by, "slot").orderBy("time", "turn").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(carried, [*by, "slot"]).withColumn(
        name, F.greatest("carried", F.max("value").over(within))).drop("slot", "carried", "time", "turn", "value")


def _moment(time: Column, turn: Column | int, value: Column | None) -> Column:
    """A row of ``_with_latest``: when it counts, its turn among those of the same time, and its value."""
    turn = F.lit(turn) if isinstance(turn, int) else turn
    value = F.lit(None) if value is None else value
    return F.struct(time.alias("time"), turn.cast("int").alias("turn"), value.cast("bigint").alias("value"))


def result_cache_savings(query_log: DataFrame, hours: int = 24) -> DataFrame:
    """Per distinct query: its runs, those that a result cache could have answered, and the seconds saved.

    A run is answered if an earlier one of the same text, database and schema started at
    most ``hours`` before, had ended, and no write ended from its start to the later one's
    (both included). Of the earlier runs only the one that started last matters: if it is
    too old or a write came after its start, the same holds for all others.
    """
    keep_for = hours * 3600 * SECOND
    texts = ("query_text", "database_name", "schema_name")
    start = F.unix_micros("start_time")
    done = query_log.where(F.col("execution_status") == "SUCCESS")
    is_run = F.col("query_type").isin(*RUN_TYPES)
    key = F.when(is_run, F.sha2(F.to_json(F.struct(*texts), {"ignoreNullFields": "false"}), 256))
    log = unique_log_rows(
        done.where(is_run | F.col("query_type").isin(*WRITE_TYPES)), key.alias("query"), start.alias("start"),
        F.greatest(start, F.unix_micros("end_time")).alias("end"),
        F.greatest(F.lit(0), F.coalesce("total_elapsed_time", F.lit(0))).alias("elapsed"))

    # Writes take their turn before runs that start as they end.
    is_write = F.col("query").isNull()
    moment = F.when(is_write, _moment(F.col("end"), 0, F.col("end"))).otherwise(_moment(F.col("start"), 1, None))
    runs = _with_latest(log.select("*", moment.alias("m")).select("*", "m.*").drop("m"), [], keep_for, "last_write").where(~is_write)

    # A run can answer others from its end on, but none that starts together with it.
    ended = _moment(F.col("end"), F.when(F.col("end") > F.col("start"), 0).otherwise(2), F.col("start"))
    moments = runs.select("*", F.inline(F.array(_moment(F.col("start"), 1, None), ended)))
    asked = _with_latest(moments.withColumn("asks", F.col("turn") == 1), ["query"], keep_for, "earlier").where("asks")
    answered = (F.col("earlier") >= F.col("start") - keep_for) & F.coalesce(F.col("last_write") < F.col("earlier"), F.lit(True))
    savings = asked.groupBy("query").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(answered).alias("cacheable_runs"),
        (F.coalesce(F.sum(F.when(answered, F.col("elapsed"))), F.lit(0)) / 1000).alias("saved_sec"))
    named = done.where(is_run).select(key.alias("query"), *texts).dropDuplicates(["query"])
    return named.join(savings, "query").drop("query")


RESULT_CACHE_SAVINGS_SQL = """
WITH q AS (
  SELECT *, greatest(start_time, coalesce(end_time, start_time)) AS last, row_number() OVER () AS n
  FROM (SELECT DISTINCT * FROM query_history) WHERE execution_status = 'SUCCESS'
), writes AS (
  SELECT DISTINCT last AS written FROM q WHERE query_type IN ('INSERT', 'MERGE', 'COPY', 'CALL', 'CREATE_TABLE')
), runs AS (
  SELECT q.*, written FROM q ASOF LEFT JOIN writes ON q.start_time >= writes.written WHERE query_type = 'SELECT'
), cached AS (
  SELECT DISTINCT b.n FROM runs a JOIN runs b
    ON a.query_text IS NOT DISTINCT FROM b.query_text AND a.database_name IS NOT DISTINCT FROM b.database_name
   AND a.schema_name IS NOT DISTINCT FROM b.schema_name
   AND a.start_time < b.start_time AND a.start_time >= b.start_time - INTERVAL 24 HOUR AND a.last <= b.start_time
   AND (b.written IS NULL OR b.written < a.start_time)
)
SELECT query_text, database_name, schema_name, count(*) AS runs, count(cached.n) AS cacheable_runs,
       coalesce(sum(CASE WHEN cached.n IS NOT NULL THEN greatest(coalesce(total_elapsed_time, 0), 0) END), 0) / 1000
         AS saved_sec
FROM runs LEFT JOIN cached ON runs.n = cached.n GROUP BY query_text, database_name, schema_name
"""
