"""Data-quality reports on the fact table and the loads.

Sales carry the price they were sold at, the dimension the current price, and
reruns of old batches appended whole batches twice; these reports measure
both, and summarise what the loads set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import exact_pct_change
from tillroll.functions.times import month_start
from tillroll.operators.joins import FACT_COLUMNS


def price_drift_by_product(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per dimension product and current price: joined sales, those sold at another price, and the price range.

    Inner join on equal non-null product id, each pair counting. A sale
    drifts when its unit price and the catalogue price are both known and
    differ. The fact is first reduced to (product, unit price) counts, so a
    product with many sales is combined map-side before the join.
    """
    per_price = fact.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    prices = dim.select("product_id", F.col("price").alias("catalogue_price")).filter(F.col("product_id").isNotNull())
    joined = per_price.join(prices, "product_id", "inner")
    drifted = F.when(
        F.col("unit_price").isNotNull() & F.col("catalogue_price").isNotNull()
        & (F.col("unit_price") != F.col("catalogue_price")),
        F.col("n"),
    ).otherwise(F.lit(0))
    return joined.groupBy("product_id", "catalogue_price").agg(
        F.sum("n").alias("sales_rows"),
        F.sum(drifted).alias("drifted_rows"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    )


PRICE_DRIFT_BY_PRODUCT_SQL = """
SELECT f.product_id, d.price AS catalogue_price, COUNT(*) AS sales_rows,
       CAST(SUM(CASE WHEN f.unit_price IS NOT NULL AND d.price IS NOT NULL AND f.unit_price <> d.price
                     THEN 1 ELSE 0 END) AS BIGINT) AS drifted_rows,
       MIN(f.unit_price) AS min_unit_price, MAX(f.unit_price) AS max_unit_price
FROM fact_sales f JOIN dim_products d ON f.product_id = d.product_id
GROUP BY f.product_id, d.price
"""


def duplicate_sales_audit(fact: DataFrame) -> DataFrame:
    """Sales ids held by more than one fact row: rows in all, and how many differ.

    ``distinct_rows`` above 1 means the copies disagree (not a plain rerun).
    Rows are first counted per sales id, one column with a map-side partial
    count; whole rows are compared only for the ids that repeat, so the full
    rows of the (usually few) repeated ids are all that is shuffled. A null
    sales id is a group of its own.
    """
    repeated = fact.groupBy("sales_id").agg(F.count(F.lit(1)).alias("fact_rows")).filter(F.col("fact_rows") > 1)
    same_id = fact["sales_id"].eqNullSafe(repeated["sales_id"])
    copies = fact.join(repeated, same_id, "left_semi").select(*FACT_COLUMNS).distinct()
    versions = copies.groupBy("sales_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return repeated.join(versions, repeated["sales_id"].eqNullSafe(versions["sales_id"]), "inner").select(
        repeated["sales_id"], "fact_rows", "distinct_rows"
    )


DUPLICATE_SALES_AUDIT_SQL = """
WITH copies AS (
  SELECT sales_id, product_id, qty, unit_price, total_amt, transaction_date, cust_id, COUNT(*) AS copies
  FROM fact_sales GROUP BY ALL
)
SELECT sales_id, CAST(SUM(copies) AS BIGINT) AS fact_rows, COUNT(*) AS distinct_rows
FROM copies GROUP BY sales_id HAVING SUM(copies) > 1
"""


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Rejected landed records per file and reason."""
    return rejected.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("rejected"))


def repeat_customers_by_month(fact: DataFrame) -> DataFrame:
    """Per calendar month: customers who bought, and how many bought again the next month.

    ``return_pct`` is the returning share in percent, two places, half away
    from zero, computed exactly. Sales without a customer or a sale time are
    left out. Sales are first reduced to distinct (customer, month) pairs, so a
    customer with many sales is one row per month before the self-join.
    """
    pairs = (
        fact.select("cust_id", month_start(F.col("transaction_date")).alias("sales_month"))
        .filter(F.col("cust_id").isNotNull() & F.col("sales_month").isNotNull())
        .distinct()
    )
    came_back = pairs.select("cust_id", F.add_months("sales_month", -1).cast("timestamp_ntz").alias("sales_month"))
    flagged = pairs.join(came_back.withColumn("_back", F.lit(1)), ["cust_id", "sales_month"], "left")
    per_month = flagged.groupBy("sales_month").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_back").alias("returning_next_month")
    )
    return per_month.withColumn(
        "return_pct",
        exact_pct_change(F.col("returning_next_month") + F.col("customers"), F.col("customers")),
    )


REPEAT_CUSTOMERS_BY_MONTH_SQL = """
WITH pairs AS (
  SELECT DISTINCT cust_id, CAST(date_trunc('month', transaction_date) AS TIMESTAMP) AS sales_month
  FROM fact_sales WHERE cust_id IS NOT NULL AND transaction_date IS NOT NULL
), counts AS (
  SELECT p.sales_month, COUNT(*) AS customers, COUNT(n.cust_id) AS returning_next_month
  FROM pairs p LEFT JOIN pairs n ON n.cust_id = p.cust_id AND n.sales_month = p.sales_month + INTERVAL 1 MONTH
  GROUP BY p.sales_month
)
SELECT sales_month, customers, returning_next_month,
       CAST((returning_next_month * 20000 + customers) // (2 * customers) AS DOUBLE) / 100 AS return_pct
FROM counts
"""


# The oldest that a sale can be, in days, when its batch is made; older ones came late.
LATE_DAYS = 180


def late_sales_by_load(load_log: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Per load: its rows, those older than ``days`` times 24 hours, their months and the oldest.

    Shows how far back the monthly totals must accept late data.
    """
    late = F.when(F.col("transaction_date") < F.col("loaded_at") - F.make_dt_interval(F.lit(days)), F.col("transaction_date"))
    return load_log.select("load_id", "loaded_at", late.alias("late")).groupBy("load_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.count("late").alias("late_rows"),
        F.count_distinct(month_start(F.col("late"))).alias("late_months"),
        F.min("late").alias("oldest_late_sale"),
    )


LATE_SALES_BY_LOAD_SQL = """
WITH log AS (
  SELECT *, CASE WHEN transaction_date < loaded_at - INTERVAL 180 DAY THEN transaction_date END AS late FROM sales_load_log
)
SELECT load_id, loaded_at, count(*) AS sales_rows, count(late) AS late_rows,
       count(DISTINCT date_trunc('month', late)) AS late_months, min(late) AS oldest_late_sale
FROM log GROUP BY load_id, loaded_at
"""
