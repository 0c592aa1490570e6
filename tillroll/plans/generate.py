"""Mock sales generated from the product dimension, repeatably and at any size.

Every value of sale ``r`` (1-based) is a hash draw of (seed, field, r), so the
rows do not depend on partitioning or cluster size. Products are drawn
uniformly, with replacement, from the distinct candidate ids through a dense
index 0..N-1:

* candidates (non-null id and price) are reduced to one row per id;
* each id falls into one of ``INDEX_BUCKETS`` buckets by a hash of the id,
  and is numbered by id order within its bucket (a window per bucket, so the
  numbering is spread over many tasks);
* a bucket's offset is the number of ids in earlier buckets; bucket counts are
  one small row per bucket, so the offsets are broadcast with a fixed bound.

A sale then joins its drawn index to the indexed candidates with an ordinary
equi-join, which has no hot key because draws are uniform.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.draws import hash_draw, uniform_int
from tillroll.functions.numbers import money, round_cents
from tillroll.functions.ids import customer_id, sequential_id
from tillroll.functions.times import timestamp_offset, timestamp_text, wall_clock_literal

# Number of hash buckets used to number the candidate products. It bounds the
# size of the broadcast offsets table and does not change the result.
INDEX_BUCKETS = 4096


def indexed_candidates(dim: DataFrame) -> tuple[DataFrame, int]:
    """Distinct candidate ids with a dense index 0..N-1 and their price, plus N.

    When several rows share an id, the smallest price is used.
    """
    cands = (
        dim.filter(F.col("product_id").isNotNull() & F.col("price").isNotNull())
        .groupBy("product_id")
        .agg(F.min("price").alias("price"))
        .withColumn(
            "bucket",
            F.pmod(F.conv(F.substring(F.md5(F.col("product_id").cast("string")), 1, 8), 16, 10).cast("bigint"),
                   F.lit(INDEX_BUCKETS)),
        )
    )
    counts = cands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(
        "bucket",
        (F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias(
            "offset"
        ),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    total_row = offsets.select("total").first()
    total = int(total_row["total"]) if total_row else 0
    in_bucket = F.row_number().over(Window.partitionBy("bucket").orderBy("product_id")) - 1
    indexed = (
        cands.withColumn("pos", in_bucket)
        .join(F.broadcast(offsets.select("bucket", "offset")), "bucket")
        .select((F.col("offset") + F.col("pos")).alias("idx"), "product_id", "price")
    )
    return indexed, total


def generate_sales(
    spark: SparkSession,
    dim: DataFrame,
    n: int = 5000,
    first_id: int = 1001,
    seed: int = 0,
    as_of: _dt.datetime | str | None = None,
) -> DataFrame:
    """``n`` mock sales over the dimension's products, in the sales-file layout.

    ``qty`` is 1 to 5; ``unit_price`` the product's price; ``total_amt`` qty x
    price rounded half away from zero to cents; ``sale_date`` is ``as_of``
    minus 0-180 days, plus 0-180 days, plus 0-23 hours, as
    'YYYY-MM-DD HH:MM:SS'; ``cust_id`` is '10' and four digits 1000-9999.
    """
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    indexed, total = indexed_candidates(dim)
    if total == 0 or n <= 0:
        return spark.createDataFrame([], "sales_id string, product_id bigint, qty bigint, unit_price double, "
                                         "total_amt double, sale_date string, cust_id string")
    r = F.col("r")
    sales = spark.range(1, n + 1).select(F.col("id").alias("r")).select(
        "r",
        F.pmod(hash_draw(seed, "product", r), F.lit(total).cast("bigint")).alias("idx"),
        uniform_int(1, 5, seed, "qty", r).alias("qty"),
        uniform_int(0, 180, seed, "days_back", r).alias("days_back"),
        uniform_int(0, 180, seed, "days_forward", r).alias("days_forward"),
        uniform_int(0, 23, seed, "hours", r).alias("hours"),
        uniform_int(1000, 9999, seed, "customer", r).alias("customer"),
    )
    start = wall_clock_literal(as_of)
    sale_time = timestamp_offset(
        timestamp_offset(start, -F.col("days_back")), F.col("days_forward"), F.col("hours")
    )
    return sales.join(indexed, "idx").select(
        sequential_id(r, first_id).alias("sales_id"),
        "product_id",
        "qty",
        F.col("price").alias("unit_price"),
        round_cents(F.col("qty").cast("decimal(20,0)") * money(F.col("price"))).alias("total_amt"),
        timestamp_text(sale_time).alias("sale_date"),
        customer_id(F.col("customer")).alias("cust_id"),
    )


def generate_sales_sql(n: int, first_id: int, seed: int, as_of: str) -> str:
    """DuckDB reference SQL computing the same rows from ``dim_products``."""

    def draw(field: str) -> str:
        return f"('0x' || substr(md5('{seed}:{field}:' || r), 1, 15))::BIGINT"

    return f"""
WITH cands AS (
  SELECT product_id, MIN(price) AS price FROM dim_products
  WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY product_id
), indexed AS (
  SELECT product_id, price,
         ROW_NUMBER() OVER (
           ORDER BY ('0x' || substr(md5(CAST(product_id AS VARCHAR)), 1, 8))::BIGINT % {INDEX_BUCKETS}, product_id
         ) - 1 AS idx
  FROM cands
), total AS (SELECT COUNT(*) AS n FROM cands),
draws AS (
  SELECT r,
         {draw("product")} % (SELECT n FROM total) AS idx,
         1 + {draw("qty")} % 5 AS qty,
         {draw("days_back")} % 181 AS days_back,
         {draw("days_forward")} % 181 AS days_forward,
         {draw("hours")} % 24 AS hours,
         1000 + {draw("customer")} % 9000 AS customer
  FROM range(1, {n} + 1) t(r)
)
SELECT CAST({first_id - 1} + r AS VARCHAR) AS sales_id, i.product_id, CAST(d.qty AS BIGINT) AS qty,
       i.price AS unit_price,
       CAST(ROUND(CAST(d.qty AS DECIMAL(18,0)) * CAST(i.price AS DECIMAL(18,6)), 2) AS DOUBLE) AS total_amt,
       strftime(TIMESTAMP '{as_of}' - d.days_back * INTERVAL 1 DAY + d.days_forward * INTERVAL 1 DAY
                + d.hours * INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS sale_date,
       '10' || CAST(d.customer AS VARCHAR) AS cust_id
FROM draws d JOIN indexed i ON i.idx = d.idx
"""
