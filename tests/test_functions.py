"""Column functions: exactness, strict parsing, zone independence and repeatable draws."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, spark_rows
from tillroll.functions import (
    exact_pct_change,
    month_label,
    month_start,
    parse_rating,
    strict_timestamp_text,
    timestamp_offset,
    timestamp_text,
    uniform_int,
)
from tillroll.plans.generate import generate_sales
from tillroll.sources.tables import read_table


def half_away(x: Fraction) -> float:
    q = (abs(x) * 100 + Fraction(1, 2)) // 1
    return float((q if x >= 0 else -q)) / 100


def test_exact_pct_change_matches_fractions(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(-10**9, 10**9)) for _ in range(300)]
    pairs += [(5, 0), (None, 3), (3, None), (2_000_101, 2_000_001), (-7, 2), (7, -2), (0, 5)]
    df = spark.createDataFrame(pairs, "cur bigint, prev bigint")
    got = [(r[0], r[1], r[2]) for r in df.select("cur", "prev", exact_pct_change(F.col("cur"), F.col("prev"))).collect()]
    for cur, prev, pct in got:
        if cur is None or prev is None or prev == 0:
            assert pct is None
        else:
            assert pct == half_away(Fraction(cur - prev, prev) * 100), (cur, prev)


@pytest.mark.parametrize(
    "text, valid",
    [
        ("2024-02-29 23:59:59", True), ("2023-02-29 10:00:00", False), ("2024-13-01 00:00:00", False),
        ("2024-01-01 24:00:00", False), ("2024-01-01 10:60:00", False), ("2024-01-01 10:00:60", False),
        ("2024-01-01T10:00:00", False), ("2024-1-01 10:00:00", False), ("2024-01-01 10:00:00 ", False),
        (" 2024-01-01 10:00:00", False), ("2024-01-01", False), ("N/A", False),
    ],
)
def test_strict_timestamp_text(spark, text, valid):
    got = spark.createDataFrame([(text,)], "t string").select(strict_timestamp_text(F.col("t"))).first()[0]
    assert (got is not None) == valid
    if valid:
        assert got == dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def test_month_functions_do_not_depend_on_the_session_zone(spark):
    # 02:30 on the day New York clocks jump forward does not exist there, but is a valid wall-clock value.
    rows = [(dt.datetime(2024, 3, 10, 2, 30, 0),), (dt.datetime(2024, 12, 31, 23, 59, 59),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    exprs = [month_start(F.col("ts")), month_label(F.col("ts")), timestamp_text(F.col("ts")),
             timestamp_offset(F.col("ts"), 1, -3)]
    before = df.select(*exprs).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = df.select(*exprs).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
    assert [tuple(r) for r in before[:2]] == [
        (dt.datetime(2024, 3, 1), "Mar 2024", "2024-03-10 02:30:00", dt.datetime(2024, 3, 10, 23, 30)),
        (dt.datetime(2024, 12, 1), "Dec 2024", "2024-12-31 23:59:59", dt.datetime(2025, 1, 1, 20, 59, 59)),
    ]
    assert tuple(before[2]) == (None, None, None, None)


def test_uniform_draws_cover_their_range(spark):
    rows = spark.range(1, 5001).select(uniform_int(1, 5, 3, "qty", F.col("id")).alias("q")).collect()
    values = [r[0] for r in rows]
    assert set(values) == {1, 2, 3, 4, 5}
    assert all(600 < values.count(v) < 1400 for v in range(1, 6))


def test_generated_sales_do_not_depend_on_partitioning(spark):
    dim = read_table(spark, data_dir("sf0.001"), "dim_products")
    a = generate_sales(spark, dim, n=2000, seed=5, as_of="2025-01-01 00:00:00")
    b = generate_sales(spark, dim.repartition(7), n=2000, seed=5, as_of="2025-01-01 00:00:00")
    assert_same_rows(spark_rows(a), spark_rows(b))
    rows = a.collect()
    assert len(rows) == 2000 and len({r["sales_id"] for r in rows}) == 2000
    prices = {r["product_id"]: r["price"] for r in dim.collect() if r["product_id"] is not None}
    for r in rows:
        assert 1 <= r["qty"] <= 5 and r["product_id"] in prices
        assert "101000" <= r["cust_id"] <= "109999" and len(r["cust_id"]) == 6
        sale = dt.datetime.strptime(r["sale_date"], "%Y-%m-%d %H:%M:%S")
        assert dt.datetime(2024, 7, 5) <= sale <= dt.datetime(2025, 6, 30, 23)


@pytest.mark.parametrize(
    "text, expected",
    [
        (None, (None, None, True)),
        ("", (None, None, True)),
        ("{'rate': 4.2, 'count': 7}", (4.2, 7, True)),
        ('{"rate": 5, "count": 1}', (5.0, 1, True)),
        ("{'rate': '2.5', 'count': '2'}", (2.5, 2, True)),
        ("{'rate': 1.5}", (1.5, None, True)),
        ("{'rate': 3, 'count': 2.5}", (3.0, None, True)),
        ("{'count': 3.0}", (None, 3, True)),
        ("{'Rate': 2.5, 'Count': 549}", (None, None, True)),
        ("{'rate': true, 'count': [1]}", (None, None, True)),
        ('{"rate": 1, "rate": 2}', (2.0, None, True)),
        ("{'rate': None, 'count': 140}", (None, None, False)),
        ("N/A", (None, None, False)),
        ("junk", (None, None, False)),
        ("[1]", (None, None, False)),
        ("null", (None, None, False)),
    ],
)
def test_rating_text(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_rating(F.col("t")).alias("r")).first()["r"]
    assert (row["rate"], row["count"], row["valid"]) == expected


def test_run_time_stamps_keep_their_wall_clock_in_any_session_zone(spark):
    from tillroll.functions.times import wall_clock_literal

    when = dt.datetime(2024, 3, 10, 2, 30, 0)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = spark.range(1).select(wall_clock_literal(when).alias("t")).first()["t"]
        dim = read_table(spark, data_dir("sf0.001"), "dim_products")
        first = generate_sales(spark, dim, n=5, seed=5, as_of="2025-01-01 00:00:00").orderBy("sales_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    again = generate_sales(spark, dim, n=5, seed=5, as_of="2025-01-01 00:00:00").orderBy("sales_id").collect()
    assert got == when
    assert first == again
