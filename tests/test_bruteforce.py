"""Queries without reference SQL, checked against plain-Python versions of their rules."""

from __future__ import annotations

import collections
import csv
import datetime as dt
import io
import json
import math
import re

import pytest

from conftest import assert_same_rows, data_dir, spark_rows
from tillroll import jobs
from tillroll.sources.tables import read_table

WHOLE = re.compile(r"-?[0-9]+")
DECIMAL = re.compile(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
NUMBER = re.compile(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?")
TIMESTAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def py_number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER.fullmatch(v):
        return float(v)
    return None


def py_whole(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() else None
    if isinstance(v, str) and NUMBER.fullmatch(v):
        f = float(v)
        return int(f) if f.is_integer() else None
    return None


def py_rating(text):
    """(rate, count, valid) of rating text; single quotes may stand for double quotes."""
    if text is None or text == "":
        return None, None, True
    obj = None
    for candidate in (text, text.replace("'", '"')):
        try:
            obj = json.loads(candidate)
            break
        except ValueError:
            continue
    if not isinstance(obj, dict):
        return None, None, False
    return py_number(obj.get("rate")), py_whole(obj.get("count")), True


def py_valid_time(text):
    if not TIMESTAMP.fullmatch(text):
        return False
    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def py_records(content):
    """(first line, raw text, fields) per record after the header, read by Python's csv module."""
    lines = content.split("\n")
    reader = csv.reader(io.StringIO(content, newline=""))
    result, start = [], 1
    for fields in reader:
        end = reader.line_num
        raw = "\n".join(lines[start - 1:end])
        raw = raw[:-1] if raw.endswith("\r") else raw
        if start > 1:
            result.append((start, raw, [f if f != "" else None for f in fields]))
        start = end + 1
    return result


def py_product_good(fields):
    if len(fields) != 7:
        return False
    ident, price, rating = fields[0], fields[2], fields[6]
    if ident is not None and not WHOLE.fullmatch(ident):
        return False
    if price is not None and not DECIMAL.fullmatch(price):
        return False
    return py_rating(rating)[2]


def py_sales_good(fields, strict=True):
    if len(fields) != 7 or (strict and fields[0] is None):
        return False
    for i in (1, 2):
        if fields[i] is not None and not WHOLE.fullmatch(fields[i]):
            return False
    for i in (3, 4):
        if fields[i] is not None and not DECIMAL.fullmatch(fields[i]):
            return False
    return not strict or fields[5] is None or py_valid_time(fields[5])


SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_json_path_cast(spark, scale):
    folder = data_dir(scale)
    staged = read_table(spark, folder, "stg_products_raw").select("id", "rating").collect()
    expected = [(r["id"], r["rating"], *py_rating(r["rating"])) for r in staged]
    assert_same_rows(spark_rows(jobs.json_path_cast(spark, folder)), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_rest_json_source(spark, scale):
    folder = data_dir(scale)
    expected = []
    for r in read_table(spark, folder, "api_responses").collect():
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            items = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        for pos, item in enumerate(items, start=1):
            item = item if isinstance(item, dict) else {}

            def text(k):
                v = item.get(k)
                return v if isinstance(v, str) else None

            rating = item.get("rating")
            rating = (py_number(rating.get("rate")), py_whole(rating.get("count"))) if isinstance(rating, dict) else None
            expected.append((r["response_id"], pos, py_whole(item.get("id")), text("title"),
                             py_number(item.get("price")), text("description"), text("category"), text("image"),
                             rating))
    got = [tuple(row[:8]) + ((tuple(row[8]) if row[8] is not None else None),)
           for row in jobs.rest_json_source(spark, folder).collect()]
    assert_same_rows([tuple(_n(v) for v in row) for row in got], [tuple(_n(v) for v in row) for row in expected])


def _n(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, tuple):
        return tuple(_n(x) for x in v)
    return v


def _landed(spark, folder, prefix):
    files = read_table(spark, folder, "landed_files").collect()
    return [(f["file_name"], f["landed_at"], f["content"]) for f in files if f["file_name"].startswith(prefix)]


@pytest.mark.parametrize("scale", SCALES)
def test_load_products_csv(spark, scale):
    folder = data_dir(scale)
    expected = []
    for name, _, content in _landed(spark, folder, "products_raw_"):
        for line_no, _, fields in py_records(content):
            if py_product_good(fields):
                rate, count, _ = py_rating(fields[6])
                expected.append((name, line_no, int(fields[0]) if fields[0] else None, fields[1],
                                 float(fields[2]) if fields[2] else None, fields[3], fields[4], fields[5], rate, count))
    assert_same_rows(spark_rows(jobs.load_products_csv(spark, folder)), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_load_sales_csv_earliest_record_per_new_sale(spark, scale):
    folder = data_dir(scale)
    held = {r["sales_id"] for r in read_table(spark, folder, "fact_sales").select("sales_id").collect()}
    best = {}
    for name, landed_at, content in _landed(spark, folder, "sales_raw_"):
        for line_no, _, f in py_records(content):
            if not py_sales_good(f):
                continue
            key = (landed_at, name, line_no)
            if f[0] not in best or key < best[f[0]][0]:
                row = (f[0], int(f[1]) if f[1] else None, int(f[2]) if f[2] else None,
                       float(f[3]) if f[3] else None, float(f[4]) if f[4] else None,
                       dt.datetime.strptime(f[5], "%Y-%m-%d %H:%M:%S") if f[5] else None, f[6])
                best[f[0]] = (key, row)
    expected = [row for sid, (_, row) in best.items() if sid not in held]
    assert_same_rows(spark_rows(jobs.load_sales_csv(spark, folder)), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_reconciliation_and_quarantine(spark, scale):
    folder = data_dir(scale)
    counts, bad = [], []
    for prefix, good in (("products_raw_", py_product_good), ("sales_raw_", py_sales_good)):
        for name, _, content in _landed(spark, folder, prefix):
            recs = py_records(content)
            ok = sum(1 for _, _, f in recs if good(f))
            counts.append((name, len(recs), ok, len(recs) - ok))
            bad += [(name, line_no, raw) for line_no, raw, f in recs if not good(f)]
    assert_same_rows(spark_rows(jobs.sales_load_reconciliation(spark, folder)), counts)
    rejected = jobs.copy_skip_bad_rows(spark, folder).select("file_name", "line_no", "raw_text")
    assert_same_rows(spark_rows(rejected), bad)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_customers_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = {r[0]: r[1] for r in jobs.distinct_customers_by_category(spark, folder).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_distinct_customers_by_category(spark, folder).collect()}
    assert set(exact) == set(approx)
    for category, n in exact.items():
        assert abs(approx[category] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_runtime_quantiles_rank_error(spark, scale):
    folder = data_dir(scale)
    groups = collections.defaultdict(list)
    for r in read_table(spark, folder, "query_history").distinct().collect():
        if r["total_elapsed_time"] is not None:
            groups[(r["schema_name"], r["query_type"])].append(r["total_elapsed_time"])
        else:
            groups.setdefault((r["schema_name"], r["query_type"]), [])
    got = {(r[0], r[1]): r for r in jobs.approx_query_runtime_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms")):
            if n == 0:
                assert got[key][col] is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[key][col]]
            assert any(abs(rank - target) <= 0.01 * n + 1e-9 for rank in ranks), (key, q)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_summary_adds_up_to_rejected_records(spark, scale):
    folder = data_dir(scale)
    per_file = collections.Counter()
    for row in jobs.quarantine_summary(spark, folder).collect():
        per_file[row["file_name"]] += row["rejected"]
    expected = {r["file_name"]: r["rejected"] for r in jobs.sales_load_reconciliation(spark, folder).collect()
                if r["rejected"]}
    assert dict(per_file) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_copy_into_sales_keeps_id_and_time_unchecked(spark, scale):
    folder = data_dir(scale)
    name, _, content = sorted(_landed(spark, folder, "sales_raw_"), key=lambda f: (f[1], f[0]))[0]
    expected = [
        (name, line_no, f[0], int(f[1]) if f[1] else None, int(f[2]) if f[2] else None,
         float(f[3]) if f[3] else None, float(f[4]) if f[4] else None, f[5], f[6])
        for line_no, _, f in py_records(content) if py_sales_good(f, strict=False)
    ]
    assert_same_rows(spark_rows(jobs.copy_into_sales(spark, folder, name)), expected)


def _empty_as_null(rows):
    return [tuple(None if v == "" else v for v in row) for row in rows]


@pytest.mark.parametrize("scale", SCALES)
def test_csv_sink_round_trip(spark, scale):
    folder = data_dir(scale)
    expected = _empty_as_null(spark_rows(read_table(spark, folder, "stg_products_raw")))
    assert_same_rows(spark_rows(jobs.csv_sink(spark, folder)), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_stage_gzip_round_trip(spark, scale):
    folder = data_dir(scale)
    expected = _empty_as_null(spark_rows(read_table(spark, folder, "stg_sales_raw")))
    assert_same_rows(spark_rows(jobs.stage_gzip(spark, folder)), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_project_rename(spark, scale):
    folder = data_dir(scale)
    expected = [
        (r["id"], r["title"], r["price"], r["category"], r["description"], *py_rating(r["rating"])[:2])
        for r in read_table(spark, folder, "stg_products_raw").collect()
    ]
    assert_same_rows(spark_rows(jobs.project_rename(spark, folder)), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_copying_each_product_file_adds_up_to_the_full_load(spark, scale):
    folder = data_dir(scale)
    rows = []
    for name, _, _ in _landed(spark, folder, "products_raw_"):
        rows += spark_rows(jobs.copy_into_products(spark, folder, name))
    assert_same_rows(rows, spark_rows(jobs.load_products_csv(spark, folder)))
    missing = jobs.copy_into_products(spark, folder, "products_raw_not_landed.csv")
    assert missing.count() == 0 and missing.columns == jobs.load_products_csv(spark, folder).columns


@pytest.mark.parametrize("scale", SCALES)
def test_nested_to_text_parses_back_to_the_rating(spark, scale):
    folder = data_dir(scale)
    ratings = {(r["response_id"], r["position"]): r["rating"] for r in jobs.rest_json_source(spark, folder).collect()}
    texts = {(r["response_id"], r["position"]): r["rating_json"] for r in jobs.nested_to_text(spark, folder).collect()}
    assert set(ratings) == set(texts)
    for key, rating in ratings.items():
        if rating is None:
            assert texts[key] is None
        else:
            assert json.loads(texts[key]) == {"rate": rating["rate"], "count": rating["count"]}
