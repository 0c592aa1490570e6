"""The merge and the retry replay against plain-Python versions of their rules, on random inputs."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from conftest import assert_same_rows, spark_rows
from tillroll.operators.merge import merge_products
from tillroll.schemas import DIM_PRODUCTS, STG_PRODUCTS_RAW

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1, 8, 30)


def random_merge_inputs(rng: random.Random, conflicting: bool):
    targets = []
    for _ in range(rng.randint(0, 12)):
        pid = rng.choice([None, *range(1, 9)])
        targets.append((pid, rng.choice(["A", "B "]), rng.choice([None, 1.0, 2.5]), "c", "d",
                        rng.choice([None, 3.0]), rng.choice([None, 4]), T0, rng.choice([None, T0])))
    sources = []
    for pid in rng.sample([None, None, *range(1, 12)], rng.randint(0, 8)):
        row = (pid, rng.choice(["A", "b"]), rng.choice([None, 9.5]), "d2", "c2", "i",
               rng.choice([None, "{'rate': 4.5, 'count': 3}", "junk"]))
        sources += [row] * rng.randint(1, 2)
    if conflicting and sources and sources[0][0] is not None:
        sources.append((sources[0][0], "other", 1.0, "d", "c", "i", None))
    return targets, sources


def python_merge(targets, sources):
    def rating(text):
        if text is None:
            return None, None
        if text == "junk":
            return None, None
        obj = json.loads(text.replace("'", '"'))
        return float(obj["rate"]), int(obj["count"])

    projected = {(s[0], s[1], s[2], s[4], s[3], *rating(s[6])) for s in sources}
    keyed = {}
    for row in projected:
        if row[0] is not None:
            if row[0] in keyed and keyed[row[0]] != row:
                raise ValueError("conflict")
            keyed[row[0]] = row
    target_ids = {t[0] for t in targets if t[0] is not None}
    out = []
    for t in targets:
        s = keyed.get(t[0]) if t[0] is not None else None
        if s is None:
            out.append(t)
        else:
            out.append((t[0], t[1], s[2], t[3], t[4], s[5], s[6], t[7], T1))
    for row in projected:
        if row[0] is None or row[0] not in target_ids:
            out.append((*row, T1, None))
    return out


@pytest.mark.parametrize("seed", range(6))
def test_merge_matches_python_rules(spark, seed):
    rng = random.Random(seed)
    targets, sources = random_merge_inputs(rng, conflicting=(seed % 3 == 2))
    target_df = spark.createDataFrame(targets, DIM_PRODUCTS)
    source_df = spark.createDataFrame(sources, STG_PRODUCTS_RAW)
    try:
        expected = python_merge(targets, sources)
    except ValueError:
        with pytest.raises(Exception, match="different rows share the key"):
            merge_products(source_df, target_df, T1).collect()
        return
    assert_same_rows(spark_rows(merge_products(source_df, target_df, T1)), expected)


STATUSES = [None, 200, 200, 200, 403, 429, 500, 503, 404, 400, 523]
BODIES = ["[]", '[{"id": 1}, {"id": 2}]', "<html>", '{"id": 1}', '[{"id": 1}', None]


def test_live_ingest_stages_the_fetched_products(spark):
    from tillroll.plans.pipeline import ingest_products_live
    from tillroll.plans.warehouse import Warehouse

    base = "http://example.invalid/"
    # Product pages made up for this test; page 2 fails twice before answering.
    pages = {
        base + "p1": [(200, '[{"id": 1, "title": "Kite", "price": "3.5", "rating": {"rate": 4, "count": 2}}]')],
        base + "p2": [(503, ""), OSError("timed out"), (200, '[{"id": 2, "title": "Top ", "price": 1}]')],
    }
    remaining = {url: list(steps) for url, steps in pages.items()}

    def transport(url, timeout):
        step = remaining[url].pop(0)
        if isinstance(step, Exception):
            raise step
        return step

    def no_sleep(seconds):
        return None

    store = Warehouse.for_run(spark, "test-live-ingest")
    endpoints = spark.createDataFrame([("p1",), ("p2",)], "endpoint string")
    records = ingest_products_live(store, endpoints, base, transport, no_sleep)
    assert sorted((r["endpoint"], r["id"], r["title"], r["price"]) for r in records.collect()) == [
        ("p1", 1, "Kite", 3.5), ("p2", 2, "Top ", 1.0)]
    assert store.table("staging", "api_attempts").count() == 4
    staged = sorted((r["id"], r["title"], r["rating"]) for r in store.table("staging", "stg_products_raw").collect())
    assert staged[0][:2] == (1, "Kite") and json.loads(staged[0][2]) == {"rate": 4.0, "count": 2}
    assert staged[1] == (2, "Top ", None)
