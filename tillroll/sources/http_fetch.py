"""Fetching API endpoints on the executors, recording every attempt.

The fetch runs inside ``mapInPandas`` over a DataFrame of endpoints, so many
endpoints are fetched in parallel across tasks. Each attempt becomes a row in
the same shape as the recorded ``api_responses`` table, and
``api.replay_fetches`` turns those rows into outcomes, so live and recorded
fetches share one policy. Write the attempts once (for example with
``Warehouse.publish``) before using them twice: every action on the lazy
DataFrame would otherwise repeat the HTTP calls.

The transport is injectable: ``transport(url, timeout) -> (status, body)``,
raising ``OSError`` for a network error. The default uses ``urllib``.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tillroll.sources.api import MAX_ATTEMPTS, RETRYABLE_STATUSES

ATTEMPT_SCHEMA = (
    "endpoint string, attempt int, requested_at timestamp, status int, error string, body string"
)
TIMEOUT_SEC = 15

Transport = Callable[[str, float], tuple[int, str]]


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; return (status, body text). HTTP errors return their status."""
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace")


def fetch_with_retry(
    url: str, transport: Transport, sleep: Callable[[float], None] = time.sleep
) -> list[tuple[int, _dt.datetime, int | None, str | None, str | None]]:
    """Run the retry policy against one URL; return every attempt made.

    A 200 ends the fetch (its body is judged later); a network error or a
    retryable status sleeps 1, 2, 4, 8 seconds between attempts; any other
    status stops at once.
    """
    attempts = []
    delay = 1
    for attempt in range(1, MAX_ATTEMPTS + 1):
        sent = _dt.datetime.now(_dt.timezone.utc)
        try:
            status, body = transport(url, TIMEOUT_SEC)
            attempts.append((attempt, sent, status, None, body))
        except (OSError, http.client.HTTPException) as exc:
            status = None
            attempts.append((attempt, sent, None, str(exc) or type(exc).__name__, None))
        if status is not None and status not in RETRYABLE_STATUSES:
            break
        if attempt < MAX_ATTEMPTS:
            sleep(delay)
            delay *= 2
    return attempts


def fetch_endpoints(
    endpoints: DataFrame,
    base_url: str,
    transport: Transport | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetch ``base_url + endpoint`` for each row of ``endpoints`` (column ``endpoint``)."""
    send = transport or urllib_transport
    base = base_url.rstrip("/") + "/"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for endpoint in batch["endpoint"]:
                for attempt, sent, status, error, body in fetch_with_retry(base + endpoint, send, sleep):
                    rows.append((endpoint, attempt, sent, status, error, body))
            yield pd.DataFrame(
                rows, columns=["endpoint", "attempt", "requested_at", "status", "error", "body"]
            ).astype({"attempt": "int32", "status": "Int32"})

    return endpoints.select("endpoint").mapInPandas(run, ATTEMPT_SCHEMA)
