"""Fetching day payloads from a vendor web service, in parallel on executors.

The list of (ticker, day) requests is a DataFrame; ``mapInPandas`` hands each
task a batch of requests, and the task calls ``fetch`` once per request.  The
work spreads over every executor core instead of a thread pool on one machine,
and the responses land as ``PAYLOADS`` rows that the daily load consumes.

``fetch(ticker, day)`` is supplied by the caller (an HTTP client with its own
credentials); it returns the decoded JSON object or ``None``.  Keep it free of
shared state: it runs in many Python workers at once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.schemas import PAYLOADS
from barsmith.session import ship_package

Fetch = Callable[[str, dt.date], "dict | None"]

_BAR_FIELDS = ["t", "o", "h", "l", "c", "v", "vw", "n"]


def _to_row(ticker: str, day: dt.date, body: dict | None) -> dict:
    results = None
    status = "NOT_FOUND"
    if body is not None:
        status = str(body.get("status", "OK"))
        raw = body.get("results")
        if raw is not None:
            results = [{k: rec.get(k) for k in _BAR_FIELDS} for rec in raw]
    return {
        "request_id": uuid.uuid4().hex,
        "ticker": (body or {}).get("ticker", ticker),
        "query_date": day,
        "fetched_at": pd.Timestamp.now(tz="UTC"),
        "status": status,
        "adjusted": bool((body or {}).get("adjusted", True)),
        "results": results,
    }


def fetch_day_payloads(requests: DataFrame, fetch: Fetch, parallelism: int | None = None) -> DataFrame:
    """One ``PAYLOADS`` row per (ticker, query_date) request, fetched on executors.

    ``parallelism`` spreads the requests over that many tasks (default: the
    session's default parallelism), so slow responses overlap across cores.
    """
    spark = requests.sparkSession
    ship_package(spark)
    n = parallelism or spark.sparkContext.defaultParallelism
    spread = requests.select("ticker", "query_date").distinct().repartition(n)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_to_row(t, d, fetch(t, d)) for t, d in zip(batch["ticker"], batch["query_date"])]
            if rows:
                yield pd.DataFrame(rows, columns=[f.name for f in PAYLOADS.fields])

    return spread.mapInPandas(run, PAYLOADS)


def payloads_of_answers(answers: DataFrame) -> DataFrame:
    """One ``PAYLOADS`` row per raw answer of the web service (``ANSWERS``), parsed by Spark.

    Only answers with HTTP status 200 keep their bars.  Answers that are no JSON or name no status get
    ``HTTP <code>`` as status, and those without a request id one made of the request.
    """
    told = T.StructType([PAYLOADS[name] for name in ("request_id", "status", "adjusted", "results")])
    parsed = answers.withColumn("_told", F.from_json("body", told))
    return parsed.select(
        F.coalesce("_told.request_id", F.concat_ws("/", "ticker", "query_date")).alias("request_id"),
        "ticker",
        "query_date",
        F.current_timestamp().alias("fetched_at"),
        F.coalesce("_told.status", F.concat(F.lit("HTTP "), "http_status")).alias("status"),
        F.coalesce("_told.adjusted", F.lit(True)).alias("adjusted"),
        F.when(F.col("http_status") == 200, F.col("_told.results")).alias("results"),
    )


def watchlist_requests(symbols: DataFrame, days: list[str]) -> DataFrame:
    """Every watchlist symbol crossed with the requested days (a short list)."""
    day_array = F.array(*[F.lit(d).cast("date") for d in days])
    return symbols.select("ticker", F.explode(day_array).alias("query_date"))
