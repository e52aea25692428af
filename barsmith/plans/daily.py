"""The daily job: ingest one session's payloads, enrich, publish, report.

Each step writes a table and the next step reads that table back, so lineage
is cut at every sink and a lost executor costs at most one step's recompute.
The indicator windows are computed once and stored for all outputs.  Every write replaces session D, which makes a rerun
idempotent and leaves other sessions untouched; the bar tables switch to the new session in one step.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.operators.indicators import enriched_rows
from barsmith.operators.reports import range_ratio_report_from_enriched, sma_report_from_rolled
from barsmith.plans import session_tables, sinks
from barsmith.plans.publish import stored_windows, write_per_ticker, write_reports
from barsmith.schemas import BARS, ENRICHED, ENRICHED_COLUMNS, PAYLOADS
from barsmith.sources.payloads import ingest_day_payloads
from barsmith.sources.watchlist import scan_watchlist

PROGRESS = T.StructType(
    [
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("session_date", T.DateType()),
    ]
)


@dataclass(frozen=True)
class Layout:
    """Where the daily job keeps its tables under one root folder."""

    root: str

    @property
    def raw(self) -> str:
        return os.path.join(self.root, "raw_bars")

    @property
    def enriched(self) -> str:
        return os.path.join(self.root, "enriched")

    @property
    def per_ticker(self) -> str:
        return os.path.join(self.root, "per_ticker")

    @property
    def reports(self) -> str:
        return os.path.join(self.root, "reports")

    @property
    def progress(self) -> str:
        return os.path.join(self.root, "finished_sessions")

    @property
    def staged_payloads(self) -> str:
        return os.path.join(self.root, "staged_payloads")


def keep_payloads(payloads: DataFrame, location: str) -> DataFrame:
    """Store fetched payloads, replacing the days they were requested for, and read the table back.

    A fetch that isn't stored asks the vendor again each time Spark evaluates it.
    """
    sinks.replace_sessions(payloads, location, PAYLOADS, ["query_date"])
    return sinks.read_table(payloads.sparkSession, location, PAYLOADS)


def day_bars(payloads: DataFrame, symbols: DataFrame, session_date: str, tz: str = "UTC") -> DataFrame:
    """Bars of session D from payloads requested for D; bars of other days are left out."""
    of_day = payloads.where(F.col("query_date") == F.lit(session_date).cast("date"))
    bars = ingest_day_payloads(of_day, symbols, tz)
    return bars.where(F.col("session_date") == F.lit(session_date).cast("date"))


def reload_session(bars: DataFrame, raw_location: str, session_date: str) -> None:
    """Replace session D of the raw bar table with ``bars``, in one step and even with none; other days stay."""
    day = one_session(bars.sparkSession, session_date)
    session_tables.replace(bars.where(F.col("session_date") == F.lit(session_date).cast("date")), raw_location, BARS, day)


def one_session(spark: SparkSession, session_date: str) -> DataFrame:
    return spark.range(1).select(F.lit(session_date).cast("date").alias("session_date"))


def daily_session_run(
    spark: SparkSession,
    payloads: DataFrame,
    watchlist_lines: DataFrame,
    session_date: str,
    root: str,
    tz: str = "UTC",
) -> DataFrame:
    """Run session D end to end and return its enriched rows as published."""
    layout = Layout(root)
    day = F.col("session_date") == F.lit(session_date).cast("date")
    symbols = scan_watchlist(watchlist_lines)

    bars = day_bars(payloads, symbols, session_date, tz)
    reload_session(bars, layout.raw, session_date)
    raw_day = session_tables.read(spark, layout.raw, BARS).where(day)

    with stored_windows(raw_day) as rolled:
        session_tables.replace(enriched_rows(rolled), layout.enriched, ENRICHED, one_session(spark, session_date))
        published = session_tables.read(spark, layout.enriched, ENRICHED).where(day).select(*ENRICHED_COLUMNS)
        write_per_ticker(published, symbols, layout.per_ticker, session_date)
        write_reports(sma_report_from_rolled(rolled, by_time=True), range_ratio_report_from_enriched(published, by_time=True), layout.reports, session_date, by_time=True)
    return published


def finished_sessions(spark: SparkSession, layout: Layout) -> set[dt.date]:
    """Sessions recorded as finished by earlier runs (a handful of dates)."""
    if not sinks.path_exists(spark, layout.progress):
        return set()
    rows = sinks.read_table(spark, layout.progress, PROGRESS).select("session_date").distinct().collect()
    return {r.session_date for r in rows}


def record_finished(spark: SparkSession, layout: Layout, session_date: dt.date) -> None:
    row = spark.createDataFrame(
        [(dt.datetime.now(dt.timezone.utc), session_date)], PROGRESS
    )
    sinks.append(row, layout.progress, PROGRESS)


def backfill_sessions(
    spark: SparkSession,
    payloads: DataFrame,
    watchlist_lines: DataFrame,
    first: str,
    last: str,
    root: str,
    tz: str = "UTC",
) -> DataFrame:
    """Run the daily job for every requested day in [first, last], oldest first.

    A day is recorded as finished only after all its outputs are written; a
    restart skips recorded days and redoes an interrupted one, whose writes
    replace rather than add.
    """
    layout = Layout(root)
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    in_range = (F.col("query_date") >= lo) & (F.col("query_date") <= hi)
    done = finished_sessions(spark, layout)
    # The range's payloads are staged once, partitioned by requested day, so each
    # day's run reads only its own partition instead of scanning every payload.
    pending = payloads.where(in_range & ~F.col("query_date").isin(sorted(done)))
    sinks.replace_sessions(pending, layout.staged_payloads, PAYLOADS, ["query_date"])
    if sinks.path_exists(spark, layout.staged_payloads):
        staged = sinks.read_table(spark, layout.staged_payloads, PAYLOADS)
    else:
        staged = spark.createDataFrame([], PAYLOADS)
    # One row per requested day: a short list of dates, not data.
    days = [r.query_date for r in staged.where(in_range).select("query_date").distinct().orderBy("query_date").collect()]
    for day in days:
        if day in done:
            continue
        daily_session_run(spark, staged, watchlist_lines, day.isoformat(), root, tz)
        record_finished(spark, layout, day)
    if not sinks.path_exists(spark, layout.enriched):
        return spark.createDataFrame([], ENRICHED)
    out = session_tables.read(spark, layout.enriched, ENRICHED)
    return out.where((F.col("session_date") >= lo) & (F.col("session_date") <= hi)).select(*ENRICHED_COLUMNS)
