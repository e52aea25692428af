"""Runnable jobs: each reads the source tables under ``root`` and returns its result.

Every job takes ``(spark, root)``, where ``root`` is a folder holding the
source tables as ``<name>.parquet``; further parameters have defaults.  Jobs that publish tables or files write
them to the given ``folder`` where they take one, or else to a fresh one under the session's shared work folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.times import hhmm_to_epoch_ms
from barsmith.operators import activity, asof, backtest, candles, indicators, quality, rankings, reports, volume
from barsmith.operators.feeds import merge_bar_feeds as merge_feeds
from barsmith.plans import daily, publish, repair, session_tables, sinks
from barsmith.schemas import BARS, ENRICHED, STORED_BARS
from barsmith.session import run_folder
from barsmith.sources import csv_bars, fetch, payloads, snapshots, tables, watchlist
from barsmith.streaming.enrich import kept_bars

# Defaults for the parameterised jobs.
AS_OF_MINUTE = 1100
SESSION_DATE = "2025-10-17"
BACKFILL_FIRST = "2025-10-15"
BACKFILL_LAST = "2025-10-21"
LOOKUP_MINUTE = 1000
SWEEP_PAIRS = [(9, 8), (21, 20), (50, 49)]
TOP_K = 10


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_bars(spark, root)


def _symbols(spark: SparkSession, root: str) -> DataFrame:
    return watchlist.scan_watchlist(tables.read_watchlist_lines(spark, root))


# Indicators ---------------------------------------------------------------


def enrich_series(spark: SparkSession, root: str) -> DataFrame:
    """Grid bars with their 21-bar SMA and 20-bar range ratio."""
    return indicators.enrich_series(_bars(spark, root))


def enrich_series_continuous(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment whose windows reach back into earlier sessions of a ticker."""
    return indicators.enrich_series_continuous(_bars(spark, root))


def indicator_window_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment for several (SMA, ratio) window lengths side by side."""
    return indicators.indicator_window_sweep(_bars(spark, root), SWEEP_PAIRS)


def sma_as_of(spark: SparkSession, root: str, minute: int = AS_OF_MINUTE) -> DataFrame:
    """Each ticker-session's 21-bar SMA as of ``minute``."""
    return asof.sma_as_of(_bars(spark, root), minute)


def range_ratio_as_of(spark: SparkSession, root: str, minute: int = AS_OF_MINUTE) -> DataFrame:
    """Range ratio at ``minute`` of the tickers that traded in it."""
    return asof.range_ratio_as_of(_bars(spark, root), minute)


def enrich_as_of(spark: SparkSession, root: str, minute: int = AS_OF_MINUTE) -> DataFrame:
    """Enriched rows of the bars at ``minute``, from bars up to it only."""
    return asof.enrich_as_of(_bars(spark, root), minute)


def range_ratio_all_as_of(spark: SparkSession, root: str, minute: int = AS_OF_MINUTE) -> DataFrame:
    """Range ratio of each ticker-session's newest bar up to ``minute``."""
    return asof.range_ratio_all_as_of(_bars(spark, root), minute)


def session_close_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker-session's enriched rows at its last emitted minute."""
    return rankings.session_close_indicators(indicators.enrich_series(_bars(spark, root)))


def top_range_ratio_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per grid minute, the bars with the ten largest range ratios (ties kept)."""
    return rankings.top_range_ratio_by_minute(indicators.enrich_series(_bars(spark, root)), TOP_K)


def range_ratio_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile ratio per session."""
    return rankings.range_ratio_quantiles(indicators.enrich_series(_bars(spark, root)))


def first_n_bars(spark: SparkSession, root: str) -> DataFrame:
    """The first bars of each ticker-session up to the vendor page size."""
    return rankings.first_n_bars(tables.read_minute_bars(spark, root))


def enrich_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment over stored, uploaded-CSV and vendor-payload bars together."""
    stored = _bars(spark, root)
    uploaded = csv_bars.load_bars_csv(tables.read_csv_lines(spark, root))
    vendor = payloads.ingest_day_payloads(
        tables.read_payloads(spark, root), _symbols(spark, root), tz="America/New_York"
    )
    return indicators.enrich_series(stored.unionByName(uploaded).unionByName(vendor))


# Reports ------------------------------------------------------------------


def sma_report(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Dense daily SMA report, written as one text report per session under ``sma/`` and read back.

    A second run into the same ``folder`` replaces the reports of its sessions.
    """
    out = folder or run_folder(spark, "reports")
    publish.write_report(reports.sma_report(_bars(spark, root), by_time=True), out, "sma", by_time=True)
    return publish.read_report(spark, out, "sma")


def range_ratio_report(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Sparse daily range-ratio report, written as one text report per session under ``rr/`` and read back.

    A second run into the same ``folder`` replaces the reports of its sessions.
    """
    out = folder or run_folder(spark, "reports")
    publish.write_report(reports.range_ratio_report(_bars(spark, root), by_time=True), out, "rr", by_time=True)
    return publish.read_report(spark, out, "rr")


def carry_forward_close(spark: SparkSession, root: str) -> DataFrame:
    """Dense minute grid carrying each ticker's latest close forward."""
    return reports.carry_forward_close(_bars(spark, root))


def write_reports(spark: SparkSession, root: str) -> DataFrame:
    """Both reports written as per-session text files and read back."""
    out = run_folder(spark, "reports")
    with publish.stored_windows(_bars(spark, root)) as rolled:
        sma_ranges, ratio_ranges = reports.time_ranges(rolled)
        averages = reports.sma_report_from_rolled(rolled, by_time=True, ranges=sma_ranges)
        ratios = reports.range_ratio_report_from_enriched(indicators.enriched_rows(rolled), by_time=True, ranges=ratio_ranges)
        publish.write_reports(averages, ratios, out, by_time=True)
    return publish.read_reports(spark, out)


# Corrected bars -------------------------------------------------------------


def apply_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every stored bar and its number of versions."""
    return candles.apply_corrections(tables.read_minute_bars(spark, root))


def resample_bars(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute candles of the corrected bars."""
    return candles.resample_bars(tables.read_minute_bars(spark, root))


def market_breadth_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per grid minute, tickers above, below and at their moving average."""
    return candles.market_breadth_by_minute(_bars(spark, root))


def backtest_sma_cross(spark: SparkSession, root: str) -> DataFrame:
    """Every trade of holding a ticker while it closes above its moving average."""
    return backtest.backtest_sma_cross(tables.read_minute_bars(spark, root))


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per stock and session, the average length that did best before, and what it gained then."""
    return backtest.walk_forward_backtest(tables.read_minute_bars(spark, root))


def relative_volume(spark: SparkSession, root: str) -> DataFrame:
    """Volume so far against what is usual by the same minute, for every grid bar."""
    return volume.relative_volume(tables.read_minute_bars(spark, root))


def merge_bar_feeds(spark: SparkSession, root: str, trust: str = "stored,payload,csv", folder: str = "") -> DataFrame:
    """Stored bars, vendor payloads and uploaded CSV files as one bar table, which is written and read back.

    ``trust`` lists the feeds from the most trusted on.
    """
    vendor = payloads.ingest_day_payloads(tables.read_payloads(spark, root), _symbols(spark, root), tz="America/New_York")
    feeds = {
        "stored": candles.apply_corrections(tables.read_minute_bars(spark, root)),
        "payload": vendor.where("session_date IS NOT NULL AND time IS NOT NULL"),
        "csv": csv_bars.load_bars_csv(tables.read_csv_lines(spark, root)),
    }
    out = folder or run_folder(spark, "merged_bars")
    merged = merge_feeds({name: feeds[name] for name in trust.split(",")})
    sinks.replace_sessions(merged.hint("rebalance", F.col("session_date")), out, merged.schema)
    return sinks.read_table(spark, out, merged.schema)


# Activity -----------------------------------------------------------------


def active_tickers_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Midday active tickers, appended to the active-ticker table and read back."""
    out = run_folder(spark, "active_tickers")
    rows = activity.active_tickers_by_minute(_bars(spark, root))
    schema = rows.schema
    sinks.append(rows, out, schema, ["session_date"])
    return sinks.read_table(spark, out, schema).select("session_date", "time", "ticker")


def active_ticker_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tickers and bars per grid minute."""
    return activity.active_ticker_counts(_bars(spark, root))


def approx_active_ticker_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct ticker count per grid minute."""
    return activity.approx_active_ticker_counts(_bars(spark, root))


def snapshot_active_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot-active tickers, appended to the active-ticker table and read back."""
    out = run_folder(spark, "snapshot_active")
    rows = activity.snapshot_active_tickers(tables.read_snapshots(spark, root))
    rows = rows.withColumn("snapshot_date", F.to_date("snapshot_minute"))
    schema = rows.schema
    sinks.append(rows, out, schema, ["snapshot_date"])
    return sinks.read_table(spark, out, schema).select("snapshot_minute", "ticker")


def snapshot_vs_bar_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot minute, active tickers by snapshots, by bars and by both."""
    return activity.snapshot_vs_bar_activity(tables.read_snapshots(spark, root), _bars(spark, root))


# Quality ------------------------------------------------------------------


def bar_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker-session counts of repeats, crossed bars, nulls, bad minutes and late bars."""
    return quality.bar_quality_audit(tables.read_minute_bars(spark, root))


def validate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Split stored bars into clean and quarantined tables; return the quarantine."""
    out = run_folder(spark, "validated")
    judged = quality.judge_bars(tables.read_minute_bars(spark, root))
    clean_loc, quarantine_loc = os.path.join(out, "clean"), os.path.join(out, "quarantine")
    quarantine_schema = judged.schema
    sinks.append(judged.where(F.col("reason").isNull()).drop("reason"), clean_loc, STORED_BARS)
    sinks.append(judged.where(F.col("reason").isNotNull()), quarantine_loc, quarantine_schema)
    counts = quality.reason_counts(sinks.read_table(spark, quarantine_loc, quarantine_schema))
    counts = counts.unionByName(
        sinks.read_table(spark, clean_loc, STORED_BARS).agg(F.lit("clean").alias("reason"), F.count(F.lit(1)).alias("rows"))
    ).withColumn("checked_on", F.current_date())
    sinks.append(counts, os.path.join(out, "reason_counts"), counts.schema, ["checked_on"])
    return sinks.read_table(spark, quarantine_loc, quarantine_schema).select(*[f.name for f in quarantine_schema.fields])


def late_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars that arrived more than ten minutes after their minute ended."""
    return quality.late_bars(tables.read_minute_bars(spark, root))


def session_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker-session grid coverage and longest silence."""
    return quality.session_coverage(_bars(spark, root))


def watchlist_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Listed symbols without bars and traded symbols not listed."""
    return quality.watchlist_coverage(_symbols(spark, root), _bars(spark, root))


# Sources ------------------------------------------------------------------


def scan_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """The clean set of watchlist symbols."""
    return _symbols(spark, root)


def flatten_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every vendor payload element as one row, unfiltered."""
    return payloads.flatten_payloads(tables.read_payloads(spark, root))


def ingest_day_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Daily payload load, written to the raw bar table (rerun-safe) and read back."""
    out = run_folder(spark, "raw_bars")
    bars = payloads.ingest_day_payloads(tables.read_payloads(spark, root), _symbols(spark, root))
    sinks.replace_sessions(bars, out, BARS)
    return sinks.read_table(spark, out, BARS)


def fetch_day_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars from the recorded web-service answers for listed symbols; payloads and bars are stored on the way."""
    out = run_folder(spark, "fetched")
    symbols = _symbols(spark, root)
    answers = tables.read_answers(spark, root).join(symbols, "ticker", "left_semi")
    fetched = daily.keep_payloads(fetch.payloads_of_answers(answers), os.path.join(out, "payloads"))
    bars = payloads.ingest_day_payloads(fetched, symbols, tz="America/New_York")
    sinks.replace_sessions(bars, os.path.join(out, "raw_bars"), BARS)
    return sinks.read_table(spark, os.path.join(out, "raw_bars"), BARS)


def payload_triage(spark: SparkSession, root: str) -> DataFrame:
    """For every vendor response, whether the daily load uses it and why not."""
    return payloads.payload_triage(tables.read_payloads(spark, root), _symbols(spark, root))


def lookup_minute_bars(spark: SparkSession, root: str, date: str = SESSION_DATE, minute: int = LOOKUP_MINUTE) -> DataFrame:
    """Each listed symbol's payload bar at one local minute of one day."""
    return payloads.lookup_minute_bars(
        tables.read_payloads(spark, root), _symbols(spark, root), date, minute
    )


def epoch_to_local_hhmm(spark: SparkSession, root: str) -> DataFrame:
    """Every payload element's start as four-digit New York HHMM text."""
    return payloads.epoch_to_local_hhmm(tables.read_payloads(spark, root))


def utc_date_rollover_bars(spark: SparkSession, root: str) -> DataFrame:
    """Payload elements whose UTC date differs from the requested day."""
    return payloads.utc_date_rollover_bars(tables.read_payloads(spark, root))


def reconcile_payloads_with_stored(spark: SparkSession, root: str) -> DataFrame:
    """Minute-by-minute comparison of payload bars with stored bars."""
    return payloads.reconcile_payloads_with_stored(tables.read_payloads(spark, root), _bars(spark, root))


def hhmm_to_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Epoch milliseconds of every stored (session date, HHMM) in New York time."""
    pairs = _bars(spark, root).select("session_date", "time").distinct()
    return pairs.select("session_date", "time", hhmm_to_epoch_ms(F.col("session_date"), F.col("time")).alias("epoch_ms"))


def load_bars_csv(spark: SparkSession, root: str) -> DataFrame:
    """CSV upload load: rejected files recorded, accepted bars appended, bars read back."""
    out = run_folder(spark, "csv_load")
    lines = tables.read_csv_lines(spark, root)
    rejected = csv_bars.csv_rejected_files(lines).withColumn("load_date", F.current_date())
    sinks.append(rejected, os.path.join(out, "rejected_files"), rejected.schema, ["load_date"])
    sinks.append(csv_bars.load_bars_csv(lines), os.path.join(out, "raw_bars"), BARS)
    return sinks.read_table(spark, os.path.join(out, "raw_bars"), BARS)


def csv_rejected_files(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded CSV files the load rejects, with the first bad line and reason."""
    return csv_bars.csv_rejected_files(tables.read_csv_lines(spark, root))


def ingest_active_bars(spark: SparkSession, root: str) -> DataFrame:
    """Payload bars of snapshot-active tickers, appended to the raw table and read back."""
    out = run_folder(spark, "active_bars")
    rows = snapshots.ingest_active_bars(tables.read_snapshots(spark, root), tables.read_payloads(spark, root))
    schema = rows.schema
    sinks.append(rows, out, schema)
    return sinks.read_table(spark, out, schema).select(*[f.name for f in schema.fields])


# Published outputs and whole runs ----------------------------------------


def write_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Listed symbols' enriched rows published per (session, symbol) and read back."""
    out = run_folder(spark, "per_ticker")
    publish.write_per_ticker(indicators.enrich_series(_bars(spark, root)), _symbols(spark, root), out)
    return publish.read_per_ticker(spark, out)


def ticker_history(spark: SparkSession, root: str, symbol: str = "") -> DataFrame:
    """History of ``symbol``, or else of the first listed one (in text order) that has bars."""
    out = run_folder(spark, "per_ticker")
    symbols = _symbols(spark, root)
    bars = _bars(spark, root)
    publish.write_per_ticker(indicators.enrich_series(bars), symbols, out)
    if symbol:
        return publish.ticker_history(spark, out, symbol)
    traded = symbols.join(bars.select("ticker").distinct(), "ticker", "left_semi")
    first = traded.agg(F.min("ticker")).first()[0]
    return publish.ticker_history(spark, out, first if first is not None else "")


def named_session_tables(spark: SparkSession, root: str, raw: str = "", enriched: str = "", active: str = "") -> DataFrame:
    """Load all sessions into three tables that users query by name, and count what each session holds there.

    ``raw`` holds the stored bars, ``enriched`` the bars with indicators and ``active`` the tickers by midday minute.  Tables that
    don't exist are created; sessions loaded again are replaced and others stay.  To prove that, the load
    runs twice.  Names not given are made from the source folder, so that different sources don't mix.
    """
    bars = _bars(spark, root)
    sessions = bars.select("session_date").distinct()
    own = hashlib.sha256(root.encode()).hexdigest()[:12]
    rows = {"raw": bars, "enriched": indicators.enrich_series(bars), "active": activity.active_tickers_by_minute(bars)}
    names = {"raw": raw or f"raw_bars_{own}", "enriched": enriched or f"enriched_bars_{own}", "active": active or f"active_tickers_{own}"}
    for role, found in [*rows.items()] * 2:
        location = session_tables.open_named(spark, names[role], found.schema)
        session_tables.replace(found, location, found.schema, sessions)
    counts = []
    for role, name in names.items():
        symbol = "stock" if role == "enriched" else "ticker"
        counts.append(spark.table(name).groupBy("session_date").agg(F.count("*").alias("rows"), F.count_distinct(symbol).alias("tickers")).select(F.lit(role).alias("role"), "session_date", "rows", "tickers"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def repair_late_sessions(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Complete the enriched table that a stream published in ``folder``, and list the minutes of every repaired series.

    Without a folder, the job first publishes what the stream would have given for the stored bars.
    """
    bars = tables.read_minute_bars(spark, root)
    if not folder:
        folder = run_folder(spark, "published")
        session_tables.replace(indicators.enrich_series(kept_bars(bars)), folder, ENRICHED)
    return repair.repair_late_sessions(bars, folder)


def daily_session_run(spark: SparkSession, root: str, date: str = SESSION_DATE, folder: str = "", zone: str = "UTC") -> DataFrame:
    """The daily job for one session, returning the enriched rows it published.

    ``folder`` keeps the published tables; a second run there replaces the session.
    """
    return daily.daily_session_run(
        spark,
        tables.read_payloads(spark, root),
        tables.read_watchlist_lines(spark, root),
        date,
        folder or run_folder(spark, "daily"),
        zone,
    )


def backfill_sessions(
    spark: SparkSession, root: str, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST, folder: str = "", zone: str = "UTC"
) -> DataFrame:
    """The daily job over a date range, returning the enriched rows.

    ``folder`` keeps the published tables; after a stop, a run with the same folder goes on where it ended.
    """
    return daily.backfill_sessions(
        spark,
        tables.read_payloads(spark, root),
        tables.read_watchlist_lines(spark, root),
        first,
        last,
        folder or run_folder(spark, "backfill"),
        zone,
    )


