"""Data-quality checks of stored bars: audits, quarantine, lateness, coverage.

Aggregations are staged (row, then minute, then key) so that repeated rows
and busy minutes are combined map-side before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.grid import GRID_END, GRID_START, minute_of_day, on_grid, valid_hhmm
from barsmith.functions.times import MARKET_TZ, minute_end
from barsmith.schemas import STORED_BARS

LATE_AFTER_MINUTES = 10

ALL_COLUMNS = [f.name for f in STORED_BARS.fields]


def _bad_time(t: Column) -> Column:
    return (t % 100 > 59) | (t >= 2400)


def _null_fields(df_cols=("open", "high", "low", "close", "volume")) -> Column:
    out = F.lit(False)
    for c in df_cols:
        out = out | F.col(c).isNull()
    return out


def late_mask(late_after_minutes: int = LATE_AFTER_MINUTES, tz: str = MARKET_TZ) -> Column:
    """True for a bar received more than the allowance after its minute ended."""
    end = minute_end(F.col("session_date"), F.col("time"), tz)
    limit = end + F.expr(f"INTERVAL {int(late_after_minutes)} MINUTES")
    return F.coalesce(F.col("received_at") > limit, F.lit(False)) & ~_bad_time(F.col("time"))


def bar_quality_audit(
    stored: DataFrame, late_after_minutes: int = LATE_AFTER_MINUTES, tz: str = MARKET_TZ
) -> DataFrame:
    """Per (ticker, session_date): counts of repeats, crossed bars, nulls, bad and off-grid minutes, late bars."""
    t = F.col("time")
    flags = {
        "crossed": F.col("high") < F.col("low"),
        "null_fields": _null_fields(),
        "bad_time": _bad_time(t),
        "off_grid": ~_bad_time(t) & ((t < GRID_START) | (t >= GRID_END)),
        "late": late_mask(late_after_minutes, tz),
    }
    # Exact copies collapse first; flags depend only on the row, so they scale by its count.
    distinct_rows = stored.groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    flagged = distinct_rows.select(
        "ticker",
        "session_date",
        "time",
        "_n",
        *[(F.coalesce(c, F.lit(False)).cast("long") * F.col("_n")).alias(k) for k, c in flags.items()],
    )
    per_minute = flagged.groupBy("ticker", "session_date", "time").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(k).alias(k) for k in flags],
    )
    per_key = per_minute.groupBy("ticker", "session_date").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.count(F.when(F.col("distinct_rows") >= 2, True)).alias("repeated_minutes"),
        *[F.sum(k).alias(k) for k in flags],
    )
    return per_key.select(
        "ticker",
        "session_date",
        *[
            F.col(c).cast("long").alias(c)
            for c in ["rows", "repeated_rows", "repeated_minutes", "crossed", "null_fields", "bad_time", "off_grid", "late"]
        ],
    )


def quarantine_reason() -> Column:
    """First broken rule: null price, bad minute, crossed bar; null when clean."""
    prices_null = F.lit(False)
    for c in ("open", "high", "low", "close"):
        prices_null = prices_null | F.col(c).isNull()
    return (
        F.when(prices_null, F.lit("null_price"))
        .when(_bad_time(F.col("time")), F.lit("bad_time"))
        .when(F.col("high") < F.col("low"), F.lit("crossed"))
    )


def judge_bars(stored: DataFrame) -> DataFrame:
    """Every row with ``reason`` (null for clean rows)."""
    return stored.withColumn("reason", quarantine_reason())


def validate_bars(stored: DataFrame) -> DataFrame:
    """Quarantined rows with their reason; clean rows are the rest."""
    return judge_bars(stored).where(F.col("reason").isNotNull())


def reason_counts(judged: DataFrame) -> DataFrame:
    """Rows per quarantine reason (``clean`` for rows that break no rule)."""
    reason = F.coalesce(F.col("reason"), F.lit("clean")).alias("reason")
    return judged.groupBy(reason).agg(F.count(F.lit(1)).alias("rows"))


def clean_bars(stored: DataFrame) -> DataFrame:
    return judge_bars(stored).where(F.col("reason").isNull()).drop("reason")


def late_bars(
    stored: DataFrame, late_after_minutes: int = LATE_AFTER_MINUTES, tz: str = MARKET_TZ
) -> DataFrame:
    """Bars received more than the allowance after their minute ended, with the delay."""
    end = minute_end(F.col("session_date"), F.col("time"), tz)
    late = stored.where(~_bad_time(F.col("time")) & late_mask(late_after_minutes, tz))
    delay = (F.unix_micros(F.col("received_at")) - F.unix_micros(end)) / F.lit(1_000_000.0)
    return late.select("ticker", "session_date", "time", "received_at", delay.alias("delay_seconds"))


def session_coverage(bars: DataFrame) -> DataFrame:
    """Per key: first/last valid time, grid minutes with bars and the longest silence."""
    valid = F.when(valid_hhmm("time"), F.col("time"))
    grid_time = F.when(on_grid("time"), F.col("time"))
    # Distinct minutes per key first (repeats count once), then one ordered pass per key.
    minutes = bars.select("ticker", "session_date", valid.alias("vt"), grid_time.alias("gt")).distinct()
    w = Window.partitionBy("ticker", "session_date").orderBy(F.col("gt").asc_nulls_first())
    gap = minute_of_day(F.lead("gt").over(w)) - minute_of_day(F.col("gt")) - 1
    with_gap = minutes.select("*", gap.alias("_gap"))
    return with_gap.groupBy("ticker", "session_date").agg(
        F.min("vt").alias("first_time"),
        F.max("vt").alias("last_time"),
        F.count("gt").alias("grid_minutes"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap"),
    ).select(
        "ticker",
        "session_date",
        F.col("first_time").cast("int").alias("first_time"),
        F.col("last_time").cast("int").alias("last_time"),
        F.col("grid_minutes").cast("long").alias("grid_minutes"),
        "longest_gap",
    )


def watchlist_coverage(symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Listed symbols and traded tickers, exact match: listed flag and bar count."""
    counts = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"))
    listed = symbols.select("ticker", F.lit(True).alias("listed"))
    joined = listed.join(counts, "ticker", "full_outer")
    return joined.select(
        "ticker",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("bars"), F.lit(0)).cast("long").alias("bars"),
    )
