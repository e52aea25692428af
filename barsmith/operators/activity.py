"""Which tickers trade in which minute: from stored bars and from snapshots.

All of these are aggregations with map-side partial aggregation, so a minute
or ticker holding a large share of rows is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.grid import MIDDAY_END, MIDDAY_START, in_minute_range, on_grid, valid_hhmm
from barsmith.functions.times import MARKET_TZ, minute_floor_from_micros, minute_floor_from_nanos, wall_instant


def active_tickers_by_minute(
    bars: DataFrame, start: int = MIDDAY_START, end: int = MIDDAY_END
) -> DataFrame:
    """Distinct (session_date, time, ticker) with a bar in [start, end); prices play no part."""
    return (
        bars.where(in_minute_range(start, end, "time"))
        .select("session_date", "time", "ticker")
        .distinct()
    )


def active_ticker_counts(bars: DataFrame) -> DataFrame:
    """Per grid minute: distinct tickers with a bar and bars counted with repeats."""
    return (
        bars.where(on_grid("time"))
        .groupBy("session_date", "time")
        .agg(F.countDistinct("ticker").alias("tickers"), F.count(F.lit(1)).alias("bars"))
    )


def approx_active_ticker_counts(bars: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per grid minute, a HyperLogLog++ estimate of the distinct tickers.

    The sketch is merged map-side and its size does not grow with the number
    of tickers, so this suits markets too wide to count exactly.
    """
    return (
        bars.where(on_grid("time"))
        .groupBy("session_date", "time")
        .agg(F.approx_count_distinct("ticker", rsd=relative_sd).alias("approx_tickers"))
    )


def snapshot_entries(snapshots: DataFrame) -> DataFrame:
    """One row per ticker entry of every snapshot page."""
    return snapshots.select(
        "snapshot_id", "taken_at", F.inline(F.col("tickers"))
    )


def snapshot_active_entries(snapshots: DataFrame) -> DataFrame:
    """(snapshot_minute, ticker) of every entry updated in the UTC minute its snapshot was taken.

    Row-wise, so it serves batch and streaming frames; repeats are kept.
    """
    entries = snapshot_entries(snapshots).withColumn("_taken_us", F.unix_micros(F.col("taken_at")))
    taken_minute = minute_floor_from_micros("_taken_us")
    active = entries.where((F.col("updated") > 0) & (minute_floor_from_nanos("updated") == taken_minute))
    return active.select(F.timestamp_seconds(taken_minute * 60).alias("snapshot_minute"), "ticker")


def snapshot_active_tickers(snapshots: DataFrame) -> DataFrame:
    """Distinct (snapshot_minute, ticker) updated in the UTC minute each snapshot was taken."""
    return snapshot_active_entries(snapshots).distinct()


def snapshot_vs_bar_activity(snapshots: DataFrame, bars: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Per snapshot minute: tickers active in snapshots, with stored bars, and in both.

    Bars are reduced to distinct (minute, ticker) pairs, kept only for the
    snapshot minutes (a semi join that Spark broadcasts only when the minute
    list is measured small), then both sides are tagged and counted in one
    aggregation instead of a full outer join.
    """
    snap = snapshot_active_tickers(snapshots)
    minutes = snap.select("snapshot_minute").distinct()
    bar_pairs = (
        bars.where(valid_hhmm("time"))
        .select(wall_instant(F.col("session_date"), F.col("time"), tz).alias("snapshot_minute"), "ticker")
        .distinct()
        .join(minutes, "snapshot_minute", "left_semi")
    )
    tagged = snap.select("snapshot_minute", "ticker", F.lit(1).alias("s"), F.lit(0).alias("b")).unionByName(
        bar_pairs.select("snapshot_minute", "ticker", F.lit(0).alias("s"), F.lit(1).alias("b"))
    )
    per_ticker = tagged.groupBy("snapshot_minute", "ticker").agg(
        F.max("s").alias("s"), F.max("b").alias("b")
    )
    return per_ticker.groupBy("snapshot_minute").agg(
        F.sum("s").cast("long").alias("snapshot_tickers"),
        F.sum("b").cast("long").alias("bar_tickers"),
        F.sum(F.col("s") * F.col("b")).cast("long").alias("both"),
    )
