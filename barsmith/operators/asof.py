"""Indicator snapshots at one given minute T.

Each takes the newest bars at or before T per ``(ticker, session_date)`` with
a per-key top-k (planned as a partial ``WindowGroupLimit`` before the shuffle,
so at most k bars per key leave each map task), then aggregates over that
small window.  The time filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.indicators import (
    PRICE_COLUMNS,
    RATIO_BARS,
    SERIES_KEY,
    SMA_BARS,
    close_sum,
    guarded_ratio,
    mean_from_sum,
    sound_close,
)
from barsmith.schemas import ENRICHED_COLUMNS

_RECENCY = "_recency"


def _newest_first() -> list[Column]:
    """Reverse series order: newest minute first, then prices, nulls last."""
    return [F.col("time").desc()] + [F.col(c).desc_nulls_last() for c in PRICE_COLUMNS]


def last_bars(bars: DataFrame, as_of: int, n: int) -> DataFrame:
    """The newest ``n`` bars with time <= ``as_of`` of every key, with ``_recency`` (1 = newest)."""
    w = Window.partitionBy(*SERIES_KEY).orderBy(*_newest_first())
    return (
        bars.where(F.col("time") <= F.lit(as_of))
        .withColumn(_RECENCY, F.row_number().over(w))
        .where(F.col(_RECENCY) <= n)
    )


def sma_as_of(bars: DataFrame, as_of: int, sma_bars: int = SMA_BARS) -> DataFrame:
    """Mean close of each key's newest ``sma_bars`` bars up to T; no row when all closes are null."""
    recent = last_bars(bars, as_of, sma_bars)
    out = recent.groupBy(*SERIES_KEY).agg(
        mean_from_sum(close_sum(F.sum), F.count(sound_close())).alias("sma21")
    )
    return out.where(F.col("sma21").isNotNull()).select("ticker", "session_date", "sma21")


def _with_span(recent: DataFrame, ratio_bars: int) -> DataFrame:
    whole = Window.partitionBy(*SERIES_KEY)
    in_ratio = F.col(_RECENCY) <= ratio_bars
    return recent.select(
        "*",
        F.max(F.when(in_ratio, F.col("high"))).over(whole).alias("highest_high"),
        F.min(F.when(in_ratio, F.col("low"))).over(whole).alias("lowest_low"),
        F.max("time").over(whole).alias("_newest_time"),
    )


def range_ratio_as_of(bars: DataFrame, as_of: int, ratio_bars: int = RATIO_BARS) -> DataFrame:
    """Range ratio at T for keys with a bar at exactly T, one row per bar at T.

    A key is active at T exactly when its newest bar up to T is at T, so the
    activity test needs no join.
    """
    recent = _with_span(last_bars(bars, as_of, ratio_bars), ratio_bars)
    at_t = recent.where(F.col("time") == F.lit(as_of))
    bar_range = F.col("high") - F.col("low")
    return at_t.select(
        "ticker",
        "session_date",
        bar_range.alias("bar_range"),
        "highest_high",
        "lowest_low",
        guarded_ratio(bar_range, F.col("highest_high") - F.col("lowest_low")).alias("rangeratio21"),
    )


def range_ratio_all_as_of(bars: DataFrame, as_of: int, ratio_bars: int = RATIO_BARS) -> DataFrame:
    """Range ratio of each key's newest bars up to T, traded at T or not."""
    recent = _with_span(last_bars(bars, as_of, ratio_bars), ratio_bars)
    newest = recent.where(F.col("time") == F.col("_newest_time"))
    return newest.select(
        "ticker",
        "session_date",
        "time",
        guarded_ratio(
            F.col("high") - F.col("low"), F.col("highest_high") - F.col("lowest_low")
        ).alias("rangeratio21"),
    )


def enrich_as_of(
    bars: DataFrame, as_of: int, sma_bars: int = SMA_BARS, ratio_bars: int = RATIO_BARS
) -> DataFrame:
    """Enriched rows for the bars at minute T, from the bars up to T only."""
    recent = last_bars(bars, as_of, max(sma_bars, ratio_bars))
    whole = Window.partitionBy(*SERIES_KEY)
    in_sma = F.col(_RECENCY) <= sma_bars
    in_ratio = F.col(_RECENCY) <= ratio_bars
    total = close_sum(lambda c: F.sum(F.when(in_sma, c)).over(whole))
    count = F.count(F.when(in_sma, sound_close())).over(whole)
    hh = F.max(F.when(in_ratio, F.col("high"))).over(whole)
    ll = F.min(F.when(in_ratio, F.col("low"))).over(whole)
    out = recent.select(
        "*",
        mean_from_sum(total, count).alias("sma21"),
        guarded_ratio(F.col("high") - F.col("low"), hh - ll).alias("rangeratio21"),
    )
    emitted = out.where((F.col("time") == F.lit(as_of)) & in_ratio)
    return emitted.withColumnRenamed("ticker", "stock").select(*ENRICHED_COLUMNS)
