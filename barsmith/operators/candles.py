"""Current bars after corrections, longer candles built from them, and market breadth.

A vendor resends bars to correct them, and batches get loaded twice.  The newest version of a
bar counts; everything here that adds up volumes or prices starts from those versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.grid import hhmm_of_minute, minute_of_day
from barsmith.operators.indicators import PRICE_COLUMNS, SERIES_KEY, rolling_indicators
from barsmith.operators.reports import spread_over_grid

CANDLE_MINUTES = 5
SAME = 1e-9  # part of the close by which it may differ from its average and still count as equal


def apply_corrections(stored: DataFrame) -> DataFrame:
    """One row per (ticker, session_date, time): the version received last, whole, and how many versions there are.

    Versions received at once are told apart by the greatest open, high, low, close and volume
    (null lowest, NaN highest).  Exact repeats are one version; they are combined before
    the shuffle on the bar's key, so a flood of them never meets in one task.
    """
    key, rest = [*SERIES_KEY, "time"], ["received_at", *PRICE_COLUMNS, "volume"]
    versions = stored.select(*key, *rest).distinct()
    newest = versions.groupBy(*key).agg(F.max(F.struct(*rest)).alias("_newest"), F.count(F.lit(1)).alias("versions"))
    return newest.select(*key, *[F.col(f"_newest.{c}").alias(c) for c in [*PRICE_COLUMNS, "volume", "received_at"]], "versions")


def resample_bars(stored: DataFrame, minutes: int = CANDLE_MINUTES) -> DataFrame:
    """Candles of ``minutes`` minutes from the corrected bars, counted from midnight.

    Null and NaN prices are skipped; bars whose time is no clock time are left out.
    """
    if minutes < 1:
        raise ValueError("a candle lasts at least 1 minute")
    clock = F.col("time").between(0, 2359) & (F.col("time") % 100 <= 59)
    prices = {c: F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in PRICE_COLUMNS}
    bars = apply_corrections(stored).where(clock).select(*SERIES_KEY, minute_of_day(F.col("time")).alias("_m"), *prices.values(), "volume")
    start = F.col("_m") - F.col("_m") % minutes

    def at(price: str) -> Column:
        return F.when(F.col(price).isNotNull(), F.col("_m"))

    return bars.groupBy(*SERIES_KEY, hhmm_of_minute(start).cast("int").alias("time")).agg(
        F.min_by("open", at("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", at("close")).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def market_breadth_by_minute(bars: DataFrame) -> DataFrame:
    """How many tickers stand above, below and at their 21-bar average in every grid minute.

    A ticker without a bar in a minute takes part with its latest close and average.
    """
    latest = rolling_indicators(bars).where(F.col("_minute_rank") == 1)
    level = (F.abs(F.col("close") - F.col("sma")) <= SAME * F.abs("close")) & ~F.isnan("close")
    side = F.when(level, 0).when(F.col("close") > F.col("sma"), 1).otherwise(-1)
    known = F.col("close").isNotNull() & F.col("sma").isNotNull()
    dense = spread_over_grid(latest.withColumn("_side", F.when(known, side)), ["_side"]).where(F.col("_side").isNotNull())
    return dense.groupBy("session_date", "time").agg(
        F.count_if(F.col("_side") == 1).alias("above"),
        F.count_if(F.col("_side") == -1).alias("below"),
        F.count_if(F.col("_side") == 0).alias("level"),
    )
