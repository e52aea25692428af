"""Trades that follow the moving average: in while a ticker closes above it, out when it closes below.

The length of the average can be chosen anew for every session, from what each length gained before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.grid import on_grid
from barsmith.operators.candles import SAME, apply_corrections
from barsmith.operators.indicators import PRICE_COLUMNS, SERIES_KEY, SMA_BARS, enrich_series

SMA_LENGTHS = (9, 21, 50)
PAST_SESSIONS = 5
TIED = 1e-9  # gains this close to the greatest are as good


def _closes(stored: DataFrame) -> DataFrame:
    """The corrected bars with their closes only: an average needs no other price, so none is shuffled."""
    unused = {c: F.lit(None).cast("double") for c in PRICE_COLUMNS if c != "close"}
    return apply_corrections(stored).select(*SERIES_KEY, "time", "close").withColumns(unused)


def backtest_sma_cross(stored: DataFrame, sma_bars: int = SMA_BARS) -> DataFrame:
    """One row per trade on the corrected bars, each (stock, session_date) traded alone.

    Buys at the first close above the average over ``sma_bars`` bars and sells at the next one below it, or at the
    session's last bar, where nothing is bought.  Bars without a close (null or NaN) or an average take no part.

    Only bars on which the position changes are kept, so no row looks at more than its own session.
    All windows share one shuffle and one sort.
    """
    # Corrected bars have one row per minute, so no minute needs capping first.
    enriched = enrich_series(_closes(stored), sma_bars, cap_before_shuffle=False)
    rows = enriched.where("close IS NOT NULL AND NOT isnan(close) AND sma21 IS NOT NULL").select("stock", "session_date", "time", "close", "sma21")
    session = Window.partitionBy("stock", "session_date").orderBy("time")
    level = F.abs(F.col("close") - F.col("sma21")) <= SAME * F.abs("close")
    sided = rows.select(
        "*",
        F.when(~level, F.col("close") > F.col("sma21")).alias("_above"),
        F.row_number().over(session).alias("_place"),
        F.lead("time").over(session).isNull().alias("_last"),
    )
    # After a close above the average the position is open until one below it.
    held = F.coalesce(F.last("_above", ignorenulls=True).over(session.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    above = F.coalesce("_above", F.lit(False))
    below = F.coalesce(~F.col("_above"), F.lit(False))
    changes = sided.withColumn("_held", held).where((~F.col("_held") & above & ~F.col("_last")) | (F.col("_held") & (below | F.col("_last"))))
    trades = changes.select(
        "stock",
        "session_date",
        F.col("time").alias("entry_time"),
        F.lead("time").over(session).alias("exit_time"),
        F.col("close").alias("entry_price"),
        F.lead("close").over(session).alias("exit_price"),
        (F.lead("_place").over(session) - F.col("_place")).cast("long").alias("bars_held"),
        "_held",
    ).where(~F.col("_held"))
    paid = F.when(F.col("entry_price") != 0, F.col("entry_price"))
    return trades.drop("_held").withColumn("gain", (F.col("exit_price") - F.col("entry_price")) / paid)


def walk_forward_backtest(stored: DataFrame, lengths: Sequence[int] = SMA_LENGTHS, past_sessions: int = PAST_SESSIONS) -> DataFrame:
    """Per stock and session, the length that gained most in the sessions just before, and what it then gained.

    A stock's sessions are the days on which it has a grid bar with a close; the first ``past_sessions`` of them only teach.  The
    smallest of equally good lengths is taken.  Trades without a gain are counted but add nothing.  Only one row per session and
    length crosses sessions, so later sessions never change earlier rows.

    Filters on single bars stay above the corrections, so that sessions and all lengths share one shuffle of the stored bars.
    """
    traded = F.bool_or(on_grid("time") & F.col("close").isNotNull() & ~F.isnan("close"))
    sessions = apply_corrections(stored).groupBy(F.col("ticker").alias("stock"), "session_date").agg(traded.alias("_traded")).where("_traded")
    tried = sessions.select("stock", "session_date", F.explode(F.array(*map(F.lit, lengths))).alias("sma_bars"), F.lit(0).cast("long").alias("trades"), F.lit(0.0).alias("gain"))
    # Trades without a stock or a session date belong to no session.
    known = F.col("stock").isNotNull() & F.col("session_date").isNotNull()
    for n in lengths:
        own = backtest_sma_cross(stored, n).select("stock", "session_date", F.lit(n).alias("sma_bars"), F.when(known, 1).otherwise(0).cast("long").alias("trades"), F.when(known, F.col("gain")).alias("gain"))
        tried = tried.unionByName(own)
    tried = tried.groupBy("stock", "session_date", "sma_bars").agg(F.sum("trades").alias("trades"), F.sum("gain").alias("gain"))
    order = Window.partitionBy("stock", "sma_bars").orderBy("session_date")
    learnt = tried.select("*", F.sum("gain").over(order.rowsBetween(-past_sessions, -1)).alias("past_gain"), F.row_number().over(order).alias("_place"))
    choices = F.array_sort(F.collect_list(F.struct("sma_bars", "past_gain", "trades", "gain")))
    ready = learnt.where(F.col("_place") > past_sessions).groupBy("stock", "session_date").agg(choices.alias("_tried"), F.max("past_gain").alias("_most"))
    taken = F.filter("_tried", lambda t: t["past_gain"] >= F.col("_most") - TIED)[0]
    return ready.select("stock", "session_date", taken.alias("_taken")).select("stock", "session_date", "_taken.*")
