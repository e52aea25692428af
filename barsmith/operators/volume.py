"""How busy a ticker is, measured against its own past sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.grid import valid_hhmm
from barsmith.operators.candles import apply_corrections
from barsmith.operators.indicators import SERIES_KEY
from barsmith.operators.reports import spread_over_grid

PAST_SESSIONS = 10


def relative_volume(stored: DataFrame, past_sessions: int = PAST_SESSIONS) -> DataFrame:
    """For every corrected grid bar, the session's volume so far against the usual volume by that minute.

    Usual is the mean over the latest ``past_sessions`` earlier sessions in which the ticker has a bar, or over all if there are fewer.  A
    session without bars by that minute counts as 0, and so does a null volume.  ``usual_volume`` is null in a ticker's first
    session, ``relative_volume`` also where the usual volume is 0.

    Each session's running volume is laid on the minute grid, so sessions are compared minute by minute
    and a ticker's history never meets in one task.
    """
    clock = stored.where(valid_hhmm("time"))
    bars = apply_corrections(clock).select(*SERIES_KEY, "time", F.coalesce("volume", F.lit(0)).alias("_volume"))
    running = F.sum("_volume").over(Window.partitionBy(*SERIES_KEY).orderBy("time"))
    dense = spread_over_grid(bars.withColumn("volume_so_far", running), ["volume_so_far"])
    numbered = clock.select(*SERIES_KEY).distinct().withColumn("_session", F.row_number().over(Window.partitionBy("ticker").orderBy("session_date")))
    earlier = Window.partitionBy("ticker", "time").orderBy("_session").rangeBetween(-past_sessions, -1)
    known = dense.join(numbered, SERIES_KEY).withColumn("_before", F.coalesce(F.sum("volume_so_far").over(earlier), F.lit(0)))
    past = F.least(F.col("_session") - 1, F.lit(past_sessions)).cast("long")
    usual = F.when(F.col("past_sessions") > 0, F.col("_before") / F.col("past_sessions"))
    return (
        known.where("bar_time = time")
        .select(*SERIES_KEY, "time", "volume_so_far", past.alias("past_sessions"), "_before")
        .withColumn("usual_volume", usual)
        .withColumn("relative_volume", F.when(F.col("usual_volume") != 0, F.col("volume_so_far") / F.col("usual_volume")))
        .drop("_before")
    )
