"""Rolling moving average and range ratio over one-minute bar series.

A series is the bars of one ``(ticker, session_date)`` ordered by time, then
open, high, low and close (nulls first).  Exact repeats are separate bars.
For bar ``b`` the SMA window is the last bar of b's minute and up to
``sma_bars - 1`` bars before it; the ratio window likewise holds up to
``ratio_bars`` bars.  All bars of one minute share both values, and at most
``ratio_bars`` bars of one minute are emitted.

Means are exact to twelve decimals of a close: whole and fractional parts are
summed as integers and the sum is divided once, so the result does not depend
on summation order.  A close that is null, NaN or 1e15 and above counts as missing.

Plan shape: a per-minute top-k (``WindowGroupLimit``, partial before a first
shuffle on key and minute) bounds how many bars of one minute travel, so a
minute holding a flood of repeats cannot pile onto one task.  A second hash
exchange on the series key then feeds one sort and sliding row frames; every
setting of the window lengths shares it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.grid import GRID_END, GRID_START, on_grid
from barsmith.schemas import ENRICHED_COLUMNS

SMA_BARS = 21
RATIO_BARS = 20

# Decimals kept of a close when closes are summed.
CLOSE_DECIMALS = 12
_LARGEST_CLOSE = 1e15

PRICE_COLUMNS = ["open", "high", "low", "close"]
SERIES_KEY = ["ticker", "session_date"]

_MINUTE_RANK = "_minute_rank"


def series_order(minute_cols: Sequence[str] = ("time",)) -> list[Column]:
    """Ascending series order: minute, then prices, nulls first."""
    return [F.col(c).asc_nulls_first() for c in [*minute_cols, *PRICE_COLUMNS]]


def _reverse_price_order() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in PRICE_COLUMNS]


def cap_minute_bars(
    bars: DataFrame,
    keep: int,
    series_key: Sequence[str] = SERIES_KEY,
    minute_cols: Sequence[str] = ("time",),
) -> DataFrame:
    """Keep the last ``keep`` bars of every minute, in series order.

    Adds ``_minute_rank``: 1 for the minute's last bar, 2 for the one before
    it, and so on.  Bars further back in a minute can never reach a window
    that ends at a minute's last bar, so dropping them changes no result.
    Spark plans this as a partial top-k before the shuffle (for ``keep`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default).
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    w = Window.partitionBy(*series_key, *minute_cols).orderBy(*_reverse_price_order())
    return bars.withColumn(_MINUTE_RANK, F.row_number().over(w)).where(F.col(_MINUTE_RANK) <= keep)


def sound_close() -> Column:
    """The close, or null where it can't enter a mean."""
    return F.when(~F.isnan("close") & (F.abs("close") < _LARGEST_CLOSE), F.col("close"))


def close_sum(total: Callable[[Column], Column]) -> Column:
    """Exact sum of closes as a double; ``total`` sums one column as the caller needs it.

    Whole parts and fractions travel as 64-bit integers, which window frames add faster than decimals.
    """
    whole = F.floor(sound_close())
    fraction = F.round((sound_close() - whole) * 10.0**CLOSE_DECIMALS).cast("bigint")
    unit = F.lit(Decimal(1).scaleb(-CLOSE_DECIMALS))
    return (total(whole).cast("decimal(20,0)") + total(fraction).cast("decimal(20,0)") * unit).cast("double")


def _sma_expr(frame: Window, n: int) -> tuple[Column, Column]:
    f = frame.rowsBetween(-(n - 1), 0)
    return close_sum(lambda c: F.sum(c).over(f)), F.count(sound_close()).over(f)


def guarded_ratio(bar_range: Column, span: Column) -> Column:
    """Bar range over window span; the range itself when the span is zero."""
    return F.when(span == 0, bar_range).otherwise(bar_range / span)


def mean_from_sum(total: Column, count: Column) -> Column:
    """A sum over a count; null when nothing was counted."""
    return F.when(count > 0, total / count)


def _indicator_columns(
    df: DataFrame,
    pairs: Sequence[tuple[int, int]],
    series_key: Sequence[str],
    minute_cols: Sequence[str],
) -> DataFrame:
    """Add per-pair minute-shared SMA and span columns to capped bars."""
    order = [*series_order(minute_cols), F.col(_MINUTE_RANK).desc()]
    w = Window.partitionBy(*series_key).orderBy(*order)
    per_bar = []
    for i, (n, k) in enumerate(pairs):
        total, count = _sma_expr(w, n)
        fk = w.rowsBetween(-(k - 1), 0)
        per_bar += [
            total.alias(f"_sum{i}"),
            count.alias(f"_cnt{i}"),
            F.max("high").over(fk).alias(f"_hh{i}"),
            F.min("low").over(fk).alias(f"_ll{i}"),
        ]
    rolled = df.select("*", *per_bar)
    # The minute's last bar (rank 1) sorts last, so its frames are the shared ones.
    wm = Window.partitionBy(*series_key, *minute_cols)
    last = F.col(_MINUTE_RANK) == 1
    shared = []
    for i, _ in enumerate(pairs):
        for name in ("_sum", "_cnt", "_hh", "_ll"):
            shared.append(F.max(F.when(last, F.col(f"{name}{i}"))).over(wm).alias(f"{name}{i}_m"))
    return rolled.select(*df.columns, *shared)


def rolling_indicators(
    bars: DataFrame,
    sma_bars: int = SMA_BARS,
    ratio_bars: int = RATIO_BARS,
    series_key: Sequence[str] = SERIES_KEY,
    minute_cols: Sequence[str] = ("time",),
    cap_before_shuffle: bool = True,
) -> DataFrame:
    """Every kept bar with ``sma`` and ``rangeratio``, before any grid filter.

    Also keeps ``_minute_rank`` so callers can cap emitted bars per minute.
    With ``cap_before_shuffle=False`` the bars are hash-partitioned on the
    series key first and capped after that single shuffle: about a third
    cheaper, but every repeat of a minute then travels to the key's task, so
    use it only where the number of bars per minute is known to be small.
    """
    if sma_bars < 1 or ratio_bars < 1:
        raise ValueError("window lengths must be at least 1")
    keep = max(sma_bars, ratio_bars)
    if not cap_before_shuffle:
        bars = bars.repartition(*series_key)
    capped = cap_minute_bars(bars, keep, series_key, minute_cols)
    out = _indicator_columns(capped, [(sma_bars, ratio_bars)], series_key, minute_cols)
    return out.select(
        *capped.columns,
        mean_from_sum(F.col("_sum0_m"), F.col("_cnt0_m")).alias("sma"),
        guarded_ratio(F.col("high") - F.col("low"), F.col("_hh0_m") - F.col("_ll0_m")).alias(
            "rangeratio"
        ),
    )


def project_enriched(df: DataFrame, sma: str = "sma", ratio: str = "rangeratio") -> DataFrame:
    """Published column order; ``ticker`` becomes ``stock``, volume is dropped."""
    return df.select(
        F.col("ticker").alias("stock"),
        "session_date",
        "time",
        *PRICE_COLUMNS,
        F.col(sma).alias("sma21"),
        F.col(ratio).alias("rangeratio21"),
    )


def enrich_series(
    bars: DataFrame,
    sma_bars: int = SMA_BARS,
    ratio_bars: int = RATIO_BARS,
    grid_start: int = GRID_START,
    grid_end: int = GRID_END,
    cap_before_shuffle: bool = True,
) -> DataFrame:
    """Bars on the grid with their 21-bar SMA and 20-bar range ratio.

    Bars off the grid (before 04:00, at 19:59 and later, bad minutes) still
    fill windows but get no row.  At most ``ratio_bars`` bars of one minute
    are emitted.  ``cap_before_shuffle`` is explained in :func:`rolling_indicators`.
    """
    rolled = rolling_indicators(bars, sma_bars, ratio_bars, cap_before_shuffle=cap_before_shuffle)
    return enriched_rows(rolled, ratio_bars, grid_start, grid_end)


def enriched_rows(rolled: DataFrame, ratio_bars: int = RATIO_BARS, grid_start: int = GRID_START, grid_end: int = GRID_END) -> DataFrame:
    """The rows that :func:`enrich_series` emits, from what :func:`rolling_indicators` gave."""
    emitted = rolled.where(on_grid("time", grid_start, grid_end) & (F.col(_MINUTE_RANK) <= ratio_bars))
    return project_enriched(emitted).select(*ENRICHED_COLUMNS)


def indicator_window_sweep(bars: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Enriched bars for several (sma_bars, ratio_bars) settings in one pass.

    All settings share one exchange and one sort; each adds only its frames.
    One output row per setting and emitted bar.
    """
    pairs = [(int(n), int(k)) for n, k in pairs]
    keep = max(max(n, k) for n, k in pairs)
    capped = cap_minute_bars(bars, keep)
    wide = _indicator_columns(capped, pairs, SERIES_KEY, ("time",)).where(on_grid("time"))
    variants = F.array(
        *[
            F.struct(
                F.lit(n).alias("sma_bars"),
                F.lit(k).alias("ratio_bars"),
                mean_from_sum(F.col(f"_sum{i}_m"), F.col(f"_cnt{i}_m")).alias("sma"),
                guarded_ratio(
                    F.col("high") - F.col("low"), F.col(f"_hh{i}_m") - F.col(f"_ll{i}_m")
                ).alias("rangeratio"),
            )
            for i, (n, k) in enumerate(pairs)
        ]
    )
    exploded = wide.select("*", F.explode(variants).alias("_v"))
    return exploded.where(F.col(_MINUTE_RANK) <= F.col("_v.ratio_bars")).select(
        F.col("_v.sma_bars").cast("int").alias("sma_bars"),
        F.col("_v.ratio_bars").cast("int").alias("ratio_bars"),
        F.col("ticker").alias("stock"),
        "session_date",
        "time",
        *PRICE_COLUMNS,
        F.col("_v.sma").alias("sma"),
        F.col("_v.rangeratio").alias("rangeratio"),
    )


def enrich_series_continuous(
    bars: DataFrame, sma_bars: int = SMA_BARS, ratio_bars: int = RATIO_BARS
) -> DataFrame:
    """As :func:`enrich_series`, but a ticker's windows reach into earlier sessions.

    A ticker's whole history is never gathered in one task.  Each session is
    processed on its own, preceded by a halo: the newest ``keep - 1`` bars of
    the sessions before it.  Halos are built from per-session tails (at most
    ``keep - 1`` bars each), so only small rows cross the per-ticker step.
    """
    keep = max(sma_bars, ratio_bars)
    capped = cap_minute_bars(bars, keep)
    halo_len = keep - 1
    cols = ["time", *PRICE_COLUMNS, _MINUTE_RANK]

    # Newest halo_len bars of each session, newest first.
    w_tail = Window.partitionBy(*SERIES_KEY).orderBy(
        F.col("time").desc(), *_reverse_price_order(), F.col(_MINUTE_RANK).asc()
    )
    tails = capped.withColumn("_recency", F.row_number().over(w_tail)).where(F.col("_recency") <= halo_len)
    per_session = tails.groupBy(*SERIES_KEY).agg(
        F.collect_list(F.struct(F.col("session_date").alias("_src"), (-F.col("_recency")).alias("_seq"), *cols)).alias(
            "_tail"
        )
    )
    # Tails of up to halo_len earlier sessions always hold the halo: each session has a bar.
    w_prev = Window.partitionBy("ticker").orderBy("session_date").rowsBetween(-halo_len, -1)
    gathered = per_session.select(
        "ticker", "session_date", F.flatten(F.collect_list("_tail").over(w_prev)).alias("_h")
    )
    ordered = F.array_sort(F.col("_h"))
    size = F.size(ordered)
    halo_arr = F.slice(ordered, F.greatest(size - (halo_len - 1), F.lit(1)), halo_len)
    halo = gathered.where(F.size("_h") > 0).select(
        "ticker", F.col("session_date").alias("_target"), F.explode(halo_arr).alias("_b")
    ).select("ticker", "_target", "_b._src", *[F.col(f"_b.{c}").alias(c) for c in cols], F.lit(True).alias("_halo"))
    own = capped.select(
        "ticker",
        F.col("session_date").alias("_target"),
        F.col("session_date").alias("_src"),
        *cols,
        F.lit(False).alias("_halo"),
    )
    series = own.unionByName(halo)
    key, minute = ["ticker", "_target"], ["_src", "time"]
    out = _indicator_columns(series, [(sma_bars, ratio_bars)], key, minute)
    emitted = out.where(~F.col("_halo") & on_grid("time") & (F.col(_MINUTE_RANK) <= ratio_bars))
    return emitted.select(
        F.col("ticker").alias("stock"),
        F.col("_target").alias("session_date"),
        "time",
        *PRICE_COLUMNS,
        mean_from_sum(F.col("_sum0_m"), F.col("_cnt0_m")).alias("sma21"),
        guarded_ratio(F.col("high") - F.col("low"), F.col("_hh0_m") - F.col("_ll0_m")).alias("rangeratio21"),
    )
