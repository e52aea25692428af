"""Small hand-made bar sets (invented values) with known indicator results."""

from __future__ import annotations

import datetime as dt

SESSION = dt.date(2024, 11, 15)

# (ticker, time, open, high, low, close, volume)
GOLDEN_ROWS = [("RAMP", 929 + i, 10.0 + i, 11.0 + i, 9.0 + i, 10.0 + i, 100) for i in range(1, 26)] + [
    ("GAP", 958, 10, 11, 9, 10, 100),
    ("GAP", 1001, 20, 22, 18, 20, 100),
    ("FLAT", 1000, 5, 5, 5, 5, 100),
    ("FLAT", 1001, 5, 5, 5, 5, 100),
    ("PENNY", 1000, 0.25, 0.5, 0.125, 0.25, 100),
    ("PENNY", 1001, 0.375, 0.5, 0.25, 0.375, 100),
    ("EDGE", 359, 10, 11, 9, 10, 100),
    ("EDGE", 400, 20, 21, 19, 20, 100),
    ("EDGE", 1958, 30, 31, 29, 30, 100),
    ("EDGE", 1959, 40, 41, 39, 40, 100),
    ("EARLY", 300, 7, 8, 6, 7, 100),
    ("DUP", 1000, 10, 11, 9, 10, 100),
    ("DUP", 1001, 20, 22, 18, 20, 100),
    ("DUP", 1001, 30, 31, 29, 30, 100),
    ("BAD", 1000, 5, 5, 5, 5, 100),
    ("BAD", 1001, 5, 4, 6, 5, 100),
]

BARS_DDL = (
    "ticker STRING, session_date DATE, time INT, open DOUBLE, high DOUBLE, "
    "low DOUBLE, close DOUBLE, volume BIGINT"
)


def golden_bars(spark):
    rows = [
        (t, SESSION, tm, float(o), float(h), float(lo), float(c), int(v))
        for t, tm, o, h, lo, c, v in GOLDEN_ROWS
    ]
    return spark.createDataFrame(rows, BARS_DDL)


def brute_force_enrich(rows, sma_bars=21, ratio_bars=20, grid=(400, 1959)):
    """Direct as-of computation: for each minute's last bar, re-scan the series.

    ``rows`` are (ticker, session_date, time, open, high, low, close).
    Returns the multiset of enriched rows for bars on the grid.
    """
    from collections import defaultdict
    from decimal import Decimal

    def key(r):
        return tuple((0, 0.0) if v is None else (1, v) for v in r[2:7])

    series = defaultdict(list)
    for r in rows:
        series[(r[0], r[1])].append(r)
    out = []
    for (ticker, day), bars in series.items():
        bars = sorted(bars, key=key)
        by_minute = defaultdict(list)
        for i, b in enumerate(bars):
            by_minute[b[2]].append(i)
        for minute, idxs in by_minute.items():
            last = idxs[-1]
            w_sma = bars[max(0, last - sma_bars + 1): last + 1]
            w_rr = bars[max(0, last - ratio_bars + 1): last + 1]
            closes = [b[6] for b in w_sma if b[6] is not None]
            sma = (float(sum(Decimal(repr(c)) for c in closes)) / len(closes)) if closes else None
            highs = [b[4] for b in w_rr if b[4] is not None]
            lows = [b[5] for b in w_rr if b[5] is not None]
            span = (max(highs) - min(lows)) if highs and lows else None
            if not (grid[0] <= minute < grid[1] and minute % 100 <= 59):
                continue
            for i in idxs[-ratio_bars:]:
                b = bars[i]
                rng = None if b[4] is None or b[5] is None else b[4] - b[5]
                if rng is None or span is None:
                    ratio = None
                elif span == 0:
                    ratio = rng
                else:
                    ratio = rng / span
                out.append((ticker, day, minute, b[3], b[4], b[5], b[6], sma, ratio))
    return out
