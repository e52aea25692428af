"""Corrected bars, candles and breadth against rows worked out by hand."""

import datetime as dt

from barsmith.operators import candles
from barsmith.schemas import BARS, STORED_BARS

DAY = dt.date(2025, 10, 17)
NAN = float("nan")


def _rows(spark, schema, rows):
    """Made-up bars (ticker, time, open, high, low, close, volume[, minute received]) in the given schema."""
    names = ["ticker", "time", "open", "high", "low", "close", "volume", "received_at"]
    told = [dict(zip(names, r)) | {"session_date": DAY} for r in rows]
    for row in told:
        if "received_at" in row:
            row["received_at"] = dt.datetime(2025, 10, 17, 20, row["received_at"])
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in told], schema)


def test_newest_version_counts_whole(spark):
    stored = _rows(spark, STORED_BARS, [
        ("A", 930, 1.0, 2.0, 0.5, 1.5, 10, 1),
        ("A", 930, 1.0, 2.0, 0.5, 1.5, 10, 1),
        ("A", 930, None, 3.0, 0.5, 1.6, 20, 2),
        ("a", 930, 7.0, 7.0, 7.0, 7.0, 1, 1),
        ("A", 931, 5.0, 5.0, 5.0, None, 1, 3),
        ("A", 931, 5.0, 5.0, 5.0, 4.0, 1, 3),
    ])
    found = {(r.ticker, r.time): (r.open, r.close, r.volume, r.versions) for r in candles.apply_corrections(stored).collect()}
    assert found == {("A", 930): (None, 1.6, 20, 2), ("a", 930): (7.0, 7.0, 1, 1), ("A", 931): (5.0, 4.0, 1, 2)}


def test_candles_skip_missing_prices_and_keep_volume(spark):
    stored = _rows(spark, STORED_BARS, [
        ("A", 930, None, 2.0, NAN, 1.5, 10, 1),
        ("A", 931, 1.1, NAN, 0.9, 1.6, 20, 1),
        ("A", 934, 1.2, 1.9, 1.0, NAN, 30, 1),
        ("A", 935, NAN, None, None, None, None, 1),
        ("A", 1099, 9.0, 9.0, 9.0, 9.0, 99, 1),
    ])
    found = {r.time: tuple(r)[3:] for r in candles.resample_bars(stored).collect()}
    assert found == {930: (1.1, 2.0, 0.9, 1.6, 60, 3), 935: (None, None, None, None, None, 1)}
    assert sum(r.volume for r in candles.resample_bars(stored, 7).collect() if r.volume) == 60


def test_breadth_carries_silent_tickers_forward(spark):
    bars = _rows(spark, BARS, [
        ("A", 1000, 1.0, 1.0, 1.0, 1.0, 1),
        ("A", 1002, 2.0, 2.0, 2.0, 2.0, 1),
        ("B", 1001, 4.0, 4.0, 4.0, 4.0, 1),
        ("B", 1003, 2.0, 2.0, 2.0, 2.0, 1),
        ("C", 1000, 1.0, 1.0, 1.0, None, 1),
    ])
    found = {r.time: (r.above, r.below, r.level) for r in candles.market_breadth_by_minute(bars).collect()}
    assert [found.get(t) for t in (959, 1000, 1001, 1002, 1003, 1958)] == [None, (0, 0, 1), (0, 0, 2), (1, 0, 1), (1, 1, 0), (1, 1, 0)]
    assert max(found) == 1958
