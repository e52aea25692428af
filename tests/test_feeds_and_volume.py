"""Merged feeds, relative volume and the walk-forward backtest against rows worked out by hand."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from barsmith.operators import backtest, feeds, volume
from barsmith.schemas import BARS, STORED_BARS

FIRST = dt.date(2025, 10, 1)
NAN = float("nan")


def day(k):
    return FIRST + dt.timedelta(days=k)


def test_the_most_trusted_feed_gives_the_whole_bar(spark):
    # Invented bars: (ticker, time, open, high, low, close, volume).
    bars = lambda *rows: spark.createDataFrame([(r[0], FIRST, *r[1:]) for r in rows], BARS)
    near = bars(("A", 930, None, 2.0, 1.0, 1.5, 10), ("A", 930, None, 2.0, 1.0, 1.5, 10), ("A", 931, 1.0, 1.0, 1.0, 1.0, 1), ("A", 931, NAN, 1.0, 1.0, 1.0, None))
    mid = bars(("A", 930, 7.0, 7.0, 7.0, 7.0, 7), ("a", 930, 5.0, 5.0, 5.0, 5.0, 5))
    far = bars(("A", 930, 8.0, 8.0, 8.0, 8.0, 8), ("a", 930, 9.0, 9.0, 9.0, 9.0, 9), ("A", 2599, 3.0, 3.0, 3.0, 3.0, 3))
    found = {(r.ticker, r.time): (r.open, r.close, r.volume, r.source, r.feeds) for r in feeds.merge_bar_feeds({"near": near, "mid": mid, "far": far}).collect()}
    odd = found.pop(("A", 931))
    assert odd[0] != odd[0] and odd[1:] == (1.0, None, "near", 1)
    assert found == {("A", 930): (None, 1.5, 10, "near", 3), ("a", 930): (5.0, 5.0, 5, "mid", 2), ("A", 2599): (3.0, 3.0, 3, "far", 1)}
    turned = feeds.merge_bar_feeds({"far": far, "near": near}).where("ticker = 'A' AND time = 930").first()
    assert (turned.open, turned.source, turned.feeds) == (8.0, "far", 2)


def test_volume_against_earlier_sessions(spark):
    at = dt.datetime(2025, 10, 1, 20, tzinfo=dt.timezone.utc)
    # Invented (day, time, volume): day 0 trades early, day 1 only late, day 2 has a missing volume.
    told = [(0, 350, 5), (0, 930, 10), (1, 1000, 40), (2, 930, 30), (2, 931, None), (2, 1000, 30), (2, 1970, 99)]
    stored = spark.createDataFrame([("T", day(k), time, 1.0, 1.0, 1.0, 1.0, v, at) for k, time, v in told], STORED_BARS)
    rows = {(r.session_date, r.time): tuple(r)[3:] for r in volume.relative_volume(stored).collect()}
    assert rows == {
        (day(0), 930): (15, 0, None, None),
        (day(1), 1000): (40, 1, 15.0, 40 / 15),
        (day(2), 930): (30, 2, 7.5, 4.0),
        (day(2), 931): (30, 2, 7.5, 4.0),
        (day(2), 1000): (60, 2, 27.5, 60 / 27.5),
    }
    last = {r.time: (r.past_sessions, r.usual_volume, r.relative_volume) for r in volume.relative_volume(stored, 1).where(F.col("session_date") == day(2)).collect()}
    assert last == {930: (1, 0.0, None), 931: (1, 0.0, None), 1000: (1, 40.0, 1.5)}


def test_lengths_are_chosen_on_past_sessions_only(spark):
    at = dt.datetime(2025, 10, 1, 20, tzinfo=dt.timezone.utc)
    closes = {0: [1, 2, 3, 2, 4, 5], 1: [5, 4, 6, 3, 7, 2], 2: [2, 3, 5, 8, 1, 9], 3: [4, 4, 4], 4: [3, 5, 2, 6, 8, 7], 5: [1, 3, 2, 5, 4, 6]}
    rows = [("T", day(k), 930 + i, 1.0, 1.0, 1.0, float(c), 1, at) for k, own in closes.items() for i, c in enumerate(own)]
    rows.append(("T", day(6), 930, 1.0, 1.0, 1.0, None, 1, at))  # no close, so no session
    stored = spark.createDataFrame(rows, STORED_BARS)
    lengths, gains = (2, 3, 5), defaultdict(lambda: [0, 0.0])
    for n in lengths:
        for r in backtest.backtest_sma_cross(stored, n).collect():
            own = gains[n, r.session_date]
            own[0], own[1] = own[0] + 1, own[1] + r.gain
    found = {r.session_date: r for r in backtest.walk_forward_backtest(stored, lengths, 2).collect()}
    assert sorted(found) == [day(k) for k in (2, 3, 4, 5)]
    for k in (2, 3, 4, 5):
        past = {n: gains[n, day(k - 2)][1] + gains[n, day(k - 1)][1] for n in lengths}
        best = min(n for n in lengths if past[n] >= max(past.values()) - 1e-9)
        row = found[day(k)]
        assert (row.sma_bars, row.trades) == (best, gains[best, day(k)][0])
        assert abs(row.past_gain - past[best]) < 1e-12 and abs(row.gain - gains[best, day(k)][1]) < 1e-12
    earlier = backtest.walk_forward_backtest(stored.where(F.col("session_date") < day(4)), lengths, 2).collect()
    assert {r.session_date: r for r in earlier} == {day(k): found[day(k)] for k in (2, 3)}


def test_all_lengths_share_one_shuffle_of_the_stored_bars(spark, workdir):
    at = dt.datetime(2025, 10, 1, 20, tzinfo=dt.timezone.utc)
    # Invented closes; one stock has no name, and one bar is stored twice.
    rows = [(t, day(k), 930 + i, 9.0, 9.0, 9.0, float(c), 1, at) for t in ("T", None) for k in range(4) for i, c in enumerate([3, 5, 2, 6, 8, 7])]
    spark.createDataFrame([*rows, rows[0]], STORED_BARS).write.parquet(f"{workdir}/bars")
    result = backtest.walk_forward_backtest(spark.read.parquet(f"{workdir}/bars"), (2, 3), 2)
    found = {(r.stock, r.session_date): (r.trades, r.gain) for r in result.collect()}
    assert set(found) == {(t, day(k)) for t in ("T", None) for k in (2, 3)}
    assert found["T", day(2)][0] > 0 and found[None, day(2)] == (0, 0.0)  # trades without a stock don't count
    plan = result._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 1
    assert ".open AS" not in plan  # only closes go on to the averages
