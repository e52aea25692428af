"""Every small bar job against rows worked out by hand from one made-up day."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barsmith.functions.times import hhmm_to_epoch_ms
from barsmith.operators import activity, asof, indicators, quality, rankings
from barsmith.schemas import BAR_COLUMNS, PAYLOADS, SNAPSHOTS, STORED_BARS

DAY = dt.date(2025, 10, 17)  # New York is four hours behind UTC


def utc(hour, minute, second=0):
    return dt.datetime(2025, 10, 17, hour, minute, second, tzinfo=dt.timezone.utc)


# Invented bars. A trades early, twice in one minute and once in a minute that doesn't exist; B arrives late and then has
# high and low swapped; C never moves; b, another symbol than B, trades after the grid ends and lacks an open.
STORED = [
    ("A", DAY, 350, 1.0, 3.0, 1.0, 2.0, 10, utc(7, 52)),
    ("A", DAY, 930, 2.0, 5.0, 1.0, 4.0, 10, utc(13, 32)),
    ("A", DAY, 931, 4.0, 4.0, 4.0, 4.0, 10, utc(13, 33)),
    ("A", DAY, 931, 4.0, 4.0, 4.0, 4.0, 10, utc(13, 33)),
    ("A", DAY, 970, 5.0, 9.0, 0.0, 5.0, 10, utc(14, 30)),
    ("B", DAY, 931, 1.0, 1.0, 1.0, 1.0, 10, utc(13, 43)),
    ("B", DAY, 1200, 2.0, 2.0, 3.0, 2.0, 10, utc(16, 2)),
    ("C", DAY, 930, 1.0, 1.0, 1.0, 1.0, 10, utc(13, 32)),
    ("b", DAY, 1959, None, 1.0, 1.0, 1.0, 10, utc(23, 59)),
]


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame(STORED, STORED_BARS).cache()


@pytest.fixture(scope="module")
def bars(stored):
    return stored.select(*BAR_COLUMNS)


def rows_of(df, *columns):
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def test_averages_as_of_a_minute(bars):
    assert rows_of(asof.sma_as_of(bars, 931), "ticker", "sma21") == {("A", 3.5): 1, ("B", 1.0): 1, ("C", 1.0): 1}
    assert rows_of(asof.sma_as_of(bars, 1200), "ticker", "sma21") == {("A", 3.8): 1, ("B", 1.5): 1, ("C", 1.0): 1}
    assert rows_of(asof.sma_as_of(bars, 349)) == {}


def test_range_ratios_as_of_a_minute(bars):
    told = "ticker", "bar_range", "highest_high", "lowest_low", "rangeratio21"
    assert rows_of(asof.range_ratio_as_of(bars, 930), *told) == {("A", 4.0, 5.0, 1.0, 1.0): 1, ("C", 0.0, 1.0, 1.0, 0.0): 1}
    assert rows_of(asof.range_ratio_as_of(bars, 931), *told) == {("A", 0.0, 5.0, 1.0, 0.0): 2, ("B", 0.0, 1.0, 1.0, 0.0): 1}
    assert rows_of(asof.range_ratio_as_of(bars, 1200), *told) == {("B", -1.0, 2.0, 1.0, -1.0): 1}
    assert rows_of(asof.range_ratio_all_as_of(bars, 1000), "ticker", "time", "rangeratio21") == {("A", 970, 1.0): 1, ("B", 931, 0.0): 1, ("C", 930, 0.0): 1}


def test_rankings_of_enriched_bars(bars):
    enriched = indicators.enrich_series(bars)
    told = "stock", "time", "sma21", "rangeratio21"
    assert rows_of(enriched, *told) == {("A", 930, 3.0, 1.0): 1, ("A", 931, 3.5, 0.0): 2, ("B", 931, 1.0, 0.0): 1, ("B", 1200, 1.5, -1.0): 1, ("C", 930, 1.0, 0.0): 1}
    assert rows_of(rankings.session_close_indicators(enriched), *told) == {("A", 931, 3.5, 0.0): 2, ("B", 1200, 1.5, -1.0): 1, ("C", 930, 1.0, 0.0): 1}
    top = rankings.top_range_ratio_by_minute(enriched, 1)
    assert rows_of(top, "stock", "time", "rank") == {("A", 930, 1): 1, ("A", 931, 1): 2, ("B", 931, 1): 1, ("B", 1200, 1): 1}
    assert rows_of(rankings.top_range_ratio_by_minute(enriched, 2).where("time = 930"), "stock", "rank") == {("A", 1): 1, ("C", 2): 1}


def market(spark):
    """One made-up snapshot page at 12:00:30 in New York: B and Z traded in that minute, A before it, Y never."""
    nanos = lambda at: int(at.timestamp()) * 10**9
    entries = [("B", nanos(utc(16, 0, 10)), None), ("Z", nanos(utc(16, 0, 5)), None), ("A", nanos(utc(15, 59, 59)), None), ("Y", 0, None)]
    return spark.createDataFrame([(1, utc(16, 0, 30), entries)], SNAPSHOTS)


def test_activity(spark, bars):
    assert rows_of(activity.active_tickers_by_minute(bars), "time", "ticker") == {(1200, "B"): 1}
    assert rows_of(activity.active_ticker_counts(bars), "time", "tickers", "bars") == {(930, 2, 2): 1, (931, 2, 3): 1, (1200, 1, 1): 1}
    found = activity.snapshot_vs_bar_activity(market(spark), bars).select(F.unix_seconds("snapshot_minute"), "snapshot_tickers", "bar_tickers", "both")
    assert rows_of(found) == {(int(utc(16, 0).timestamp()), 2, 1, 1): 1}


def test_quality(spark, stored, bars):
    told = "ticker", "rows", "repeated_rows", "repeated_minutes", "crossed", "null_fields", "bad_time", "off_grid", "late"
    assert rows_of(quality.bar_quality_audit(stored), *told) == Counter([
        ("A", 5, 1, 0, 0, 0, 1, 1, 0), ("B", 2, 0, 0, 1, 0, 0, 0, 1), ("C", 1, 0, 0, 0, 0, 0, 0, 0), ("b", 1, 0, 0, 0, 1, 0, 1, 0),
    ])
    assert rows_of(quality.validate_bars(stored), "ticker", "time", "reason") == {("A", 970, "bad_time"): 1, ("B", 1200, "crossed"): 1, ("b", 1959, "null_price"): 1}
    assert rows_of(quality.late_bars(stored), "ticker", "time", "delay_seconds") == {("B", 931, 660.0): 1}
    assert rows_of(quality.session_coverage(bars), "ticker", "first_time", "last_time", "grid_minutes", "longest_gap") == Counter([
        ("A", 350, 931, 2, 0), ("B", 931, 1200, 2, 148), ("C", 930, 930, 1, 0), ("b", 1959, 1959, 0, 0),
    ])
    listed = spark.createDataFrame([("A",), ("Z",)], "ticker string")
    assert rows_of(quality.watchlist_coverage(listed, bars), "ticker", "listed", "bars") == Counter([("A", True, 5), ("Z", True, 0), ("B", False, 2), ("C", False, 1), ("b", False, 1)])


def vendor(spark):
    """Made-up vendor responses: A was fetched twice, B once."""
    bar = lambda at, close, volume: (int(at.timestamp() * 1000), 1.0, 9.0, 1.0, close, volume, None, None)
    late, early = utc(23, 30), utc(23, 0)
    rows = [
        ("a1", "A", DAY, early, "OK", True, [bar(utc(13, 30), 100.0, 1.0)] * 3),
        ("a2", "A", DAY, late, "OK", True, [bar(utc(13, 31), 4.5, 1.0), bar(utc(14, 0), 7.0, 1.0)]),
        ("b1", "B", DAY, late, "OK", True, [bar(utc(16, 0), 3.0, 2.5), bar(utc(16, 1), 3.5, 1.0)]),
    ]
    return spark.createDataFrame(rows, PAYLOADS)


def test_minutes_as_epoch_milliseconds(spark):
    winter = dt.date(2025, 11, 3)  # New York is five hours behind UTC
    rows = spark.createDataFrame([(DAY, 930), (DAY, 59), (winter, 930), (DAY, 970), (DAY, 2400)], "day date, time int")
    found = rows.select("day", "time", hhmm_to_epoch_ms(F.col("day"), F.col("time")).alias("ms")).collect()
    at = lambda *told: int(dt.datetime(*told, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert [r.ms for r in found] == [at(2025, 10, 17, 13, 30), at(2025, 10, 17, 4, 59), at(2025, 11, 3, 14, 30), None, None]
