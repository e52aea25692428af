"""Streaming jobs against their batch counterparts on a small replayed feed."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from barsmith.operators.indicators import enrich_series
from barsmith.schemas import STORED_BARS
from tests.bars_fixture import GOLDEN_ROWS, SESSION

UTC = dt.timezone.utc


def arriving_bars(spark):
    """Golden bars with made-up arrival times: about a minute after each minute ends,
    plus one bar that arrives two hours late and one with a bad minute."""
    rows = []
    for t, tm, o, h, lo, c, v in GOLDEN_ROWS:
        start = dt.datetime(SESSION.year, SESSION.month, SESSION.day, tm // 100, tm % 100, tzinfo=UTC) + dt.timedelta(hours=5)
        rows.append((t, SESSION, tm, float(o), float(h), float(lo), float(c), v, start + dt.timedelta(seconds=70)))
    late = dt.datetime(2024, 11, 15, 17, 0, tzinfo=UTC)
    rows.append(("RAMP", SESSION, 940, 1.0, 99.0, 0.5, 50.0, 1, late))
    rows.append(("RAMP", SESSION, 975, 1.0, 2.0, 0.5, 1.5, 1, late - dt.timedelta(hours=1)))
    return spark.createDataFrame(rows, STORED_BARS)


def closing_bar(spark):
    """Made-up bar a day later and off the grid: it moves the watermark past every deadline."""
    row = ("~end", dt.date(2024, 11, 16), 2300, None, None, None, None, None, dt.datetime(2024, 11, 16, 12, tzinfo=UTC))
    return spark.createDataFrame([row], STORED_BARS)


def feed(spark, rows, build, start, folder, chunks=3, order="received_at", closing=None):
    """Replay ``rows`` in ``order`` as chunk files, restarting the query after the second.

    ``closing`` rows are fed twice at the end: once to move the watermark and
    once more so that a batch runs under it.
    """
    inbox = os.path.join(folder, "inbox")
    ordered = rows.withColumn("_k", F.ntile(chunks).over(Window.orderBy(order)))
    parts = [ordered.where(F.col("_k") == i + 1).drop("_k") for i in range(chunks)]
    if closing is not None:
        parts += [closing, closing]
    os.makedirs(inbox, exist_ok=True)

    def begin():
        stream = spark.readStream.schema(rows.schema).parquet(os.path.join(inbox, "*"))
        return start(build(stream), os.path.join(folder, "checkpoint"))

    query = begin()
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(inbox, f"c{i}"))
        query.processAllAvailable()
        if i == 1:
            query.stop()
            query = begin()
    query.processAllAvailable()
    query.stop()


def test_unusable_refetch_removes_nothing_whatever_the_batches(spark):
    from barsmith.schemas import PAYLOADS
    from barsmith.streaming.payloads import payload_batch_bars

    day, t0 = dt.date(2024, 11, 15), 1731661200000
    good = [(t0 + 60_000 * i, 1.0, 2.0, 1.0, 1.5, 10.0, None, None) for i in range(4)]
    # Made-up fetches: a usable one, then one without results and one with a single bar.
    rows = [(f"a{k}", "AAA", day, dt.datetime(2024, 11, 16, 6 + k, tzinfo=UTC), "OK", True, r) for k, r in enumerate([good, None, good[:1]])]
    symbols = spark.createDataFrame([("AAA",)], "ticker string")
    assert payload_batch_bars(spark.createDataFrame(rows, PAYLOADS), symbols).count() == 4
    assert payload_batch_bars(spark.createDataFrame(rows[1:], PAYLOADS), symbols).count() == 0


def test_an_older_response_that_is_read_late_changes_nothing(spark, workdir):
    from barsmith.schemas import PAYLOADS
    from barsmith.streaming.payloads import read_stored_bars, start_payload_ingest

    day = dt.date(2025, 10, 17)
    bar = lambda minute, close: (1760707800000 + 60_000 * minute, 1.0, 1.0, 1.0, close, 1.0, None, None)

    def fetched(name, ticker, hour, *closes):  # made-up responses
        at = dt.datetime(2025, 10, 17, hour, tzinfo=dt.timezone.utc)
        return (name, ticker, day, at, "OK", True, [bar(k, c) for k, c in enumerate(closes)])

    symbols = spark.createDataFrame([("A",), ("B",)], "ticker string")
    inbox, out = os.path.join(workdir, "inbox"), os.path.join(workdir, "bars")
    batches = [[fetched("a2", "A", 22, 5.0, 6.0)], [fetched("a1", "A", 21, 1.0, 2.0, 3.0), fetched("b1", "B", 21, 7.0, 8.0)], [fetched("a3", "A", 23, 9.0, 9.5)]]
    closes = []
    for rows in batches:
        spark.createDataFrame(rows, PAYLOADS).coalesce(1).write.mode("append").parquet(inbox)
        query = start_payload_ingest(spark.readStream.schema(PAYLOADS).parquet(inbox), symbols, out, os.path.join(workdir, "checkpoint"))
        query.processAllAvailable()
        query.stop()
        closes.append(sorted(r.close for r in read_stored_bars(spark, out).collect()))
    assert closes == [[5.0, 6.0], [5.0, 6.0, 7.0, 8.0], [7.0, 8.0, 9.0, 9.5]]


def test_stored_payloads_take_a_folder_per_batch_not_per_ticker(spark, workdir):
    from barsmith.schemas import PAYLOADS
    from barsmith.streaming.payloads import read_stored_bars, start_payload_ingest

    day, at = dt.date(2025, 10, 17), dt.datetime(2025, 10, 17, 22, tzinfo=UTC)
    bars = [(1760707800000 + 60_000 * k, 1.0, 1.0, 1.0, 2.0 + k, 1.0, None, None) for k in range(2)]
    rows = [(f"r{k}", f"T{k}", day, at, "OK", True, bars) for k in range(50)]  # made-up responses
    symbols = spark.createDataFrame([(f"T{k}",) for k in range(50)], "ticker string")
    inbox, out = os.path.join(workdir, "inbox"), os.path.join(workdir, "bars")
    for _ in range(2):  # the same responses land twice
        spark.createDataFrame(rows, PAYLOADS).coalesce(1).write.mode("append").parquet(inbox)
        query = start_payload_ingest(spark.readStream.schema(PAYLOADS).parquet(inbox), symbols, out, os.path.join(workdir, "checkpoint"))
        query.processAllAvailable()
        query.stop()
    assert read_stored_bars(spark, out).count() == 100
    assert len([path for path, _, files in os.walk(out) if any(f.endswith(".parquet") for f in files)]) == 2


def many_series(spark):
    """Made-up bars of 300 tickers in one session: an early bar off the grid, gaps, a repeated bar and missing prices."""
    rows = []
    for i in range(300):
        for k, tm in enumerate([359, 400, 401, 401, 430, 959, 1000][i % 4:]):
            start = dt.datetime(2024, 11, 15, tm // 100, tm % 100, tzinfo=UTC) + dt.timedelta(hours=5)
            close = None if (i + k) % 7 == 0 else 10.0 + i + k / 8
            rows.append((f"T{i}", SESSION, tm, 10.0 + i, 12.0 + i + k, None if k == 5 else 9.0 + i, close, k, start + dt.timedelta(seconds=70)))
    return spark.createDataFrame(rows, STORED_BARS)


def state_rows(spark, build, start, folder):
    """Stream ``many_series`` and return the largest number of states that were held at once."""
    most = []

    def watched(stream, checkpoint):
        query = start(stream, checkpoint)
        stop = query.stop
        query.stop = lambda: (most.extend(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]), stop())
        return query

    feed(spark, many_series(spark), build, watched, folder, closing=closing_bar(spark))
    return max(most)
