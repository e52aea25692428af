import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsmith.operators.indicators import enrich_series, indicator_window_sweep
from tests.bars_fixture import BARS_DDL, GOLDEN_ROWS, SESSION, brute_force_enrich, golden_bars


def _rows(enriched, stock, time):
    return [r for r in enriched if r.stock == stock and r.time == time]


def test_sweep_reproduces_default_pair(spark):
    bars = golden_bars(spark)
    sweep = indicator_window_sweep(bars, [(9, 8), (21, 20)]).where("sma_bars = 21").drop("sma_bars", "ratio_bars")
    plain = enrich_series(bars)
    assert Counter(map(tuple, sweep.collect())) == Counter(map(tuple, plain.collect()))


def test_more_than_twenty_tied_bars_emit_twenty(spark):
    # Made-up series: 30 identical bars in one minute after five ordinary ones.
    rows = [("T", SESSION, 930 + i, 1.0 + i, 2.0 + i, 0.5 + i, 1.5 + i, 1) for i in range(5)]
    rows += [("T", SESSION, 940, 3.0, 4.0, 2.0, 3.5, 1)] * 30
    bars = spark.createDataFrame(rows, "ticker STRING, session_date DATE, time INT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT")
    out = enrich_series(bars).where("time = 940").collect()
    assert len(out) == 20
    assert {r.sma21 for r in out} == {3.5}
    assert {r.rangeratio21 for r in out} == {1.0}


bar_strategy = st.tuples(
    st.sampled_from(["A", "B"]),
    st.sampled_from([355, 400, 401, 402, 459, 460, 500, 501, 1958, 1959]),
    st.one_of(st.none(), st.sampled_from([1.0, 1.5, 2.25, 0.125])),
    st.one_of(st.none(), st.sampled_from([2.0, 3.5, 0.75])),
    st.one_of(st.none(), st.sampled_from([0.5, 1.0, 4.0])),
    st.one_of(st.none(), st.sampled_from([1.25, 2.5, 0.0625, 3.0])),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar_strategy, min_size=1, max_size=60))
def test_matches_brute_force(spark, bars):
    rows = [(t, SESSION, tm, o, h, lo, c) for t, tm, o, h, lo, c in bars]
    df = spark.createDataFrame(
        [r + (1,) for r in rows],
        "ticker STRING, session_date DATE, time INT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT",
    ).repartition(3)
    got = Counter(map(tuple, enrich_series(df).collect()))
    assert got == Counter(brute_force_enrich(rows, sma_bars=21, ratio_bars=20))
    small = Counter(map(tuple, enrich_series(df, sma_bars=3, ratio_bars=2).collect()))
    assert small == Counter(brute_force_enrich(rows, sma_bars=3, ratio_bars=2))


def test_input_order_and_partitioning_do_not_matter(spark):
    bars = golden_bars(spark)
    a = Counter(map(tuple, enrich_series(bars).collect()))
    b = Counter(map(tuple, enrich_series(bars.orderBy(F.rand(7)).repartition(5)).collect()))
    assert a == b


def test_later_bars_never_change_earlier_rows(spark):
    bars = golden_bars(spark)
    full = {tuple(r) for r in enrich_series(bars).where("time <= 945").collect()}
    cut = {tuple(r) for r in enrich_series(bars.where("time <= 945")).collect()}
    assert full == cut


def test_first_n_bars_counts_repeats_and_keeps_order(spark):
    from barsmith.operators.rankings import first_n_bars
    from barsmith.schemas import STORED_BARS
    import datetime as dt

    at = dt.datetime(2024, 11, 15, 15, 0, tzinfo=dt.timezone.utc)
    # Made-up bars: 5 exact copies at 930, then two more minutes; one null open sorts first.
    rows = [("T", SESSION, 930, 1.0, 2.0, 0.5, 1.5, 10, at)] * 5
    rows += [("T", SESSION, 931, None, 2.0, 0.5, 1.5, 10, at), ("T", SESSION, 931, 1.0, 2.0, 0.5, 1.5, 10, at)]
    rows += [("T", SESSION, 932, 1.0, 2.0, 0.5, 1.5, 10, at), ("U", SESSION, 930, 1.0, 2.0, 0.5, 1.5, 1, at)]
    bars = spark.createDataFrame(rows, STORED_BARS)

    def got(k):
        rows = [(r.ticker, r.time, r.open) for r in first_n_bars(bars, k).collect()]
        return sorted(rows, key=lambda x: (x[0], x[1], x[2] is not None, x[2] or 0.0))

    assert got(3) == [("T", 930, 1.0)] * 3 + [("U", 930, 1.0)]
    assert got(6) == [("T", 930, 1.0)] * 5 + [("T", 931, None), ("U", 930, 1.0)]
    assert len(got(100)) == len(rows)


multi_session_bar = st.tuples(
    st.sampled_from(["A", "B"]),
    st.sampled_from([0, 1, 2]),
    st.sampled_from([355, 400, 401, 459, 460, 1958, 1959]),
    st.one_of(st.none(), st.sampled_from([1.0, 2.5])),
    st.sampled_from([2.0, 3.5]),
    st.one_of(st.none(), st.sampled_from([0.5, 1.0])),
    st.sampled_from([1.25, 2.5, 0.0625]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(multi_session_bar, min_size=1, max_size=70))
def test_continuous_windows_match_brute_force(spark, bars):
    import datetime as dt

    from barsmith.operators.indicators import enrich_series_continuous

    days = [SESSION + dt.timedelta(days=d) for d in range(3)]
    rows = [(t, days[d], tm, o, h, lo, c) for t, d, tm, o, h, lo, c in bars]
    df = spark.createDataFrame(
        [r + (1,) for r in rows],
        "ticker STRING, session_date DATE, time INT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT",
    )
    # One series per ticker: encode (session, minute) as a single sortable minute.
    flat = [(t, None, days.index(d) * 10_000 + tm, o, h, lo, c) for t, d, tm, o, h, lo, c in rows]
    want = Counter(
        (t, days[m // 10_000], m % 10_000, o, h, lo, c, sma, ratio)
        for t, _, m, o, h, lo, c, sma, ratio in brute_force_enrich(flat, grid=(0, 10**9))
        if 400 <= m % 10_000 < 1959 and (m % 10_000) % 100 <= 59
    )
    assert Counter(map(tuple, enrich_series_continuous(df).collect())) == want


def test_sweep_with_ratio_window_longer_than_sma(spark):
    rows = [(t, SESSION, tm, float(o), float(h), float(lo), float(c)) for t, tm, o, h, lo, c, _ in GOLDEN_ROWS]
    got = indicator_window_sweep(golden_bars(spark), [(2, 5)]).drop("sma_bars", "ratio_bars").collect()
    assert Counter(map(tuple, got)) == Counter(brute_force_enrich(rows, sma_bars=2, ratio_bars=5))


@pytest.mark.parametrize("minute", [400, 930, 1100, 1559, 1958])
def test_enrichment_at_a_minute_equals_the_series_rows(spark, minute):
    from barsmith.operators.asof import enrich_as_of
    from barsmith.sources.tables import read_bars
    from tests.conftest import sf_dir

    bars = read_bars(spark, sf_dir("sf0.01"))
    series = enrich_series(bars).where(F.col("time") == minute)
    assert Counter(map(tuple, enrich_as_of(bars, minute).collect())) == Counter(map(tuple, series.collect()))


def test_valid_bars_give_ratios_between_zero_and_one(spark):
    from barsmith.sources.tables import read_bars
    from tests.conftest import sf_dir

    bars = read_bars(spark, sf_dir("sf0.01"))
    clean_keys = bars.groupBy("ticker", "session_date").agg(
        F.min(F.when(F.col("high") >= F.col("low"), 1).otherwise(0)).alias("ok"),
        F.count(F.when(F.col("high").isNull() | F.col("low").isNull(), 1)).alias("nulls"),
    ).where("ok = 1 AND nulls = 0")
    valid = bars.join(clean_keys.select("ticker", "session_date"), ["ticker", "session_date"], "left_semi")
    out = enrich_series(valid).agg(F.min("rangeratio21"), F.max("rangeratio21"), F.count("*")).first()
    assert out[2] > 0 and 0.0 <= out[0] and out[1] <= 1.0


def test_a_flood_of_repeats_in_one_minute(spark):
    # Made-up flood: 200,000 identical bars in one minute among ordinary ones.
    flood = spark.range(200_000).select(
        F.lit("HOT").alias("ticker"), F.lit(SESSION).alias("session_date"), F.lit(1000).alias("time"),
        F.lit(5.0).alias("open"), F.lit(6.0).alias("high"), F.lit(4.0).alias("low"), F.lit(5.5).alias("close"),
        F.lit(1).cast("bigint").alias("volume"),
    ).repartition(16)
    bars = golden_bars(spark).unionByName(flood)
    out = enrich_series(bars)
    hot = out.where("stock = 'HOT'").collect()
    assert len(hot) == 20 and {(r.sma21, r.rangeratio21) for r in hot} == {(5.5, 1.0)}
    assert out.where("stock <> 'HOT'").count() == enrich_series(golden_bars(spark)).count()


def test_first_bars_of_one_large_session_are_counted_by_many_tasks(spark):
    from barsmith.operators import rankings

    # Invented bars: BIG has 4,000 with repeats and nulls, a second series stays below the cap.
    rng = random.Random(4)
    rows = [("BIG", SESSION, rng.randrange(900, 960), rng.choice([None, 1.0, 2.0, 3.0]), 1.0, 1.0, rng.random(), k % 5) for k in range(3900)]
    rows += rows[:100] + [("SMALL", SESSION, 930, 1.0, 1.0, 1.0, 1.0, k) for k in range(50)]
    bars = spark.createDataFrame(rows, BARS_DDL)
    big = sorted((r for r in rows if r[0] == "BIG"), key=lambda r: [(v is not None, v or 0) for v in r[2:7]])
    for n in (60, 1777, 3999):
        found = [tuple(r) for r in rankings.first_n_bars(bars, n).collect()]
        assert Counter(r[:7] for r in found if r[0] == "BIG") == Counter(r[:7] for r in big[:n])
        assert sum(r[0] == "SMALL" for r in found) == 50
    # Spark would join ranges as small as these.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranged = rankings.in_ranges(bars.where("ticker = 'BIG'"))
        assert Counter(tuple(r)[:7] for r in rankings._first_of_ranges(ranged, 1777).collect()) == Counter(r[:7] for r in big[:1777])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = ranged.groupBy("_range").agg(F.sum("_copies").alias("bars")).collect()
    assert len(ranges) == 8 and max(r.bars for r in ranges) < 1500
