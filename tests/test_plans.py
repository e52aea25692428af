"""Plan shape of the flagship enrichment: no Python, bounded exchanges, pushed filters."""

import datetime as dt
import glob
from collections import Counter
from barsmith.operators.asof import sma_as_of
from barsmith.operators.indicators import enrich_series
from barsmith.plans import jobs
from barsmith.schemas import STORED_BARS
from barsmith.sources import tables
from tests.conftest import sf_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_runs_without_python_and_two_exchanges(spark):
    plan = plan_text(enrich_series(tables.read_bars(spark, sf_dir("sf0.001"))))
    assert "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    # The per-minute cap is applied before the first shuffle.
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_as_of_filter_reaches_the_scan(spark):
    plan = plan_text(sma_as_of(tables.read_bars(spark, sf_dir("sf0.001")), 1100))
    assert "PushedFilters: [IsNotNull(time), LessThanOrEqual(time,1100)]" in plan
    assert "ReadSchema: struct<ticker:string,session_date:date,time:int,open:double,high:double,low:double,close:double>" in plan


def test_single_shuffle_variant_gives_the_same_rows(spark):
    from collections import Counter

    bars = tables.read_bars(spark, sf_dir("sf0.001"))
    single = enrich_series(bars, cap_before_shuffle=False)
    assert plan_text(single).count("Exchange hashpartitioning") == 1
    assert Counter(map(tuple, single.collect())) == Counter(map(tuple, enrich_series(bars).collect()))


def test_shuffle_partitions_follow_input_size():
    from barsmith.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 1
    assert shuffle_partitions_for(128 * 1024 * 1024) == 1
    assert shuffle_partitions_for(100 * 1024**4) == 800 * 1024


PURE_JOBS = [
    "enrich_series", "enrich_series_continuous", "indicator_window_sweep", "sma_as_of", "range_ratio_as_of",
    "enrich_as_of", "range_ratio_all_as_of", "session_close_indicators", "top_range_ratio_by_minute",
    "range_ratio_quantiles", "first_n_bars", "enrich_all_sources", "sma_report", "range_ratio_report",
    "carry_forward_close", "active_ticker_counts", "approx_active_ticker_counts", "snapshot_vs_bar_activity",
    "bar_quality_audit", "late_bars", "session_coverage", "watchlist_coverage", "scan_watchlist",
    "flatten_payloads", "payload_triage", "lookup_minute_bars", "epoch_to_local_hhmm", "utc_date_rollover_bars",
    "reconcile_payloads_with_stored", "hhmm_to_epoch", "csv_rejected_files",
]


def test_batch_jobs_plan_no_python_no_pairwise_joins(spark):
    for name in PURE_JOBS:
        plan = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
        for bad in ("Python", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)
