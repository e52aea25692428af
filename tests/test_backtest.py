"""Trades against a walk through each session, and against rows worked out by hand."""

from collections import defaultdict

from barsmith.operators import backtest, candles
from barsmith.operators.indicators import enrich_series
from barsmith.schemas import BAR_COLUMNS, STORED_BARS
from barsmith.sources.tables import read_minute_bars
from tests.conftest import sf_dir
from tests.test_candles import DAY, _rows


def _walk(rows):
    """Trades of one session from its (time, close, average) rows in order."""
    trades, bought = [], None
    for place, (time, close, average) in enumerate(rows):
        side = 0 if abs(close - average) <= 1e-9 * abs(close) else close - average
        last = place == len(rows) - 1
        if bought is None:
            if side > 0 and not last:
                bought = place
        elif side < 0 or last:
            paid = rows[bought][1]
            trades.append((rows[bought][0], time, paid, close, place - bought, (close - paid) / paid if paid else None))
            bought = None
    return trades


def test_trades_worked_out_by_hand(spark):
    closes = {"UP": [1.0, 3.0, 4.0, 1.0, 9.0], "LATE": [2.0, 2.0, 3.0], "HOLD": [1.0, 2.0, None, 3.0], "ONE": [5.0]}
    stored = [(t, 930 + k, 1.0, 1.0, 1.0, c, 1, 1) for t, own in closes.items() for k, c in enumerate(own)]
    found = sorted(tuple(r) for r in backtest.backtest_sma_cross(_rows(spark, STORED_BARS, stored)).collect())
    assert found == [("HOLD", DAY, 931, 933, 2.0, 3.0, 1, 0.5), ("UP", DAY, 931, 933, 3.0, 1.0, 2, -2 / 3)]


def test_trades_equal_a_walk_through_stored_sessions(spark):
    stored = read_minute_bars(spark, sf_dir("sf0.001"))
    sessions = defaultdict(list)
    for r in enrich_series(candles.apply_corrections(stored).select(*BAR_COLUMNS)).collect():
        if r.close is not None and r.sma21 is not None:
            sessions[r.stock, r.session_date].append((r.time, r.close, r.sma21))
    expected = sorted((*key, *trade) for key, rows in sessions.items() for trade in _walk(sorted(rows)))
    assert expected and sorted(tuple(r) for r in backtest.backtest_sma_cross(stored).collect()) == expected
