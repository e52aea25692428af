"""Market snapshots as a source: which tickers to load for a minute.

Active (minute, ticker) pairs come from :func:`snapshot_active_tickers`; the
payload bars for them are found with an equi-join on (ticker, bar start), so
each bar matches at most one snapshot minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.activity import snapshot_active_tickers
from barsmith.schemas import BAR_COLUMNS
from barsmith.sources.payloads import latest_fetches, loadable, payload_bars


def ingest_active_bars(snapshots: DataFrame, payloads: DataFrame) -> DataFrame:
    """Payload bars (UTC session and minute) of tickers a snapshot shows active in that minute."""
    active = snapshot_active_tickers(snapshots).select(
        "ticker", "snapshot_minute", F.unix_millis(F.col("snapshot_minute")).alias("t")
    )
    chosen = loadable(latest_fetches(payloads))
    bars = payload_bars(chosen, "UTC", keep_t=True)
    matched = bars.join(active, ["ticker", "t"], "inner")
    return matched.select(*BAR_COLUMNS, "snapshot_minute")
