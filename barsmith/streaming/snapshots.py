"""Active tickers per minute, recorded continuously as snapshot pages arrive.

Pages arrive in ``taken_at`` order.  Each (snapshot_minute, ticker) is kept
once with streaming deduplication; the watermark on ``snapshot_minute`` lets
Spark drop the deduplication state of minutes that can no longer recur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.operators.activity import snapshot_active_entries

DEDUP_HORIZON = "10 minutes"

ACTIVE_TICKERS = T.StructType(
    [
        T.StructField("snapshot_minute", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)


def active_tickers_stream(pages: DataFrame, horizon: str = DEDUP_HORIZON) -> DataFrame:
    """Appended (snapshot_minute, ticker) rows, each once, partitionable by snapshot_date."""
    active = snapshot_active_entries(pages)
    unique = active.withWatermark("snapshot_minute", horizon).dropDuplicates(["snapshot_minute", "ticker"])
    return unique.withColumn("snapshot_date", F.to_date("snapshot_minute"))
