"""Continuous ingest of vendor payloads as they are fetched.

Each micro-batch adds the bars of the latest loadable fetch per listed (ticker,
query_date) to the stored table, in a partition of its own.  A batch that is delivered
again rewrites its partition with the same rows, so every bar is still stored once.

Stored bars know the fetch they came from, and readers take those of the latest one for each
request.  So a refetch replaces the earlier fetch's bars, in whatever order the two were read, and a
batch costs what its own responses cost, however many tickers are stored.  Replaced bars stay on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barsmith.functions.times import epoch_ms_to_date, epoch_ms_to_hhmm
from barsmith.plans import sinks
from barsmith.schemas import BAR_COLUMNS, BARS
from barsmith.sources.payloads import exploded_bars, latest_fetches, listed_payloads, loadable
from barsmith.streaming.sinks import batch_name

STORED_BY_REQUEST = T.StructType(
    [
        *BARS.fields,
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("batch", T.StringType()),
    ]
)
_REQUEST = ["ticker", "request_date"]
_FETCH = ["fetched_at", "request_id", "batch"]


def payload_batch_bars(payloads: DataFrame, symbols: DataFrame, tz: str = "UTC") -> DataFrame:
    """Bars of one batch of responses, tagged with their request."""
    chosen = latest_fetches(loadable(listed_payloads(payloads, symbols)))
    flat = exploded_bars(chosen, "ticker", "query_date", "fetched_at", "request_id")
    return flat.select(
        epoch_ms_to_date(F.col("t"), tz).alias("session_date"),
        epoch_ms_to_hhmm(F.col("t"), tz).alias("time"),
        F.col("o").alias("open"),
        F.col("h").alias("high"),
        F.col("l").alias("low"),
        F.col("c").alias("close"),
        F.bround(F.col("v"), 0).cast("long").alias("volume"),
        "fetched_at",
        "request_id",
        F.col("query_date").alias("request_date"),
        "ticker",
    )


def start_payload_ingest(
    payloads: DataFrame, symbols: DataFrame, location: str, checkpoint: str, tz: str = "UTC"
) -> StreamingQuery:
    """Start the ingest; ``payloads`` is a stream in any order, ``symbols`` a static table."""

    def add(batch: DataFrame, number: int) -> None:
        name = batch_name(batch.sparkSession, checkpoint, number)
        batch.persist()
        try:
            rows = payload_batch_bars(batch, symbols, tz).withColumn("batch", F.lit(name))
            sinks.replace_sessions(rows, location, STORED_BY_REQUEST, ["batch"])
        finally:
            batch.unpersist()

    return payloads.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).start()


def read_stored_bars(spark: SparkSession, location: str) -> DataFrame:
    """The stored bars of the latest fetch for each request."""
    if not sinks.path_exists(spark, location):
        return spark.createDataFrame([], BARS)
    stored = sinks.read_table(spark, location, STORED_BY_REQUEST)
    # A response that came in two batches counts once.
    latest_first = Window.partitionBy(*_REQUEST).orderBy(*[F.col(c).desc() for c in _FETCH])
    fetches = stored.select(*_REQUEST, *_FETCH).distinct().withColumn("_rank", F.row_number().over(latest_first))
    replaced = fetches.where("_rank > 1").drop("_rank")
    return stored.join(replaced, [*_REQUEST, *_FETCH], "left_anti").select(*BAR_COLUMNS)
