"""Ready-made streaming jobs over landing folders of Parquet files.

Each reads new files from a landing folder as they appear, in arrival order,
and appends to a file sink whose checkpoint makes restarts exactly-once.

A batch takes all files that wait, unless ``max_files`` limits it.  Files may land or be read out
of order by up to ``disorder``: rows older than that against the newest ``received_at`` (or snapshot
minute) seen are dropped, and results appear that much later.

Stateful jobs keep their state in ``spark.sql.shuffle.partitions`` partitions,
fixed when the checkpoint is first created: size it to the number of
(ticker, session) keys a micro-batch touches, not to the batch's bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barsmith.schemas import PAYLOADS, SNAPSHOTS, STORED_BARS
from barsmith.streaming.enrich import enrich_stream, range_ratio_report_stream, sma_report_stream
from barsmith.streaming.payloads import start_payload_ingest
from barsmith.streaming.sinks import start_parquet_sink, start_report_sink
from barsmith.streaming.snapshots import active_tickers_stream


# How much older than the newest row read so far a landed row may be and still count.
FILE_DISORDER = "1 hour"


def _landing(spark: SparkSession, schema, folder: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(folder)


def start_enrichment(
    spark: SparkSession, landing: str, output: str, checkpoint: str, late_after_minutes: int = 10, disorder: str = FILE_DISORDER, max_files: int | None = None
) -> StreamingQuery:
    """Enriched bars appended by session as minutes become final."""
    rows = enrich_stream(_landing(spark, STORED_BARS, landing, max_files), late_after_minutes, disorder=disorder)
    return start_parquet_sink(rows, output, checkpoint, ["session_date"])


def start_sma_report(
    spark: SparkSession, landing: str, output: str, checkpoint: str, late_after_minutes: int = 10, disorder: str = FILE_DISORDER, max_files: int | None = None
) -> StreamingQuery:
    """Dense SMA report lines appended as text, one folder per session."""
    lines = sma_report_stream(_landing(spark, STORED_BARS, landing, max_files), late_after_minutes, disorder=disorder)
    return start_report_sink(lines, output, checkpoint)


def start_range_ratio_report(
    spark: SparkSession, landing: str, output: str, checkpoint: str, late_after_minutes: int = 10, disorder: str = FILE_DISORDER, max_files: int | None = None
) -> StreamingQuery:
    """Range-ratio report lines appended as text, one folder per session."""
    lines = range_ratio_report_stream(_landing(spark, STORED_BARS, landing, max_files), late_after_minutes, disorder=disorder)
    return start_report_sink(lines, output, checkpoint)


def start_active_tickers(
    spark: SparkSession, landing: str, output: str, checkpoint: str, disorder: str = FILE_DISORDER, max_files: int | None = None
) -> StreamingQuery:
    """Active (minute, ticker) pairs from snapshot pages, each recorded once."""
    rows = active_tickers_stream(_landing(spark, SNAPSHOTS, landing, max_files), disorder)
    return start_parquet_sink(rows, output, checkpoint, ["snapshot_date"])


def start_payload_load(
    spark: SparkSession, landing: str, symbols: DataFrame, output: str, checkpoint: str, tz: str = "UTC", max_files: int | None = None
) -> StreamingQuery:
    """Stored bars kept equal to a batch load of every fetched payload so far."""
    return start_payload_ingest(_landing(spark, PAYLOADS, landing, max_files), symbols, output, checkpoint, tz)
