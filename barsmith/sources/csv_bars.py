"""Uploaded CSV bar files, stored one row per text line.

Each line is parsed with Spark's CSV parser (``from_csv``) against an
explicit all-text schema, then checked field by field.  A file with any bad
line is rejected whole: the per-file decision is a map-side-combined
aggregation, joined back to the lines (AQE splits a skewed, oversized file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.schemas import BAR_COLUMNS
from barsmith.session import run_folder

FIELDS = ["ticker", "time", "open", "high", "low", "close", "volume"]
_TEXT_SCHEMA = ", ".join(f"{f} STRING" for f in FIELDS)
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_FILE_DATE = r"uploads/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def _is_integer(c: Column, type_name: str) -> Column:
    return F.coalesce(c.rlike(_INTEGER) & c.try_cast(type_name).isNotNull(), F.lit(False))


def _is_decimal(c: Column) -> Column:
    return F.coalesce(c.rlike(_DECIMAL), F.lit(False))


def _field_count(text: Column) -> Column:
    """Number of comma-separated fields, ignoring commas inside double quotes."""
    unquoted = F.regexp_replace(text, r'"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def parse_lines(csv_lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields, ``bad`` flag and ``reason`` (header lines never bad)."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    staged = csv_lines.select(
        "file_name", "line_no", text.alias("text")
    ).select(
        "*",
        F.from_csv(F.col("text"), _TEXT_SCHEMA, _CSV_OPTIONS).alias("f"),
        _field_count(F.col("text")).alias("_fields"),
    )
    f = {name: F.col(f"f.{name}") for name in FIELDS}
    numbers_ok = (
        _is_integer(f["time"], "int")
        & _is_integer(f["volume"], "bigint")
        & _is_decimal(f["open"])
        & _is_decimal(f["high"])
        & _is_decimal(f["low"])
        & _is_decimal(f["close"])
    )
    reason = (
        F.when(F.col("line_no") == 1, F.lit(None).cast("string"))
        .when(F.col("text").rlike(r"^\s*$"), F.lit("blank"))
        .when(F.col("_fields") != len(FIELDS), F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    return staged.select("file_name", "line_no", "f", reason.alias("reason"))


def csv_rejected_files(csv_lines: DataFrame) -> DataFrame:
    """One row per rejected file: line count, bad lines, first bad line and its reason."""
    parsed = parse_lines(csv_lines)
    bad = F.col("reason").isNotNull()
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(bad, True)).alias("bad_lines"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
        F.min_by(F.col("reason"), F.when(bad, F.col("line_no"))).alias("first_reason"),
    )
    return per_file.where(F.col("bad_lines") > 0).select(
        "file_name",
        F.col("lines").cast("int").alias("lines"),
        F.col("bad_lines").cast("int").alias("bad_lines"),
        F.col("first_bad_line").cast("int").alias("first_bad_line"),
        "first_reason",
    )


def load_bars_csv(csv_lines: DataFrame) -> DataFrame:
    """Bars of every accepted file; session_date comes from the file's folder name."""
    parsed = parse_lines(csv_lines)
    rejected = csv_rejected_files(csv_lines).select("file_name")
    accepted = parsed.where(F.col("line_no") > 1).join(rejected, "file_name", "left_anti")
    bars = accepted.select(
        F.col("f.ticker").alias("ticker"),
        F.to_date(F.regexp_extract(F.col("file_name"), _FILE_DATE, 1)).alias("session_date"),
        F.col("f.time").cast("int").alias("time"),
        F.col("f.open").cast("double").alias("open"),
        F.col("f.high").cast("double").alias("high"),
        F.col("f.low").cast("double").alias("low"),
        F.col("f.close").cast("double").alias("close"),
        F.col("f.volume").cast("bigint").alias("volume"),
    )
    return bars.select(*BAR_COLUMNS)


def read_uploaded_files(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded CSV files as lines: (file_name, line_no, line), ready for the load.

    Many tasks can read one file.  Lines are counted in each block of a file, and a running count over its
    blocks gives exact line numbers.  The lines are kept in the shared folder first, so that
    both steps see the same blocks.  ``file_name`` keeps the path from the ``uploads/<session date>/`` folder on,
    which is where the load takes the session date from.  A final newline ends the last line; an empty file has no lines.
    """
    block = ["file_name", "block"]
    folder = run_folder(spark, "uploaded_lines")
    spark.read.option("lineSep", "\n").text(path).select(
        F.regexp_extract("_metadata.file_path", r"(uploads/.*)$", 1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    ).write.parquet(folder)
    lines = spark.read.schema("file_name string, block long, place long, line string").parquet(folder)
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*block).agg(F.count(F.lit(1)).alias("held"))
    before = blocks.select(*block, F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*block).orderBy("place"))
    numbered = lines.withColumn("within", within).join(before, block)
    return numbered.select("file_name", (F.col("before") + F.col("within")).cast("int").alias("line_no"), "line")
