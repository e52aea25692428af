"""Readers for the stored source tables, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barsmith import schemas

TABLE_SCHEMAS = {
    "minute_bars": schemas.STORED_BARS,
    "bar_payloads": schemas.PAYLOADS,
    "bar_csv_lines": schemas.CSV_LINES,
    "watchlist_lines": schemas.WATCHLIST_LINES,
    "market_snapshots": schemas.SNAPSHOTS,
    "vendor_responses": schemas.ANSWERS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its explicit schema (no inference pass)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "minute_bars")


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars without their arrival time, in the BARS schema."""
    return read_minute_bars(spark, root).select(*schemas.BAR_COLUMNS)


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_payloads")


def read_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_csv_lines")


def read_watchlist_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist_lines")


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_snapshots")


def read_answers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vendor_responses")
