"""Partitioned Parquet tables the jobs publish to.

Tables are external catalog tables over a caller-given folder, partitioned by
``session_date`` (and optionally more columns).  Writes go through Spark's own
commit protocol:

- ``append``: adds rows (JDBC-style append semantics);
- ``replace_sessions``: dynamic partition overwrite, replacing exactly the
  partitions present in the new rows;
- ``replace_session``: static ``INSERT OVERWRITE ... PARTITION (session_date =
  D)``, which also empties a session that now has no rows.

The overwrite mode is an option of the registered table, never a change to
the session's settings, so concurrent jobs in one session do not interfere.

A failed task is retried by Spark.  Dynamic replacement stages new files and
swaps partitions at commit; static replacement clears the partition before
writing, so a job that fails outright is repaired by rerunning it, which is
safe because every replacing write is idempotent.  Reads use an explicit schema so
partition values such as ``0700`` stay text.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _table_name(location: str, overwrite_mode: str) -> str:
    digest = hashlib.sha1(f"{overwrite_mode}:{location}".encode()).hexdigest()[:16]
    return f"barsmith_{overwrite_mode}_{digest}"


def _sql_text(value: str) -> str:
    """Escape a value for a single-quoted SQL string literal."""
    return value.replace("\\", "\\\\").replace("'", "\\'")


def _ddl(schema: T.StructType, skip: Sequence[str] = ()) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in skip)


def ensure_table(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    partition_cols: Sequence[str],
    fmt: str = "parquet",
    overwrite_mode: str = "static",
) -> str:
    """Register (once per session) an external table over ``location``.

    ``overwrite_mode`` is the table's own ``partitionOverwriteMode`` option, so
    no session setting is changed: ``static`` replaces every partition that
    matches the statement's partition spec, ``dynamic`` only those that
    receive rows.  One folder may be registered under both modes.
    """
    name = _table_name(location, overwrite_mode)
    data = _ddl(schema, partition_cols)
    parts = ", ".join(f"`{c}` {schema[c].dataType.simpleString()}" for c in partition_cols)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({data}, {parts}) USING {fmt} "
        f"OPTIONS (partitionOverwriteMode '{overwrite_mode}') "
        f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)}) "
        f"LOCATION '{_sql_text(location)}'"
    )
    return name


def _insert(
    df: DataFrame,
    location: str,
    schema: T.StructType,
    partition_cols: Sequence[str],
    overwrite: bool,
    static: dict[str, str] | None = None,
    fmt: str = "parquet",
    overwrite_mode: str = "static",
) -> None:
    spark = df.sparkSession
    name = ensure_table(spark, location, schema, partition_cols, fmt, overwrite_mode)
    static = static or {}
    view = f"barsmith_rows_{uuid.uuid4().hex}"
    data_cols = [f.name for f in schema.fields if f.name not in partition_cols]
    dynamic_cols = [c for c in partition_cols if c not in static]
    df.select(*data_cols, *dynamic_cols).createOrReplaceTempView(view)
    spec = ", ".join(f"`{c}` = {static[c]}" if c in static else f"`{c}`" for c in partition_cols)
    cols = ", ".join(f"`{c}`" for c in [*data_cols, *dynamic_cols])
    verb = "INSERT OVERWRITE TABLE" if overwrite else "INSERT INTO TABLE"
    try:
        spark.sql(f"{verb} {name} PARTITION ({spec}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def append(
    df: DataFrame,
    location: str,
    schema: T.StructType,
    partition_cols: Sequence[str] = ("session_date",),
    fmt: str = "parquet",
) -> None:
    """Append rows; existing partitions keep their rows, and each gets few new files."""
    rows = df.select(*[f.name for f in schema.fields]).hint("rebalance", *map(F.col, partition_cols))
    _insert(rows, location, schema, partition_cols, False, fmt=fmt)


def replace_sessions(
    df: DataFrame,
    location: str,
    schema: T.StructType,
    partition_cols: Sequence[str] = ("session_date",),
    fmt: str = "parquet",
) -> None:
    """Replace exactly the partitions that the new rows fall in; others stay."""
    _insert(df, location, schema, partition_cols, True, fmt=fmt, overwrite_mode="dynamic")


def replace_partition(
    df: DataFrame,
    location: str,
    schema: T.StructType,
    static: dict[str, str],
    partition_cols: Sequence[str],
    fmt: str = "parquet",
) -> None:
    """Replace the partition named by ``static`` (SQL literals) wholly, even with no rows."""
    _insert(df, location, schema, partition_cols, True, static=static, fmt=fmt, overwrite_mode="static")


def replace_session(
    df: DataFrame,
    location: str,
    schema: T.StructType,
    session_date: str,
    partition_cols: Sequence[str] = ("session_date",),
) -> None:
    """Replace session ``session_date`` wholly (all sub-partitions), even with no rows."""
    session_date = dt.date.fromisoformat(str(session_date)).isoformat()
    rows = df.where(df["session_date"] == session_date)
    replace_partition(rows, location, schema, {"session_date": f"DATE'{session_date}'"}, partition_cols)


def path_exists(spark: SparkSession, location: str) -> bool:
    """True when ``location`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def any_path(spark: SparkSession, pattern: str) -> bool:
    """True when a path matches ``pattern``; ``*`` stands for any name of one level."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def remove_own_folder(spark: SparkSession, location: str) -> None:
    """Delete a staging folder that the calling job created in this run."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_table(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read a published table back by path with its declared schema and column order."""
    return spark.read.schema(schema).parquet(location).select(*[f.name for f in schema.fields])
