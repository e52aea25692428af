"""Rankings, caps and distributions over enriched bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.indicators import PRICE_COLUMNS, SERIES_KEY, series_order
from barsmith.schemas import ENRICHED_COLUMNS
from barsmith.session import shared_work_dir

VENDOR_PAGE_CAP = 50_000


def top_range_ratio_by_minute(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Per (session_date, time), rows whose ratio is among the k largest; ties share a rank.

    ``rank`` over the minute is planned as a partial top-k before the shuffle,
    so a crowded minute sends at most k-plus-ties rows per map task.
    """
    rows = enriched.where(F.col("rangeratio21").isNotNull())
    w = Window.partitionBy("session_date", "time").orderBy(F.col("rangeratio21").desc())
    ranked = rows.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
    return ranked.select(*ENRICHED_COLUMNS, F.col("rank").cast("int").alias("rank"))


def session_close_indicators(enriched: DataFrame) -> DataFrame:
    """Each (stock, session_date)'s enriched rows at its latest emitted minute."""
    w = Window.partitionBy("stock", "session_date").orderBy(F.col("time").desc())
    last = enriched.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1)
    return last.select(*ENRICHED_COLUMNS)


def first_n_bars(stored: DataFrame, n: int = VENDOR_PAGE_CAP) -> DataFrame:
    """The first n bars of every (ticker, session_date) in series order, all columns.

    Bars are counted first, by key alone.  Series of up to n bars stay as they are, which without
    larger ones needs no shuffle of bars at all.
    """
    key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SERIES_KEY]
    counted = stored.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("_bars")).where(F.col("_bars") > n)
    large = counted.select(*[F.col(c).alias(f"_{c}") for c in SERIES_KEY])
    if large.isEmpty():
        return stored
    rows = in_ranges(stored.join(large, key, "left_semi"))
    return stored.join(large, key, "left_anti").unionByName(_first_of_ranges(rows, n).select(*stored.columns))


def in_ranges(bars: DataFrame) -> DataFrame:
    """Distinct rows with ``_copies`` and ``_range``: ranges follow each other in series order, and a large series has many.

    Copies are counted map-side, so a pile of repeats is one row.  The ranges are kept in the shared folder, as
    Spark could cut them elsewhere if it made them twice.
    """
    shared_work_dir(bars.sparkSession)
    others = [c for c in bars.columns if c not in (*SERIES_KEY, "time", *PRICE_COLUMNS)]
    rows = bars.groupBy(*bars.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return rows.repartitionByRange(*SERIES_KEY, *series_order(), *others).withColumn("_range", F.spark_partition_id()).checkpoint()


def _first_of_ranges(rows: DataFrame, n: int) -> DataFrame:
    """The first n bars of every series: a running count over ranges, then one within each range that the cut can reach."""
    part = [*SERIES_KEY, "_range"]
    behind = Window.partitionBy(*SERIES_KEY).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    held = rows.groupBy(*part).agg(F.sum("_copies").alias("_held"))
    before = held.select(*[F.col(c).alias(f"_of{c}") for c in part], F.coalesce(F.sum("_held").over(behind), F.lit(0)).alias("_before")).where(F.col("_before") < n)
    reached = rows.join(before, [F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in part])
    within = Window.partitionBy(*part).orderBy(*series_order()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(n) - F.col("_before") - F.coalesce(F.sum("_copies").over(within), F.lit(0))
    kept = reached.withColumn("_keep", F.least(F.col("_copies"), left)).where(F.col("_keep") > 0)
    return kept.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_keep").cast("int"))))


def range_ratio_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per session: exact count and approximate 50th, 90th and 99th percentile ratios.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of n) that merges map-side, so no session's values are
    gathered in one place.
    """
    values = enriched.where(F.col("rangeratio21").isNotNull())
    q = F.percentile_approx("rangeratio21", [0.5, 0.9, 0.99], accuracy)
    agg = values.groupBy("session_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "session_date",
        F.col("n").cast("long").alias("n"),
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
