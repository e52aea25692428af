"""Mix sources to target weights by entropy balancing.

Every document gets a rate between 0 and ``limit`` copies, as even as possible under the one
condition that each source supplies its target number of words.  The solution tilts rates
exponentially in document size, by one multiplier per source, the dual variable of
its condition; Newton steps find it.  Rates become whole copies from the largest
documents down, each size making up for what rounding left over, so a source misses
its target by about half its smallest document.

The multipliers depend on a source's documents only through how many there are of each size.  Every
Newton step sums over these counts in all tasks at once, for all sources together, so a source that
holds most of the corpus is as spread out as the others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.bytegrams import prepare_workers
from barsmith.session import shared_work_dir

SHARDS = 256
STEPS = 100  # Newton steps at most; about ten are usual
STEPS_PER_JOB = 5
SENT_SOURCES = 100_000  # up to so many sources' multipliers go to every task, about 10 MB
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn.  They split ``share`` of all
    words by weight; no source gets more than ``limit`` times its own words, and what is cut goes to the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    most = limit * F.col("source_size")
    ranked = sources.withColumn("weight", weight).withColumn("most", most).withColumn("ratio", F.col("most") / F.col("weight"))
    # A source is full if the level that fills it isn't above the level at which all words are given out.
    upto = Window.orderBy("ratio", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, 0)
    behind = Window.orderBy("ratio", F.asc_nulls_last("source")).rowsBetween(1, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    goal = share * F.sum("source_size").over(every)
    full = F.sum("most").over(upto) + F.col("ratio") * F.coalesce(F.sum("weight").over(behind), F.lit(0.0)) <= goal
    ranked = ranked.withColumn("full", full).withColumn("goal", goal)
    left = F.col("goal") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(every), F.lit(0.0))
    level = left / F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    return ranked.select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * level).cast("double").alias("target"))


def _rate(limit: float) -> Column:
    """Copies per document of a ``size`` under its source's ``tilt``: ``limit`` times a logistic function."""
    if limit <= 1:
        return F.try_divide("target", "source_size")
    tilted = F.lit(float(limit)) / (1 + F.exp(F.lit(math.log(limit - 1)) - F.col("tilt") * F.col("size") / F.col("mean")))
    return F.when(F.col("target") >= limit * F.col("source_size"), F.lit(float(limit))).otherwise(tilted)


def balanced_tilts(counts: DataFrame, targets: DataFrame, limit: float) -> DataFrame:
    """``targets`` with each source's ``mean`` document size and the ``tilt`` at which its documents supply the target.

    ``counts`` has ``source``, ``size`` and the number ``n`` of such documents.  Each round is one Newton step of
    every source that still misses its target; a step that leaves the known bounds is replaced by halving them.
    Sums are of decimals, so their order doesn't matter and reruns agree.
    """
    means = counts.groupBy("source").agg(F.greatest(F.sum(F.col("size") * F.col("n")) / F.sum("n"), F.lit(1e-9)).alias("mean"))
    free = (F.col("source_size") > 0) & (F.col("target") < limit * F.col("source_size")) & F.lit(limit > 1)
    start = [F.lit(x).alias(name) for name, x in (("tilt", 0.0), ("low", -math.inf), ("high", math.inf))]
    state = _with_source(targets, means).select("*", *start, free.alias("open")).checkpoint()
    few = state.count() <= SENT_SOURCES
    for _ in range(0, STEPS, STEPS_PER_JOB):
        if state.where("open").isEmpty():
            break
        for _ in range(STEPS_PER_JOB):
            state = _newton_step(counts, F.broadcast(state) if few else state, limit)
        state = state.checkpoint()
    return state.drop("low", "high", "open")


def _newton_step(counts: DataFrame, state: DataFrame, limit: float) -> DataFrame:
    exact, words, rate = "decimal(38,6)", F.col("size") * F.col("n"), _rate(limit)
    sums = _with_source(counts, state).groupBy(state.columns).agg(
        F.sum((rate * words).cast(exact)).cast("double").alias("got"),
        F.sum((rate * (1 - rate / limit) * F.col("size") / F.col("mean") * words).cast(exact)).cast("double").alias("slope"),
    )
    miss, low, high = F.col("got") - F.col("target"), F.col("low"), F.col("high")
    newton = F.when(F.col("slope") > 0, F.col("tilt") - miss / F.col("slope"))
    wider = F.when(high == math.inf, 2 * F.abs(low) + 1).when(low == -math.inf, -2 * F.abs(high) - 1).otherwise((low + high) / 2)
    return (
        sums.withColumn("open", F.col("open") & (F.abs(miss) > F.greatest(F.lit(1e-3), 1e-9 * F.col("source_size"))))
        .withColumn("low", F.when(F.col("open") & (miss < 0), F.col("tilt")).otherwise(low))
        .withColumn("high", F.when(F.col("open") & (miss >= 0), F.col("tilt")).otherwise(high))
        .withColumn("tilt", F.when(~F.col("open"), F.col("tilt")).when((low < newton) & (newton < high), newton).otherwise(wider))
        .select(state.columns)
    )


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` on ``source``, where null equals null."""
    return left.join(right.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")), how).drop("_of")


def whole_copies(size: np.ndarray, count: np.ndarray, rate: np.ndarray, limit: float) -> np.ndarray:
    """Total copies for all documents of each size, from the largest size down."""
    copies, owed = np.zeros(len(size), dtype=np.int64), 0.0
    for k in np.argsort(-size):
        if size[k]:
            owed += rate[k] * size[k] * count[k]
            copies[k] = int(np.clip(np.rint(owed / size[k]), 0, int(limit) * count[k]))
            owed -= float(copies[k] * size[k])
        else:
            copies[k] = count[k]
    return copies


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, limit: int = 2, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` for every row of ``docs``.

    Size is the number of words; a null text has none, and documents without words get one copy.
    Documents of one source and size get equal copies or differ by one, in an order
    fixed by a hash of id, text and the columns in ``keep``, so reruns agree, also for rows without an id.
    A null source is a source of its own.  The columns named in ``keep`` follow, so that rows with
    null or repeated ids need no join to get their text back; others are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared_work_dir(spark)
    words = F.coalesce(F.expr(r"regexp_count(text, '[^ \\t-\\r]+')"), F.lit(0)).cast("long")
    draw = F.xxhash64("doc_id", "text", *[c for c in keep if c != "text"])
    sized = docs.select("doc_id", "source", words.alias("size"), draw.alias("draw"), F.pmod(draw, F.lit(SHARDS)).cast("int").alias("shard"), *keep)
    sizes = sized.select("doc_id", "source", "size", "draw", "shard").checkpoint()
    cells = sizes.groupBy("source", "size", "shard").agg(F.count("*").alias("n")).checkpoint()
    counts = cells.groupBy("source", "size").agg(F.sum("n").alias("n")).checkpoint()
    rates = _with_source(counts, balanced_tilts(counts, source_targets(sizes, weights, share, limit), limit)).withColumn("rate", _rate(limit))

    def allot(own: pd.DataFrame) -> pd.DataFrame:
        """All copies of the documents of each size of one source."""
        return own.assign(all=whole_copies(own["size"].to_numpy(), own["n"].to_numpy(), own["rate"].to_numpy(), limit))

    source = sizes.schema["source"].dataType.simpleString()
    rates = rates.select("source", "size", "n", "source_size", "target", "rate")
    plan = rates.groupBy("source").applyInPandas(allot, f"source {source}, size long, n long, source_size long, target double, rate double, all long")
    plan = plan.select(F.col("source").alias("of"), F.col("size").alias("wide"), "source_size", "target", F.expr("all div n").alias("each"), (F.col("all") % F.col("n")).alias("spare"))
    # What doesn't divide evenly goes to the first shards, and there to the first documents.
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("shard")) - F.col("n")
    plan = cells.withColumn("before", before).join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("wide"))).drop("of", "wide")
    plan = plan.select(F.col("source").alias("of"), F.col("size").alias("wide"), F.col("shard").alias("part"), "source_size", "target", "each", (F.col("spare") - F.col("before")).alias("more"))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("wide")) & (F.col("shard") == F.col("part"))
    turn = F.row_number().over(Window.partitionBy("source", "size", "shard").orderBy("draw", "doc_id"))
    copies = F.col("each") + (turn <= F.col("more")).cast("long")
    return (
        (sized if keep else sizes).join(plan, same)
        .withColumn("copies", copies)
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *keep)
    )
