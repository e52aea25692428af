"""One bar table from several feeds, so that a minute that more than one of them covers counts once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.indicators import PRICE_COLUMNS, SERIES_KEY


def merge_bar_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """The bar of the most trusted feed for every (ticker, session_date, time) that any of ``feeds`` holds.

    ``feeds`` maps names to bars, the most trusted first.  A bar is taken whole: a null in it is never filled from another
    feed.  Among several bars of one feed the greatest open, then high, low, close and volume counts (null lowest, NaN highest).
    ``source`` names the feed taken and ``feeds`` is how many hold the minute.

    Everything is one aggregation, combined before the shuffle, so repeats within a feed cost little.
    """
    key, rest = [*SERIES_KEY, "time"], [*PRICE_COLUMNS, "volume"]
    tagged = None
    for trust, bars in enumerate(feeds.values()):
        own = bars.select(*key, F.struct(F.lit(-trust).alias("trust"), *rest).alias("bar"), F.lit(1 << trust).alias("held"))
        tagged = own if tagged is None else tagged.unionByName(own)
    merged = tagged.groupBy(*key).agg(F.max("bar").alias("bar"), F.bit_count(F.bit_or("held")).cast("long").alias("feeds"))
    names = F.array(*map(F.lit, feeds))
    return merged.select(*key, *[F.col(f"bar.{c}").alias(c) for c in rest], F.get(names, -F.col("bar.trust")).alias("source"), "feeds")
