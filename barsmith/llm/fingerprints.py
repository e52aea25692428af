"""SimHash fingerprints of documents and a search for close ones, with Spark expressions only.

Every word of a text votes on 64 bits with the hash of its lower-cased form; a word that occurs
often votes as often, so frequent terms weigh more.  A bit is set where the votes for it
outnumber those against.

Two votes travel in one long (32 bits each), so 32 sums hold all 64 counts.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PAIR = 0x0000000100000001  # lowest bit of each half of a long


def terms(text: Column) -> Column:
    """Lower-cased words of a text; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")


def _votes(term: Column) -> list[Column]:
    hashed = F.xxhash64(term)
    return [F.sum(F.shiftrightunsigned(hashed, k).bitwiseAND(F.lit(_PAIR))).alias(f"_v{k}") for k in range(32)]


def _bits() -> Column:
    """The fingerprint from the summed votes: bit k and k + 32 are the halves of sum k."""
    out = F.lit(0).cast("long")
    half = F.col("_terms") / 2
    for k in range(32):
        low = F.col(f"_v{k}").bitwiseAND(F.lit(0xFFFFFFFF)) > half
        high = F.shiftrightunsigned(f"_v{k}", 32) > half
        out = out.bitwiseOR(F.when(low, F.lit(1 << k)).otherwise(F.lit(0)).cast("long"))
        out = out.bitwiseOR(F.when(high, F.lit((1 << (k + 32)) - (1 << 64 if k == 31 else 0))).otherwise(F.lit(0)).cast("long"))
    return out


def fingerprint_texts(rows: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (its 64 bits as a long) for each distinct value of ``keys``.

    Texts without words (null, empty, blank) have fingerprint 0.  Rows that share their keys
    vote together, so keys should name a row.  Rows already partitioned by some of
    the keys aren't shuffled again.
    """
    words = rows.select(*keys, F.explode_outer(terms(F.col(text))).alias("_term"))
    counts = words.groupBy(*keys).agg(F.count("_term").alias("_terms"), *_votes(F.coalesce("_term", F.lit(""))))
    return counts.select(*keys, F.when(F.col("_terms") > 0, _bits()).otherwise(F.lit(0).cast("long")).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def within_distance(prints: DataFrame, queries: DataFrame, distance: int, blocks: int | None = None) -> DataFrame:
    """``query``, ``fingerprint`` and ``distance`` for all distinct fingerprints within ``distance`` bits of a query's.

    Both inputs hold ``fingerprint``; repeated and null ones count once and not at all.  The 64 bits
    are cut into ``blocks`` (``distance`` + 2 unless given); close fingerprints agree on all but
    ``distance`` of them.  One table per choice of agreeing blocks, keyed by their bits, therefore finds every pair.
    """
    blocks = blocks or distance + 2
    if blocks <= distance:
        raise ValueError("more blocks than the distance are needed")
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = []
    for agree in combinations(range(blocks), blocks - distance):
        mask = sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in agree)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)

    def tables(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(k).alias("t"), F.col(name).bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(masks)])
        return rows.where("fingerprint IS NOT NULL").select(F.col("fingerprint").alias(name)).distinct().select(name, F.explode(keys).alias("k")).select(name, "k.t", "k.key")

    far = F.bit_count(F.col("query").bitwiseXOR(F.col("found")))
    met = tables(queries, "query").join(tables(prints, "found"), ["t", "key"]).where(far <= distance)
    return met.select("query", F.col("found").alias("fingerprint"), far.alias("distance")).distinct()
