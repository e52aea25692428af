"""Vectorised views of text batches: words, word hashes and character n-grams.

A batch of texts becomes one byte array in which every text is followed by a
space, so one numpy pass serves thousands of short documents.  Words are runs
of anything but the six ASCII white-space bytes (space, tab to carriage
return); null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barsmith.session import ship_package

CHUNK_BYTES = 1 << 20
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Odd multiplier of the polynomial hash, its inverse modulo 2**64, and random values for bytes.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package, and hand them whole texts in small batches.

    Spark's default of 10,000 rows a batch suits narrow rows; with texts it takes hundreds of
    megabytes in every worker.  A number set by the user stays.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, "1000")


def schema_with(rows: DataFrame, added: str) -> StructType:
    """The schema of ``rows`` followed by the columns that ``added`` declares."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(added).fields])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of a 64-bit multiplier, extended on demand."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = self.values[-1:] * self.base
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each (a longer text stands alone)."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64) + 1
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        base = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield at, stop
        at = stop


def joined(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, a space after each, and the offsets at which they start (and the last one ends)."""
    parts = [(t.lower() if lower else t).encode("utf-8", "replace") if t else b"" for t in texts.to_pylist()]
    sizes = np.fromiter((len(p) + 1 for p in parts), dtype=np.int64, count=len(parts))
    starts = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum(sizes, out=starts[1:])
    return np.frombuffer(b" ".join([*parts, b""]), dtype=np.uint8), starts


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in ``data``, which must end in white space."""
    space = np.concatenate([[True], _SPACE[data]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values in every span."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _UP.upto(len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(values) + 1)[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    return span_hashes(_BYTE_VALUES[data], starts, ends)


def gram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` consecutive values."""
    if len(values) < n:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _UP.upto(len(values)), out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * _DOWN.upto(len(values) - n + 1))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` consecutive values."""
    have, out = 1, values
    while have * 2 <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    rest = width - have
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def character_grams(data: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and packed bytes of the ``n``-byte grams (``n`` up to 8) that stay within a word.

    The word's surrounding white space counts as its first and last character, as one space.
    """
    plain = np.where(_SPACE[data], np.uint8(32), data)
    if len(plain) < n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    m = len(plain) - n + 1
    inner = np.zeros(m, dtype=bool)
    packed = np.zeros(m, dtype=np.uint64)
    for k in range(n):
        part = plain[k : k + m]
        packed |= part.astype(np.uint64) << np.uint64(8 * k)
        if 0 < k < n - 1:
            inner |= part == 32
    at = np.flatnonzero(~inner)
    return at, packed[at]


def sums_per_text(at: np.ndarray, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values``, found at ascending byte positions ``at``, within each text."""
    total = np.zeros(len(values) + 1, dtype=np.float64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[np.searchsorted(at, offsets)])
