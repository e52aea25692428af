"""Count tables of a fixed size, filled by many tasks and merged block by block.

Each task counts into cells of one large table and sends only the cells it
touched; rows of one block meet in one task, which adds them up as they stream
past.  Memory is one block per merged block, whatever the number of tasks, and
the merged table has a size fixed by its width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BITS = 18
_MERGED = [("block", pa.int32()), ("kept", pa.binary()), ("total", pa.int64())]
SPARSE = "block int, cells binary, counts binary"


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, all lowest bytes first: small ones leave runs of zeros that Spark's shuffle compresses away."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def sparse_rows(cells: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Rows of schema ``SPARSE`` for distinct ascending ``cells`` of a table and their counts.

    Cells travel as the gaps between them.
    """
    block = cells >> BLOCK_BITS
    first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]])) if len(cells) else np.zeros(0, int)
    low = cells & ((1 << BLOCK_BITS) - 1)
    spans = list(zip(first.tolist(), [*first[1:].tolist(), len(cells)]))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(block[first], pa.int32()),
            pa.array([_packed(np.diff(low[a:b], prepend=0)) for a, b in spans], pa.binary()),
            pa.array([_packed(counts[a:b]) for a, b in spans], pa.binary()),
        ],
        names=["block", "cells", "counts"],
    )


def merged_table(parts: DataFrame, width: int, finish: Callable[[np.ndarray], np.ndarray] = lambda counts: counts) -> tuple[np.ndarray, int]:
    """The summed counts of a table given as rows of schema ``SPARSE``, and their total.

    ``width`` is a multiple of the block size.  ``finish`` turns the counts of one block into what is kept of them
    and runs in the tasks, so only its result reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells, counts in zip(*batch.columns):
                into = sums.setdefault(block.as_py(), np.zeros(1 << BLOCK_BITS, dtype=np.int64))
                into[np.cumsum(_unpacked(cells))] += _unpacked(counts)
        for block, into in sums.items():
            yield pa.RecordBatch.from_pylist([{"block": block, "kept": finish(into).tobytes(), "total": int(into.sum())}], pa.schema(_MERGED))

    blocks = width >> BLOCK_BITS
    empty = finish(np.zeros(1 << BLOCK_BITS, dtype=np.int64))
    table, total = np.tile(empty, blocks), 0
    for row in parts.repartition(min(64, blocks), "block").mapInArrow(add, "block int, kept binary, total long").collect():
        table[row.block * len(empty) : (row.block + 1) * len(empty)] = np.frombuffer(row.kept, empty.dtype)
        total += row.total
    return table, total
