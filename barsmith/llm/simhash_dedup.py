"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A document's fingerprint has a bit set where over half of its shingles' hashes have it
set, so texts that share most shingles differ in few bits.  All pairs of fingerprints
within ``max_distance`` bits are found exactly:

* equal fingerprints are folded into one before the search, whatever their number;
* a vantage-point tree splits the fingerprints by their Hamming distance to a vantage
  point.  Of a pair that a boundary separates, the outer one lies within
  ``max_distance`` of the boundary by the triangle inequality, so just those outer
  points are copied inwards and every pair meets in at least one leaf;
* each leaf searches on with a tree of its own, and returns a spanning forest of its
  links rather than all pairs.

The upper tree is fitted on a bounded sample of fingerprints (``SAMPLE``); the sample
only sets where boundaries lie, every fingerprint is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.bytegrams import prepare_workers
from barsmith.llm.components import components, merge_labels
from barsmith.session import shared_work_dir

SAMPLE = 20_000
LEAF = 4_000
_SMALL_LEAF = 256
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words."""
    data = b" ".join((text or "").encode("utf-8", "replace").translate(_LOWER).split())
    if not data:
        return 0
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(data)]
    digest = xxhash.xxh64_intdigest
    if len(starts) <= shingle:
        hashes = [digest(data, 42)]
    else:
        hashes = [digest(data[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :])]
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], dtype="<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every document."""
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _distance(points: np.ndarray, centre: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ centre).astype(np.int16)


def _split(points: np.ndarray, reach: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that halve the points with the fewest copies; None where no split helps."""
    best, found = 0.95, None
    for centre in rng.choice(points, min(6, len(points)), replace=False):
        below = np.cumsum(np.bincount(_distance(points, centre), minlength=65 + reach)) / len(points)
        for radius in range(65):
            inner, outer = below[min(radius + reach, 64)], 1 - below[radius]
            if max(inner, outer) < 0.75 and inner + outer - 1 + max(inner, outer) < best:
                best, found = inner + outer - 1 + max(inner, outer), (centre, radius)
    return found


def _grow(points: np.ndarray, scale: float, leaf: int, reach: int, rng: np.random.Generator) -> tuple | None:
    """Nested (vantage point, radius, inner tree, outer tree); None is a leaf."""
    if len(points) * scale <= leaf or len(points) < 32 or not (cut := _split(points, reach, rng)):
        return None
    far = _distance(points, cut[0])
    inner, outer = points[far <= cut[1] + reach], points[far > cut[1]]
    return (*cut, _grow(inner, scale, leaf, reach, rng), _grow(outer, scale, leaf, reach, rng))


def _leaves(tree: tuple | None, points: np.ndarray, rows: np.ndarray, reach: int, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Leaf number and the rows that belong there or reach over its boundary."""
    if tree is None:
        yield path, rows
        return
    centre, radius, inner, outer = tree
    far = _distance(points[rows], centre)
    yield from _leaves(inner, points, rows[far <= radius + reach], reach, 2 * path)
    yield from _leaves(outer, points, rows[far > radius], reach, 2 * path + 1)


def link_labels(points: np.ndarray, reach: int) -> np.ndarray:
    """For distinct points in one leaf: the first point of each one's linked group."""
    labels = np.arange(len(points))
    tree = _grow(points, 1.0, _SMALL_LEAF, reach, np.random.default_rng(7))
    for _, rows in _leaves(tree, points, labels.copy(), reach):
        for at in range(0, len(rows), 512):
            near = np.bitwise_count(points[rows[at : at + 512], None] ^ points[rows][None, at:]) <= reach
            a, b = np.nonzero(near)
            merge_labels(labels, rows[at + a], rows[at + b])
    return labels


def linked_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` between the ids of distinct fingerprints: a spanning forest of every leaf.

    ``prints`` holds ``id`` and ``fingerprint``, each fingerprint once.
    """
    prepare_workers(prints.sparkSession)
    total = prints.count()
    sample = prints.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()
    points = sample["fingerprint"].to_numpy(np.int64).view(np.uint64)
    tree = _grow(points, total / max(1, len(points)), LEAF, max_distance, np.random.default_rng(11))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.asarray(batch.column(1)).view(np.uint64)
            for leaf, rows in _leaves(tree, points, np.arange(len(points)), max_distance):
                if len(rows):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), leaf)), *(c.take(pa.array(rows)) for c in batch.columns)], names=["leaf", "id", "fingerprint"])

    def search(table: pa.Table) -> pa.Table:
        ids, points = np.asarray(table.column("id")), np.asarray(table.column("fingerprint")).view(np.uint64)
        labels = link_labels(points, max_distance)
        tied = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"a": ids[tied], "b": ids[labels[tied]]})

    placed = prints.select("id", "fingerprint").mapInArrow(assign, "leaf long, id long, fingerprint long")
    return placed.groupBy("leaf").applyInArrow(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    Two documents are linked when their fingerprints differ in ``max_distance`` bits or
    fewer; ``component_id`` is the smallest doc_id reachable over links.  Null and empty
    texts have fingerprint 0 and link like any other.  A row without a doc_id forms no links
    and has a null component.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared_work_dir(docs.sparkSession)
    prints = with_fingerprints(docs, shingle).checkpoint()
    distinct = prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    found = components(linked_fingerprints(distinct, max_distance))
    groups = distinct.join(found, F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", F.expr("IF(doc_id IS NULL, NULL, component_id)").alias("component_id"))
