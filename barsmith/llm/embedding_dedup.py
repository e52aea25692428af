"""Near-duplicate vectors, found with a forest of random-projection trees.

Each tree cuts the vectors again and again along random directions, near the median of the
vectors at hand.  Vectors close to a cut go to both sides; how close follows from the largest distance
that two linked vectors can have, so it doesn't shrink with the node.  A pair has to be
separated in every tree to be missed.  Cuts are fitted on a bounded sample (``SAMPLE``); every vector is placed and compared.

A node is cut until no label has many vectors in it, or until most of them lie close to the cut, as in
one large group of near copies.  Such crowded leaves are compared completely, in blocks over many tasks.

Equal vectors are folded into one first.  A leaf returns the number of links per vector and a
spanning forest of them, never the pairs; a pair that shares several leaves is counted in
the first of these only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.bytegrams import mix, prepare_workers
from barsmith.llm.components import components, merge_labels
from barsmith.session import shared_work_dir

TREES = 10
LEAF = 400  # vectors of one label from which a node is cut
SPILL = 0.4  # of the largest distance between linked vectors; two vectors part only if both lie farther than this from the cut
CROWDED = 0.35  # share of a node within the spill from which cutting it gains little
BLOCK = 4_000  # vectors of a crowded leaf that meet as many others in one task
SAMPLE = 20_000
_CELLS = 1 << 22  # similarities held at once


class Forest:
    """Random directions and cuts, fitted on a sample that stands for ``total`` vectors."""

    def __init__(self, sample: np.ndarray, labels: list, total: int, spill: float, trees: int = TREES, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.spill, self.trees = spill, trees
        self.depth = int(np.ceil(2 * np.log2(max(1.0, total / LEAF))))
        self.directions = rng.standard_normal((trees, self.depth, sample.shape[1]))
        self.cuts: list[dict[int, float]] = []
        self.blocks: dict[int, dict] = {}  # of leaves in which a label fills more than one block
        names, label = np.unique(np.array([str(x) for x in labels]), return_inverse=True)
        weight = total / max(1, len(sample))
        for t in range(trees):
            cuts: dict[int, float] = {}
            nodes = {1: np.arange(len(sample))}
            for level in range(self.depth + 1):
                below: dict[int, np.ndarray] = {}
                for node, rows in nodes.items():
                    held = np.bincount(label[rows], minlength=1) * weight
                    if held.max() > LEAF and len(rows) >= 16 and level < self.depth:
                        along = sample[rows] @ self.directions[t, level]
                        cut = float(np.quantile(along, rng.uniform(0.4, 0.6)))
                        if (np.abs(along - cut) <= spill).mean() <= CROWDED:
                            cuts[node] = cut
                            below |= {2 * node: rows[along <= cut + spill], 2 * node + 1: rows[along > cut - spill]}
                            continue
                    if held.max() > BLOCK:
                        self.blocks[t << 40 | node] = {str(names[k]): int(np.ceil(held[k] / BLOCK)) for k in np.flatnonzero(held > BLOCK)}
                nodes = below
            self.cuts.append(cuts)
            if not cuts:  # all in one leaf, so another tree finds nothing new
                self.trees = t + 1
                break

    def leaves(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every leaf that holds any of the vectors, numbered across trees, with their rows."""
        for t in range(self.trees):
            nodes = {1: np.arange(len(vectors))}
            for level in range(self.depth + 1):
                below = {}
                for node, rows in nodes.items():
                    if node not in self.cuts[t]:
                        yield t << 40 | node, rows
                        continue
                    cut, at = self.cuts[t][node], vectors[rows] @ self.directions[t, level]
                    for side, part in ((2 * node, rows[at <= cut + self.spill]), (2 * node + 1, rows[at > cut - self.spill])):
                        if len(part):
                            below[side] = part
                nodes = below

    def shares(self, leaf: int, labels: list) -> np.ndarray | int:
        """In how many blocks the leaf's vectors of each label are compared."""
        of = self.blocks.get(leaf)
        return np.array([of.get(str(x), 1) for x in labels]) if of else 1


def _shared_leaves(codes: np.ndarray, leaf: int) -> np.ndarray:
    """One column for each leaf before ``leaf`` that holds two or more of the vectors, and 1 where it holds a vector."""
    row, column = np.nonzero((codes >= 0) & (codes < leaf))
    _, place, held = np.unique(codes[row, column], return_inverse=True, return_counts=True)
    kept = np.cumsum(held > 1) - 1
    some = held[place] > 1
    found = np.zeros((len(codes), int((held > 1).sum())), dtype=np.float32)
    found[row[some], kept[place[some]]] = 1
    return found


def _compare(vectors: np.ndarray, copies: np.ndarray, leaf: int, codes: np.ndarray, least: float, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links per vector that no earlier leaf counts, and each vector's linked group here.

    Vectors of two sides are compared across only.
    """
    links, labels, copies = np.zeros(len(vectors)), np.arange(len(vectors)), copies.astype(np.float64)
    apart = side.min() != side.max()
    left = np.flatnonzero(side == side.min())
    right = np.flatnonzero(side != side.min()) if apart else left
    earlier = _shared_leaves(codes, leaf)
    step = max(1, _CELLS // max(1, len(right)))
    for at in range(0, len(left), step):
        rows = left[at : at + step]
        near = vectors[rows] @ vectors[right].T >= least
        if not apart:
            near &= right > rows[:, None]
        some = np.flatnonzero(near.any(axis=1))
        merge_labels(labels, rows[some], right[near[some].argmax(axis=1)])
        a, b = np.nonzero(near & (labels[rows][:, None] != labels[right]))  # few are left after that
        merge_labels(labels, rows[a], right[b])
        for x in range(0, earlier.shape[1], 2048):
            near &= earlier[rows, x : x + 2048] @ earlier[right, x : x + 2048].T == 0
        counted = near.astype(np.float64)
        links[rows] += counted @ copies[right]
        links[right] += copies[rows] @ counted
    return links.astype(np.int64), labels


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, trees: int = TREES) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Compares the ``embedding`` (array of floats or doubles) of rows with equal ``label``.  Vectors
    link at a cosine of ``least`` or more, in double precision.  Null, empty or
    zero vectors, those with null or non-finite components, and rows without a label link with
    nothing; so do vectors of different lengths.  Rows that share a vec_id are compared each, but share a group.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    shared_work_dir(spark)
    whole = F.col("embedding").cast("array<double>")
    sound = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(
        (F.size(whole) > 0) & F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(whole, lambda x: x != 0), F.lit(False)
    )
    rows = vectors.select("vec_id", F.when(sound, F.struct(F.col("label").alias("label"), whole.alias("vector"))).alias("of"))
    kinds = rows.where("of IS NOT NULL").groupBy("of").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    kinds = kinds.select("id", "copies", "of.label", "of.vector", F.size("of.vector").alias("width")).checkpoint()

    parts = []
    for width, total in kinds.groupBy("width").count().collect():
        own = kinds.where(F.col("width") == width)
        sample = own.select("label", "vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).collect()
        forest = Forest(_unit(np.array([r.vector for r in sample])), [r.label for r in sample], total, SPILL * float(np.sqrt(max(0.0, 2 - 2 * least))), trees)
        parts.append(_linked(own, forest, least))
    if not parts:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    found = found.checkpoint()
    groups = components(found.where("root IS NOT NULL").select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_kind = kinds.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        F.struct("label", "vector").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component")
    )
    return rows.join(by_kind, "of", "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _linked(kinds: DataFrame, forest: Forest, least: float) -> DataFrame:
    """``id``, links counted in one leaf, and the id it is tied to there (null: none)."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.asarray(batch.column(3).flatten())
            unit = _unit(flat.reshape(batch.num_rows, -1))
            found = list(forest.leaves(unit))
            rows = np.concatenate([r for _, r in found])
            leaf = np.repeat([k for k, _ in found], [len(r) for _, r in found])
            order = np.argsort(rows, kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=batch.num_rows))])
            codes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf[order]))
            vectors = pa.ListArray.from_arrays(pa.array(np.arange(len(unit) + 1) * unit.shape[1], pa.int32()), pa.array(unit.ravel()))
            # A vector of a leaf with several blocks meets every block once, its own included.
            labels = batch.column(2).to_pylist()
            blocks = np.concatenate([np.broadcast_to(forest.shares(k, [labels[i] for i in r] if k in forest.blocks else []), len(r)) for k, r in found])
            own = (mix(np.asarray(batch.column(0)).astype(np.uint64))[rows] % blocks.astype(np.uint64)).astype(np.int64)
            again = np.repeat(np.arange(len(rows)), blocks)
            other = np.arange(len(again)) - (np.cumsum(blocks) - blocks)[again]
            rows, leaf, own = rows[again], leaf[again], own[again]
            pair = np.minimum(own, other) << 31 | np.maximum(own, other)
            for at in range(0, len(rows), 4096):
                take = pa.array(rows[at : at + 4096])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[at : at + 4096]) for x in (leaf, pair, own)] + [batch.column(k).take(take) for k in range(3)] + [vectors.take(take), codes.take(take)],
                    names=["leaf", "pair", "side", "id", "copies", "label", "vector", "codes"],
                )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies = np.asarray(table.column("id")), np.asarray(table.column("copies"))
        vectors = np.asarray(table.column("vector").combine_chunks().flatten()).reshape(len(ids), -1)
        lists = table.column("codes").combine_chunks()
        sizes = np.asarray(lists.value_lengths())
        codes = -1 - np.arange(len(ids))[:, None] * np.ones(sizes.max(), dtype=np.int64)
        codes[np.arange(sizes.max()) < sizes[:, None]] = np.asarray(lists.flatten())
        links, labels = _compare(vectors, copies, table.column("leaf")[0].as_py(), codes, least, np.asarray(table.column("side")))
        tied = labels != np.arange(len(ids))
        some = (links > 0) | tied
        return pa.table({"id": ids[some], "links": links[some], "root": pa.array(ids[labels][some], mask=~tied[some])})

    label = kinds.schema["label"].dataType.simpleString()
    placed = kinds.select("id", "copies", "label", "vector").mapInArrow(
        place, f"leaf long, pair long, side long, id long, copies long, label {label}, vector array<double>, codes array<long>"
    )
    return placed.groupBy("label", "leaf", "pair").applyInArrow(compare, "id long, links long, root long")
