"""Remove passages that already stand in an earlier document.

A window is ``window`` consecutive words of one document.  Every word covered by
a window whose word sequence also starts in a document with a smaller id is
removed; windows are judged on the texts as given, not on what is left.

How it works:

1. Every window is represented by its *anchor*, the smallest hash among the
   half-window word runs inside it.  Equal windows have equal anchors, and
   neighbouring windows mostly share one, so anchors are about thirteen times
   fewer than windows and a window is never more frequent than its anchor.
2. Each partition counts its anchors into a count-min sketch.  The merged sketch
   never underestimates, so a window estimated to occur once does occur once.
3. A second pass sends only the windows estimated repeated, packed per shard of
   the anchor hash, to an exact comparison of 128 bits per window.  Windows that
   repeat within one chunk are settled there, so a passage that stands in a third
   of all documents sends one entry per chunk and not one per document.

The sketch has a fixed size, which bounds what is broadcast.  A corpus that
outgrows it makes the second pass larger but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.blocks import SPARSE, merged_table, sparse_rows
from barsmith.llm.bytegrams import chunks, gram_hashes, joined, mix, prepare_workers, schema_with, sliding_min, word_hashes, words

SKETCH_BITS = 26  # cells of one row of the sketch; two rows of bits make 16 MB to broadcast
# One row per shard and chunk; the binaries hold one value per run of windows, ``hashes`` one per window.
_RUN_VALUES = {"doc": np.int64, "row": np.int64, "start": np.int32, "size": np.int32, "anchor": np.uint64, "hashes": np.uint64}
_PACKED = "shard long, " + ", ".join(f"{name} binary" for name in _RUN_VALUES)
_SPANS = "doc_id long, row_key long, start int, size int"
_ROW_SEEDS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
WINDOWS_PER_SHARD = 1_000_000


def _anchored(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index, word position, hash and anchor of every window of the texts."""
    data, offsets = joined(texts)
    starts, ends = words(data)
    hashes = word_hashes(data, starts, ends)
    half = window // 2
    runs = gram_hashes(hashes, window - half)
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    windows = gram_hashes(hashes, window)
    if not len(windows):
        none = np.zeros(0, dtype=np.int64)
        return none, none, windows, windows
    anchors = sliding_min(runs, half + 1)
    inside = np.flatnonzero(text[: len(windows)] == text[window - 1 :])
    return text[inside], inside - first[text[inside]], windows[inside], anchors[inside]


def _run_starts(text: np.ndarray, position: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Where a run of neighbouring windows with one anchor begins."""
    if not len(text):
        return np.zeros(0, dtype=np.int64)
    change = (text[1:] != text[:-1]) | (position[1:] != position[:-1] + 1) | (anchor[1:] != anchor[:-1])
    return np.flatnonzero(np.concatenate([[True], change]))


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(anchors * np.uint64(_ROW_SEEDS[row])) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits)


def repeated_cells(docs: DataFrame, window: int, bits: int) -> tuple[np.ndarray, int]:
    """Which cells of the merged two-row sketch count two or more, packed to bits; and the number of anchors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            texts = batch.column(0)
            for a, b in chunks(texts):
                text, position, _, anchor = _anchored(texts.slice(a, b - a), window)
                found.append(anchor[_run_starts(text, position, anchor)])
        if found:
            anchors = np.concatenate(found)
            for row in range(len(_ROW_SEEDS)):
                yield sparse_rows(*np.unique(_cells(anchors, row, bits), return_counts=True))

    counts = docs.select("text").mapInArrow(count, SPARSE)
    repeated, total = merged_table(counts, len(_ROW_SEEDS) << bits, lambda block: np.packbits(block >= 2))
    return repeated, total // len(_ROW_SEEDS)


def _earlier(doc: np.ndarray, window_hash: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window: whether an equal one has a smaller document id, and whether it is the one to keep for its kind."""
    order = np.lexsort((doc, anchor, window_hash))
    d, h, a = doc[order], window_hash[order], anchor[order]
    first = np.concatenate([[True], (h[1:] != h[:-1]) | (a[1:] != a[:-1])]) if len(order) else np.zeros(0, dtype=bool)
    least = d[first][np.cumsum(first) - 1] if len(order) else d
    later, lead = np.zeros(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
    later[order] = d > least
    lead[order] = d == least
    return later, lead


def _sizes(first: np.ndarray, total: int) -> np.ndarray:
    return np.diff(np.concatenate([first, [total]]).astype(np.int64))


def _chosen_runs(owner: np.ndarray, position: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring chosen windows of one owner: owner, first position and number of windows."""
    o, p = owner[chosen], position[chosen]
    first = _run_starts(o, p, np.zeros(len(o), dtype=np.uint8))
    return o[first], p[first], _sizes(first, len(o))


def _row_key() -> Column:
    """Tells apart rows that share a document id but not their text."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def covered_spans(docs: DataFrame, window: int, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Runs of windows (doc_id, row_key, start, size) whose words also start in a document with a smaller id."""
    spark = docs.sparkSession
    prepare_workers(spark)
    repeated, anchors = repeated_cells(docs, window, sketch_bits)
    sketch = spark.sparkContext.broadcast(repeated)
    shards = max(64, anchors * window // 4 // WINDOWS_PER_SHARD)

    def known(anchor: np.ndarray) -> np.ndarray:
        hit = np.ones(len(anchor), dtype=bool)
        for row in range(len(_ROW_SEEDS)):
            cell = _cells(anchor, row, sketch_bits)
            hit &= (sketch.value[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
        return hit

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column(2)):
                docs, keys = np.asarray(batch.column(0))[a:b], np.asarray(batch.column(1))[a:b]
                text, position, hashes, anchor = _anchored(batch.column(2).slice(a, b - a), window)
                runs = _run_starts(text, position, anchor)
                keep = np.repeat(known(anchor[runs]), _sizes(runs, len(text)))
                text, position, hashes, anchor = text[keep], position[keep], hashes[keep], anchor[keep]
                later, lead = _earlier(docs[text], hashes, anchor)
                rows = []
                if later.any():  # settled here: passed on in a shard of their own
                    t, p, n = _chosen_runs(text, position, later)
                    own = -1 - int(mix(keys[t[:1]].view(np.uint64))[0] % np.uint64(shards))
                    rows.append((own, docs[t], keys[t], p, n, t[:0], t[:0]))
                text, position, hashes, anchor = text[lead], position[lead], hashes[lead], anchor[lead]
                runs = _run_starts(text, position, anchor)
                sizes, shard = _sizes(runs, len(text)), (anchor[runs] % np.uint64(shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                hashes = hashes[np.argsort(np.repeat(shard, sizes), kind="stable")]
                runs, sizes, shard = runs[order], sizes[order], shard[order]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                cuts = np.flatnonzero(np.diff(shard, prepend=-1)).tolist()
                for x, y in zip(cuts, [*cuts[1:], len(shard)]):
                    r = runs[x:y]
                    t = text[r]
                    rows.append((int(shard[x]), docs[t], keys[t], position[r], sizes[x:y], anchor[r], hashes[ends[x] : ends[y]]))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[0] for r in rows], pa.int64())]
                        + [pa.array([r[k].astype(t).tobytes() for r in rows], pa.binary()) for k, t in enumerate(_RUN_VALUES.values(), 1)],
                        names=["shard", *_RUN_VALUES],
                    )

    def compare(table: pa.Table) -> pa.Table:
        doc, row, start, size, anchor, hashes = (np.frombuffer(b"".join(table.column(n).to_pylist()), t) for n, t in _RUN_VALUES.items())
        if table.column("shard")[0].as_py() >= 0:
            run = np.repeat(np.arange(len(size)), size)
            position = start[run] + np.arange(len(run)) - (np.cumsum(size) - size)[run]
            later, _ = _earlier(doc[run], hashes, anchor[run])
            run, start, size = _chosen_runs(run, position, later)
            doc, row = doc[run], row[run]
        return pa.table([pa.array(doc), pa.array(row), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32))], names=["doc_id", "row_key", "start", "size"])

    packed = docs.select("doc_id", _row_key(), "text").mapInArrow(pack, _PACKED)
    return packed.groupBy("shard").applyInArrow(compare, _SPANS)


def remove_repeated_passages(docs: DataFrame, window: int = 50, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Every row of ``docs`` with ``kept_text``, ``n_words`` and ``n_removed``; all its columns stay.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Kept words are joined by single spaces.
    A null text has no words and gives an empty kept text.  Rows without a doc_id are
    compared with nothing and lose nothing.  Rows that share a doc_id count as one
    document: none of them is earlier than another.  A column of the input
    named like one of the three results is replaced.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed")
    spans = covered_spans(docs.where("doc_id IS NOT NULL"), window, sketch_bits)
    # Longer than any column name of the input, so that none clashes.
    doc, row, covered = (name.ljust(1 + max(map(len, docs.columns)), "_") for name in ("_doc", "_row", "_spans"))
    spans = spans.groupBy(F.col("doc_id").alias(doc), F.col("row_key").alias(row)).agg(F.collect_list(F.struct("start", "size")).alias(covered))
    same = (F.col("doc_id") == F.col(doc)) & (F.xxhash64("doc_id", "text") == F.col(row))
    found = docs.join(spans, same, "left").drop(doc, row)
    schema = schema_with(docs, "kept_text string, n_words long, n_removed long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(batch.schema.get_field_index("text")), batch.column(batch.schema.get_field_index(covered))
            for a, b in chunks(texts, 16 << 20):
                kept, total, removed = [], [], []
                for text, own in zip(texts.slice(a, b - a).to_pylist(), spans.slice(a, b - a).to_pylist()):
                    tokens = (text or "").encode("utf-8", "replace").split()
                    total.append(len(tokens))
                    if own:
                        out = np.zeros(len(tokens) + 1, dtype=np.int32)
                        for s in own:
                            if s["start"] < len(tokens):
                                out[s["start"]] += 1
                                out[min(len(tokens), s["start"] + s["size"] + window - 1)] -= 1
                        stay = np.cumsum(out[:-1]) == 0
                        tokens = [tokens[i] for i in np.flatnonzero(stay)]
                    removed.append(total[-1] - len(tokens))
                    kept.append(b" ".join(tokens).decode("utf-8"))
                part = batch.slice(a, b - a)
                columns = [part.column(i) for i, n in enumerate(part.schema.names) if n != covered]
                names = [n for n in part.schema.names if n != covered]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                    names=[*names, "kept_text", "n_words", "n_removed"],
                )

    return found.mapInArrow(cut, schema)
