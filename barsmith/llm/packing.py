"""Pack tokenized documents into training sequences of a fixed length.

Every task keeps a fixed number of open windows, whatever the size of its partition.  What a
document has beyond whole windows goes to the open window that it fills best.  When it fits nowhere, the
fullest window is topped up with its beginning and emitted.  What is still open at the end of each
partition is a small share of the corpus; it moves to a few tasks, which pack it the same way.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.bpe import WORDS, ByteBPE, default_tokenizer, token_bytes
from barsmith.llm.bytegrams import chunks, joined, prepare_workers, words
from barsmith.session import run_folder

OPEN_WINDOWS = 64
LEAST_CUT = 16  # no shorter piece is cut off to fill a gap; such gaps are padded
MERGED_WINDOWS = 20_000  # left over, for each task that merges them
_LONG_RUN = 1_000  # bytes of a word from which the encoder that merges with a queue takes over
_ROWS = 1_000
_ID = np.dtype("<u4")
_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())]
)
_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"


class Piece(NamedTuple):
    """Consecutive ids of one document."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Windows:
    """A fixed number of windows being filled; ``add`` returns those that this closes."""

    def __init__(self, length: int, count: int, least_cut: int):
        self.length, self.least_cut = length, least_cut
        self.gaps = [(length, k) for k in range(count)]  # ascending
        self.pieces: list[list[Piece]] = [[] for _ in range(count)]

    def _close(self, slot: int) -> list[Piece]:
        insort(self.gaps, (self.length, slot))
        done, self.pieces[slot] = self.pieces[slot], []
        return done

    def add(self, piece: Piece) -> list[list[Piece]]:
        closed = []
        while len(piece.ids) >= self.length:
            whole, piece = piece.cut(self.length)
            closed.append([whole])
        while len(piece.ids):
            place = bisect_left(self.gaps, (len(piece.ids), -1))
            gap, slot = self.gaps.pop(place if place < len(self.gaps) else 0)
            if gap < len(piece.ids):  # it fits nowhere
                if gap >= self.least_cut:
                    head, piece = piece.cut(gap)
                    self.pieces[slot].append(head)
                closed.append(self._close(slot))
                continue
            self.pieces[slot].append(piece)
            if gap == len(piece.ids):
                closed.append(self._close(slot))
            else:
                insort(self.gaps, (gap - len(piece.ids), slot))
            break
        return closed

    def left(self) -> list[list[Piece]]:
        """The pieces of every window that is still open."""
        return [own for own in self.pieces if own]

    def rest(self) -> Iterator[list[Piece]]:
        """What is still open as full windows and, for the end, windows whose lengths are powers of two."""
        waiting = [piece for own in self.left() for piece in own][::-1]
        size = sum(len(piece.ids) for piece in waiting)
        while size:
            room = self.length if size >= self.length else 1 << (size.bit_length() - 1)
            size, own = size - room, []
            while room:
                piece = waiting.pop()
                if len(piece.ids) > room:
                    piece, later = piece.cut(room)
                    waiting.append(later)
                own.append(piece)
                room -= len(piece.ids)
            yield own


def _emitted(windows: Iterator[tuple[list[Piece], bool]], merging: bool) -> Iterator[pa.RecordBatch]:
    """One row for each piece, of windows given with whether they are still open."""
    first = (2 * TaskContext.get().partitionId() + merging) << 32
    rows: list[tuple] = []
    for number, (own, is_open) in enumerate(windows):
        offset = 0
        for p in own:
            rows.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, first + number, offset, is_open))
            offset += len(p.ids)
        if len(rows) >= _ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)


@lru_cache(maxsize=2)
def _encoder(description: str) -> tuple[tiktoken.Encoding, list[str]]:
    told = json.loads(description)
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    ranks = {token: k for k, token in token_bytes(told).items() if k not in special.values()}
    return tiktoken.Encoding("packing", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special), list(special)


_exact = lru_cache(maxsize=1)(ByteBPE)


def text_ids(texts: pa.Array, description: str) -> Iterator[np.ndarray]:
    """Token ids of each text.

    The quick encoder needs time in proportion to the square of a word's length, so texts with
    very long words go to the one that merges with a queue.
    """
    encoding, special = _encoder(description)
    data, offsets = joined(texts)
    starts, ends = words(data)
    edges = np.concatenate([[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]])
    long = np.searchsorted(offsets, edges[1:][np.diff(edges) > _LONG_RUN], side="left") - 1
    slow = set(long.tolist()) | set(np.searchsorted(offsets, edges[:-1][np.diff(edges) > _LONG_RUN], side="right") - 1)
    for k, text in enumerate(texts.to_pylist()):
        if k in slow:
            yield _exact(description).encode([text])[0].astype(_ID)
        else:
            yield encoding.encode_to_numpy(text or "", allowed_special=set(special)).astype(_ID, copy=False)


def pack_documents(docs: DataFrame, length: int = 2048, end_id: int = 1, path: str | None = None, open_windows: int = OPEN_WINDOWS, least_cut: int = LEAST_CUT) -> DataFrame:
    """The pieces of all ``docs`` (``doc_id``, ``text``) in sequences of at most ``length`` tokens.

    A document's tokens are those of its text (none for null or empty ones) followed by ``end_id``.
    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``length``, ``ids`` (32-bit little-endian numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place in its sequence, without gaps).
    Sequences are full but for gaps under ``least_cut`` tokens and a few whose lengths are
    powers of two.  Repeated rows and rows without an id are documents of their own; other columns are ignored.
    The packed pieces are kept in the shared folder, so that every later use sees the same sequences.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        described = spark.sparkContext.broadcast(file.read())

    def pack(pieces: Iterator[Piece], merging: bool) -> Iterator[pa.RecordBatch]:
        windows = Windows(length, open_windows, least_cut)

        def filled() -> Iterator[tuple[list[Piece], bool]]:
            for piece in pieces:
                for own in windows.add(piece):
                    yield own, False
            for own in windows.rest() if merging else windows.left():
                yield own, not merging

        return _emitted(filled(), merging)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for a, b in chunks(batch.column(1)):
                for doc, ids in zip(batch.column(0)[a:b].to_pylist(), text_ids(batch.column(1)[a:b], described.value)):
                    yield Piece(doc, 0, np.append(ids, _ID.type(end_id)), len(ids) + 1)

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for doc, start, ids, size in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "start", "ids", "doc_tokens"))):
                yield Piece(doc, start, np.frombuffer(ids, _ID), size)

    folder = run_folder(spark, "packed")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda b: pack(encoded(b), False), _PIECES).write.partitionBy("open").parquet(folder)
    kept = spark.read.schema(_PIECES).parquet(folder)
    left = kept.where("open")
    tasks = (left.agg(F.sum("length")).first()[0] or 0) // (length * MERGED_WINDOWS) + 1
    merged = left.repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(lambda b: pack(stored(b), True), _PIECES)
    return kept.where("NOT open").unionByName(merged).drop("open")
