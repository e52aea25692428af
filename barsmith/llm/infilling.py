"""Rearrange documents so that a language model learns to fill in their middle, and undo it.

A text is cut into prefix, middle and suffix.  Its output is the text itself, or its parts behind the marks
``<P>``, ``<S>`` and ``<M>`` with the middle last.  Texts travel as pieces of bounded size, keyed by
document and output position.  Spark sorts them within partitions, so each task streams
through its documents' outputs in order, however long a document is.  For restoration, the marks in that
stream tell where each piece stood, and a second sort within the same partitions puts it back there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.bytegrams import prepare_workers

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = regex.compile("<[PSM]>")
PIECE = 1 << 16  # code points
_ROWS = 1_000
_PART = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}  # order in the source
_END = 3
_FACTS = [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
_KEYED = pa.schema([("key", pa.int64()), ("row", pa.int64()), ("position", pa.int64()), *_FACTS, ("piece", pa.string())])
_SOURCE = pa.schema([("row", pa.int64()), ("part", pa.int32()), ("position", pa.int64()), *_FACTS, ("piece", pa.string())])
_DIGESTS = pa.schema([*_FACTS, ("output_sha256", pa.string()), ("restored_sha256", pa.string())])
_TEXTS = pa.schema([*_FACTS, ("output", pa.string())])


def _declared(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} { {'int64': 'long', 'int32': 'int'}.get(str(f.type), str(f.type))}" for f in schema)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about a thousand rows, or fewer where texts are long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or "")
        if len(held) >= _ROWS or size >= _ROWS * 4096:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def plan(doc_id: int | None, text: str, seed: int, plain: int, suffix_first: int) -> tuple[str, int, int]:
    """The form of a document and where its middle starts and ends, all fixed by ``seed`` and its id."""
    n, told = len(text), hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, kind, order = (int(told[k : k + 8], 16) for k in (0, 8, 16, 24))
    start, end = sorted((one % (n + 1), two % (n + 1)))
    if not text or kind % 100 >= 100 - plain or MARKS.search(text):
        return "plain", 0, n
    return "spm" if order % 100 < suffix_first else "psm", start, end


def output_pieces(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Pieces of every document's output, all of one document in one partition and in output order.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``plain`` per cent of documents stay as they are, and so
    do empty texts and those that hold a mark; of the others ``suffix_first`` per cent put the suffix before the prefix.
    A null text is an empty one.  Rows that share an id get the same cuts in proportion but stay apart.

    Columns: ``row`` (one for each input row), ``position`` of the piece in the output, ``doc_id``, ``n`` (code points of the text), ``form`` (plain,
    psm or spm), ``prefix_chars``, ``middle_chars`` (null for plain) and ``piece``.
    """
    prepare_workers(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for key, row, doc_id, text in _rows(batches):
                text = text or ""
                form, start, end = plan(doc_id, text, seed, plain, suffix_first)
                parts = [(PREFIX, 0, start), (SUFFIX, end, len(text)), (MIDDLE, start, end)]
                if form == "spm":
                    parts[:2] = parts[1::-1]
                facts = (doc_id, len(text), form, start, end - start)
                if form == "plain":
                    parts, facts = [("", 0, len(text))], (doc_id, len(text), form, None, None)
                position = 0
                for mark, a, b in parts:
                    for at in range(a, max(b, a + 1), PIECE):
                        piece = (mark if at == a else "") + text[at : min(at + PIECE, b)]
                        yield key, row, position, *facts, piece
                        position += len(piece)

        return _batches(pieces(), _KEYED)

    # Partitions follow from content, so a task that runs again sends its rows where they went before, in whatever order it reads them.
    key = F.xxhash64("doc_id", "text", F.spark_partition_id()).alias("key")
    rows = docs.select(key, F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, _declared(_KEYED)).repartition("key").drop("key").sortWithinPartitions("row", "position")


def output_texts(pieces: DataFrame) -> DataFrame:
    """One row for each document of ``output_pieces``, with its whole ``output``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[tuple]:
            for _, own in groupby(_rows(batches), itemgetter(0)):
                own = list(own)
                yield *own[0][2:-1], "".join(piece[-1] for piece in own)

        return _batches(texts(), _TEXTS)

    return pieces.mapInArrow(join, _declared(_TEXTS))


def _source_of(form: str, pieces: Iterator[str]) -> Iterator[tuple[int, int, str]]:
    """Part, position in it and text of what an output is made of, read from the output alone; marks may be cut by pieces."""
    part, position, waiting = 0, 0, ""
    for piece in pieces:
        waiting += piece
        while form != "plain" and (mark := MARKS.search(waiting)):
            yield part, position, waiting[: mark.start()]
            part, position, waiting = _PART[mark[0]], 0, waiting[mark.end() :]
        begun = waiting.rfind("<", max(0, len(waiting) - 2)) if form != "plain" else -1  # perhaps a mark
        done = waiting if begun < 0 else waiting[:begun]
        yield part, position, done
        position, waiting = position + len(done), waiting[len(done) :]
    yield part, position, waiting


def source_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces of the original texts, rebuilt from ``output_pieces`` and in the texts' order.

    Each document ends with a row of ``part`` 3, whose ``piece`` is the SHA-256 of the output that was read.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for row, own in groupby(_rows(batches), itemgetter(0)):
                digest, first = hashlib.sha256(), next(own)
                facts = first[2:-1]

                def read() -> Iterator[str]:
                    for piece in chain([first], own):
                        digest.update(piece[-1].encode())
                        yield piece[-1]

                for part, position, text in _source_of(facts[2], read()):
                    if text:
                        yield row, part, position, *facts, text
                yield row, _END, 0, *facts, digest.hexdigest()

        return _batches(found(), _SOURCE)

    return pieces.mapInArrow(place, _declared(_SOURCE)).sortWithinPartitions("row", "part", "position")


def digests(pieces: DataFrame) -> DataFrame:
    """For every document of ``source_pieces`` the SHA-256 of its output and of the text rebuilt from it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            restored = hashlib.sha256()
            for _, part, _, *facts, piece in _rows(batches):
                if part == _END:
                    yield *facts, piece, restored.hexdigest()
                    restored = hashlib.sha256()
                else:
                    restored.update(piece.encode())

        return _batches(found(), _DIGESTS)

    return pieces.mapInArrow(read, _declared(_DIGESTS))
