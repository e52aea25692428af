"""Score documents by how much more a target language model likes them than a background one.

Both models are interpolated bigram models over one shared vocabulary, with the
same smoothing.  The background's counts are scaled to the target's number of words, so
neither gains from having read more.  A document's score is the difference of its losses
per word: the lower, the closer to the target texts.  Its own words are taken out of both models
first; else target documents would score well merely for having been counted.

Every distinct word and pair is counted apart, told from others by a 64-bit hash.  The counts are
dealt over ranges of these hashes, and the texts over blocks; both grow in number with
the corpus, not in size.  A block asks each range that holds some of its distinct words and pairs once for
their counts, so it never asks more often than it has words and pairs, however large the corpus, and a
very common one costs a range no more than one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.bytegrams import chunks, joined, mix, prepare_workers, sums_per_text, word_hashes, words
from barsmith.session import run_folder

BLOCK_BYTES = 8 << 20  # text per block
RANGE_BYTES = 16 << 20  # text per range of hashes
RUN_BYTES = 1 << 18  # text of a block that is worked on at a time
SMOOTHING = 4.0
_START = np.uint64(0)  # stands before a text's first word
_ONE = np.uint64(1)


class _Block:
    """The distinct words and pairs of some texts, and where each word of the texts finds them.

    Hashes of words are even, those of pairs odd.  Whatever is kept for every word of the texts is
    small; the rest is worked out for one run of texts at a time, so that a block takes little memory.
    """

    def __init__(self, texts: list[pa.Array]):
        runs, distinct = [], [np.array([_START])]
        for part in texts:
            for a, b in chunks(part, RUN_BYTES):
                data, offsets = joined(part.slice(a, b - a), lower=True)
                starts, ends = words(data)
                ids = word_hashes(data, starts, ends) & ~_ONE
                bounds = np.searchsorted(starts, offsets)
                before = np.concatenate([[_START], ids])[:-1]
                before[bounds[:-1][np.diff(bounds) > 0]] = _START
                found, place = np.unique(np.concatenate([ids, mix(mix(before) + ids) | _ONE]), return_inverse=True)
                distinct.append(found)
                runs.append((np.diff(bounds), place.astype(np.int32)))
        keys = np.concatenate(distinct)
        keys.sort()
        self.keys = keys[np.append(True, keys[1:] != keys[:-1])]
        self.start = int(np.searchsorted(self.keys, _START))
        self.runs = [(sizes, place, np.searchsorted(self.keys, found).astype(np.int32)) for (sizes, place), found in zip(runs, distinct[1:])]
        self.sizes = np.concatenate([sizes for sizes, _ in runs]) if runs else np.zeros(0, dtype=np.int64)

    def counts_in(self, some: np.ndarray) -> np.ndarray:
        """How often each word and pair stands in the texts chosen by ``some``; the start stands once in each text with words."""
        counts, at = np.zeros(len(self.keys), dtype=np.int64), 0
        for sizes, place, keys in self.runs:
            chosen = np.repeat(some[at : at + len(sizes)], sizes)
            counts[keys] += np.bincount(place[np.concatenate([chosen, chosen])], minlength=len(keys))
            at += len(sizes)
        counts[self.start] = (some & (self.sizes > 0)).sum()
        return counts

    def places(self) -> Iterator[tuple[slice, list[tuple[np.ndarray, np.ndarray]]]]:
        """For each run of texts, which ones they are, and for each of their words the places in ``keys`` of the word, the pair and the word before.

        With each place comes how often its key stands in the same text.
        """
        at = 0
        for sizes, place, keys in self.runs:
            place, n = keys[place], len(place) // 2
            base = np.repeat(np.arange(len(sizes)), sizes) * len(self.keys)
            firsts = (np.cumsum(sizes) - sizes)[sizes > 0]

            def held(found: np.ndarray) -> np.ndarray:
                _, own, counts = np.unique(base + found, return_inverse=True, return_counts=True)
                return counts[own]

            word, pair = (place[:n], held(place[:n])), (place[n:], held(place[n:]))
            before = tuple(np.concatenate([x[:1], x])[:n] for x in word)
            before[0][firsts], before[1][firsts] = self.start, 1
            yield slice(at, at + len(sizes)), [word, pair, before]
            at += len(sizes)


def _packed(values: np.ndarray) -> bytes:
    """64-bit values as bytes, all lowest bytes first, without the highest ones that no value needs; the first byte tells how many are left."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def _unpacked(data: pa.BinaryScalar) -> np.ndarray:
    packed = np.frombuffer(data.as_buffer(), np.uint8)
    planes = packed[1:].reshape(int(packed[0]), -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<u8").ravel()


def _request(docs: pa.Table, ranges: int) -> pa.Table:
    """For every range that holds any of them, the gaps between the hashes that a block's texts hold there, with their counts in its target texts and in all."""
    own, member = _Block(docs.column("text").chunks), np.asarray(docs.column("member").combine_chunks())
    of = ((own.keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    asked, firsts = np.unique(of, return_index=True)
    spans = list(zip(firsts, [*firsts[1:], len(of)]))
    near, wide = own.counts_in(member), own.counts_in(np.ones_like(member))
    return pa.table(
        {
            "range": pa.array(asked, pa.int32()),
            "block": pa.array([docs.column("block")[0].as_py()] * len(asked), pa.int64()),
            "gaps": pa.array([_packed(np.diff(own.keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
            "near": pa.array([_packed(near[a:b]) for a, b in spans], pa.binary()),
            "wide": pa.array([_packed(wide[a:b]) for a, b in spans], pa.binary()),
        }
    )


def _answer(asked: pa.Table) -> pa.Table:
    """The counts in all target texts and in all documents of what each block asks for in one range; the first row has the range's totals."""
    held = lambda: (np.cumsum(_unpacked(gaps), dtype=np.uint64) for gaps in asked.column("gaps"))
    known = np.concatenate(list(held()))
    known.sort()
    known = known[np.append(True, known[1:] != known[:-1])]
    places = [np.searchsorted(known, keys).astype(np.int32) for keys in held()]
    word = (known & _ONE == 0) & (known != _START)
    del known
    columns = {"block": asked.column("block"), "range": asked.column("range")}
    totals = {"vocabulary": word.sum()}
    for name in ("near", "wide"):
        counts = np.zeros(len(word), dtype=np.uint64)
        for place, own in zip(places, asked.column(name)):
            counts[place] += _unpacked(own)
        columns[name] = pa.array([_packed(counts[place]) for place in places], pa.binary())
        totals[f"{name}_words"] = counts[word].sum()
    return pa.table(columns | {name: pa.array([int(n)] + [0] * (len(places) - 1), pa.int64()) for name, n in totals.items()})


def _losses(sizes: np.ndarray, places: list[tuple[np.ndarray, np.ndarray]], counts: np.ndarray, counted: np.ndarray, words: int, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """Negative log probability of each word of some texts after the one before it.

    ``sizes`` and ``places`` are those of the texts.  ``counts`` and ``words`` are those of all texts of a model, ``counted`` tells
    whose own words are among them, and ``total`` is the number of words that each text's model is scaled to.
    """
    scale = np.repeat(total / np.maximum(1, words - counted * sizes), sizes)
    mine, total = np.repeat(counted, sizes), np.repeat(total, sizes)
    word, pair, before = ((counts[key] - mine * held) * scale for key, held in places)
    single = (word + 1.0) / (total + vocabulary)
    return -np.log((pair + SMOOTHING * single) / (before + SMOOTHING))


def _score(docs: pa.Table, answers: pa.Table, vocabulary: int, near_words: int, wide_words: int) -> pa.Table:
    own, member = _Block(docs.column("text").chunks), np.asarray(docs.column("member").combine_chunks()).astype(np.int64)
    order = np.argsort(answers.column("range"))
    near, wide = (np.concatenate([_unpacked(answers.column(name)[int(i)]) for i in order]).astype(np.int64) for name in ("near", "wide"))
    total = np.maximum(1, near_words - member * own.sizes).astype(np.float64)
    models = [(near, member, near_words), (wide, np.ones_like(member), wide_words)]
    losses = [np.zeros(len(own.sizes)) for _ in models]
    for texts, places in own.places():
        sizes = own.sizes[texts]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        for of, (counts, counted, words) in zip(losses, models):
            per_word = _losses(sizes, places, counts, counted[texts], words, total[texts], vocabulary)
            of[texts] = sums_per_text(np.arange(len(per_word)), per_word, bounds) / np.maximum(sizes, 1)
    columns = [pa.array(x, pa.float64(), mask=own.sizes == 0) for x in (*losses, losses[0] - losses[1])]
    return pa.table([docs.column("doc_id"), pa.array(own.sizes, pa.int64()), *columns], names=["doc_id", "n_words", "target_loss", "background_loss", "score"])


def score_by_target(docs: DataFrame, member: Column) -> DataFrame:
    """``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` and ``score`` for every row of ``docs``.

    ``member`` is true for the documents to resemble (null: false); the background is all of ``docs``.  No document's own words
    count in the models that judge it.  Documents without words (null, empty or blank texts) have null losses and a null
    score.  Each row is a document, also where ids repeat.  Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    blocks = docs.select("doc_id", "text", F.coalesce(member, F.lit(False)).alias("member"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)).alias("block"))
    asked = blocks.groupBy("block").applyInArrow(lambda table: _request(table, ranges), "range int, block long, gaps binary, near binary, wide binary")
    totals = ("vocabulary", "near_words", "wide_words")
    answers = asked.groupBy("range").applyInArrow(_answer, "block long, range int, near binary, wide binary, " + ", ".join(f"{name} long" for name in totals))
    folder = run_folder(docs.sparkSession, "word_counts")
    answers.write.parquet(folder)
    answers = docs.sparkSession.read.parquet(folder)
    sums = [n or 0 for n in answers.agg(*map(F.sum, totals)).first()]
    return blocks.groupBy("block").cogroup(answers.drop(*totals).groupBy("block")).applyInArrow(
        lambda texts, told: _score(texts, told, *sums), "doc_id long, n_words long, target_loss double, background_loss double, score double"
    )
