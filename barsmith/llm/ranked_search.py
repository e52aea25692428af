"""Find the documents that match short query texts best, with exact integer scores.

Documents are reduced to their *bag*: how often each term of the queries stands in them.
Documents of equal bag and length class have equal scores for every query, so each such class is
scored once.  Copies, boilerplate pages and short texts fall into few classes.  Only the
classes at the top of a query are expanded into their documents, in order of id.

Queries are taken in blocks of bounded size, each scored against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.bytegrams import chunks, joined, prepare_workers, span_hashes
from barsmith.session import run_folder

BLOCK_BYTES = 4 << 20  # query text whose terms are sent to all tasks at once
_CELLS = 1 << 21  # scores held at once in a task
_COUNT = np.dtype("<u4")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Bytes of terms: ASCII digits and letters, and every byte of other characters.  Only A to Z are lower-cased.
_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if chr(b) in _UPPER else b for b in range(256)], dtype=np.uint8)
_VALUES = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64)


def term_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, where each text starts in them, and where terms start and end."""
    data, offsets = joined(texts)
    inside = np.concatenate([[False], _TERM[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return _LOWER[data], offsets, edges[::2], edges[1::2]


class Vocabulary:
    """The distinct terms of a block of queries, found in texts by hash and then compared byte by byte."""

    def __init__(self, terms: list[bytes]):
        self.size = len(terms)
        data = np.frombuffer(b"".join(terms), np.uint8)
        sizes = np.array([len(t) for t in terms], dtype=np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        hashes = span_hashes(_VALUES[data], starts, ends)
        self.order = np.argsort(hashes)
        if len(np.unique(hashes)) < len(terms):
            raise ValueError("two query terms share a hash; choose other random values")
        self.data, self.starts, self.sizes, self.hashes = data, starts, sizes, hashes[self.order]

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which spans hold a known term, and which term."""
        none = np.zeros(0, dtype=np.int64)
        if not self.size or not len(starts):
            return none, none
        hashes = span_hashes(_VALUES[data], starts, ends)
        slot = np.minimum(np.searchsorted(self.hashes, hashes), self.size - 1)
        at = np.flatnonzero(self.hashes[slot] == hashes)
        term = self.order[slot[at]]
        same = self.sizes[term] == ends[at] - starts[at]
        at, term = at[same], term[same]
        sizes = self.sizes[term]
        begins = np.cumsum(sizes) - sizes
        step = np.arange(sizes.sum()) - np.repeat(begins, sizes)
        wrong = data[np.repeat(starts[at], sizes) + step] != self.data[np.repeat(self.starts[term], sizes) + step]
        same = np.ones(len(at), dtype=bool)
        same[np.repeat(np.arange(len(at)), sizes)[wrong]] = False
        return at[same], term[same]


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all lowest bytes first, which compresses well."""
    return numbers.astype(_COUNT).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(_COUNT).ravel().astype(np.int64)


def _bags(docs: DataFrame, told) -> DataFrame:
    """``doc_id``, ``n`` (terms of the text) and ``bag`` (distinct query terms, then how often each stands there)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Vocabulary = told.value[0]
        for batch in batches:
            for a, b in chunks(batch.column(1)):
                data, offsets, starts, ends = term_spans(batch.column(1)[a:b])
                first = np.searchsorted(starts, offsets)
                at, term = known.find(data, starts, ends)
                text = np.searchsorted(first, at, side="right") - 1
                cells, times = np.unique(text * known.size + term, return_counts=True)
                cuts = np.searchsorted(cells, np.arange(b - a + 1) * known.size).tolist()
                terms = cells % max(1, known.size)
                bags = [_packed(np.concatenate([terms[x:y], times[x:y]])) for x, y in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(np.diff(first), pa.int64()), pa.array(bags, pa.binary())], names=["doc_id", "n", "bag"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, bag binary")


def _documents_with_terms(bags: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, dtype=np.int64)
        for batch in batches:
            terms = [own[: len(own) // 2] for own in map(_unpacked, batch.column(0).to_pylist())]
            held += np.bincount(np.concatenate([np.zeros(0, np.int64), *terms]), minlength=size)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "docs"])

    found = np.zeros(size, dtype=np.int64)
    for row in bags.select("bag").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toLocalIterator():
        found[row.term] = row.docs
    return found


class Scorer:
    """Scores of all queries of a block for classes of documents."""

    def __init__(self, queries: list[Counter], weights: np.ndarray):
        self.count, self.weights = len(queries), weights
        pairs = sorted((term, q, times) for q, own in enumerate(queries) for term, times in own.items())
        term, self.query, self.times = (np.array(x, dtype=np.int64) for x in zip(*pairs)) if pairs else [np.zeros(0, np.int64)] * 3
        self.first = np.searchsorted(term, np.arange(len(weights) + 1))

    def score(self, bags: list[np.ndarray], m: np.ndarray) -> np.ndarray:
        """One row for each class and one column for each query."""
        halves = [len(own) // 2 for own in bags]
        row = np.repeat(np.arange(len(bags)), halves)
        term = np.concatenate([own[:n] for own, n in zip(bags, halves)])
        tf = np.concatenate([own[n:] for own, n in zip(bags, halves)])
        part = self.weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 12 * m[row]))
        uses = self.first[term + 1] - self.first[term]
        place = np.repeat(self.first[term] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
        scores = np.zeros(len(bags) * self.count, dtype=np.int64)
        np.add.at(scores, np.repeat(row, uses) * self.count + self.query[place], np.repeat(part, uses) * self.times[place])
        return scores.reshape(len(bags), self.count)


def _best(query: np.ndarray, score: np.ndarray, first: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` rows of each query: the highest score, then the smallest first document."""
    order = np.lexsort((first, -score, query))
    own = query[order]
    begins = np.searchsorted(own, own)
    return order[np.arange(len(order)) - begins < top]


def _ranked_classes(classes: DataFrame, told, top: int) -> DataFrame:
    """The ``top`` classes of every query among those of each task: ``query``, ``score``, ``first`` and ``class``."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer: Scorer = told.value
        step = max(1, _CELLS // max(1, scorer.count))
        held = np.zeros((4, 0), dtype=np.int64)  # query, score, first document, class
        least = np.ones(scorer.count, dtype=np.int64)
        for batch in batches:
            first, m, key = (np.asarray(batch.column(k)) for k in ("first", "m", "class"))
            bags = [_unpacked(b) for b in batch.column("bag").to_pylist()]
            for a in range(0, len(bags), step):
                scores = scorer.score(bags[a : a + step], m[a : a + step])
                row, query = np.nonzero(scores >= least)
                held = np.concatenate([held, [query, scores[row, query], first[a + row], key[a + row]]], axis=1)
                held = held[:, _best(held[0], held[1], held[2], top)]
                full = np.flatnonzero(np.bincount(held[0], minlength=scorer.count) >= top)
                last = np.searchsorted(held[0], full, side="right") - 1
                least[full] = held[1][last]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=["query", "score", "first", "class"])

    return classes.mapInArrow(rank, "query long, score long, first long, class long")


def _search_block(bags: DataFrame, items: list, terms: list[Counter], vocabulary: list[bytes], top: int) -> DataFrame:
    spark = bags.sparkSession
    count, total = bags.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    held = _documents_with_terms(bags, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * int(df) + 1))) for df in held], dtype=np.int64)
    place = {term: k for k, term in enumerate(vocabulary)}
    scorer = Scorer([Counter({place[t]: times for t, times in own.items()}) for own in terms], weights)

    # Documents without an id come last among equals.
    m = F.expr(f"75 + (25 * n * {count}L) div {total or 1}L")
    rows = bags.where("length(bag) > 0").select("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place"), m.alias("m"), "bag")
    classes = rows.groupBy("m", "bag").agg(F.min("place").alias("first")).withColumn("class", F.xxhash64("m", "bag"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first", "class")
    leading = _ranked_classes(classes, spark.sparkContext.broadcast(scorer), top).withColumn("turn", F.row_number().over(best)).where(F.col("turn") <= top).drop("turn").checkpoint()

    # At most ``top`` classes a query: small enough to send.  Equal hashes are told apart by what was hashed.
    wanted = F.broadcast(leading.select("class").distinct())
    same = Window.partitionBy("class", "m", "bag")
    members = (
        rows.withColumn("class", F.xxhash64("m", "bag"))
        .join(wanted, "class", "left_semi")
        .withColumn("turn", F.row_number().over(same.orderBy("place")))
        .where(F.col("turn") <= top)
        .select("class", F.min("place").over(same).alias("first"), "doc_id", "place")
    )
    found = leading.join(members, ["class", "first"]).withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "place")))
    names = spark.createDataFrame([(k, item) for k, item in enumerate(items)], "query long, item_id long")
    return found.where(F.col("rank") <= top).join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents for every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other columns are ignored.  Terms are runs of ASCII
    letters and digits and all other characters beyond ASCII.  A rare term weighs more, repeats in a document
    add less and less, and long documents score lower.  Documents that share no term with an item aren't listed; equal
    scores are ordered by ``doc_id``, null last.  Repeated documents count as often as they stand there; repeated items
    count once, and items that share an id but not a text are ranked apart.  Null texts have no terms.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    items = items.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        data, offsets, starts, ends = term_spans(pa.array([r.text for r in own], pa.string()))
        spans = np.searchsorted(starts, offsets).tolist()
        whole = data.tobytes()
        terms = [Counter(whole[x:y] for x, y in zip(starts[a:b].tolist(), ends[a:b].tolist())) for a, b in zip(spans, spans[1:])]
        vocabulary = sorted(set().union(*terms))
        folder = run_folder(spark, "bags")
        _bags(docs, spark.sparkContext.broadcast((Vocabulary(vocabulary),))).write.parquet(folder)
        found.append(_search_block(spark.read.parquet(folder), [r.item_id for r in own], terms, vocabulary, top))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
