"""Language identification with Bloom filters that answer for all languages at once.

Every slot of the filter holds one bit per language.  An n-gram is looked up in ``PROBES``
slots; the bits left after AND-ing them name all languages that contain it.  A text's
bits are counted per language, each count is corrected for the share that a filter that full
lets through by chance, and the language with the highest count wins.

Filters are filled from a bounded sample of texts per language (``PER_LANGUAGE``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.bytegrams import character_grams, chunks, joined, mix, prepare_workers, schema_with, sums_per_text

SLOT_BITS = 20
PROBES = 2
GRAMS = (2, 3, 4, 5)
PER_LANGUAGE = 1500
SHARE_OF_BEST = 0.25  # an n-gram belongs to the languages that use it at least this often, against the one that uses it most
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def _slots(packed: np.ndarray, n: int) -> list[np.ndarray]:
    hashes = mix(packed * np.uint64(2 * n + 1))
    return [((hashes >> np.uint64(20 * k)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for k in range(PROBES)]


class Filters:
    """Bit-sliced Bloom filters over up to 64 languages for each word of bits."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.slots = np.zeros((-(-len(languages) // 64) or 1, 1 << SLOT_BITS), dtype=np.uint64)
        self.chance = np.zeros(len(languages))

    def add(self, language: int, packed: np.ndarray, n: int) -> None:
        for slot in _slots(packed, n):
            self.slots[language // 64, slot] |= np.uint64(1 << language % 64)

    def seal(self) -> None:
        """Work out how often each filter says yes by chance."""
        for k in range(len(self.languages)):
            self.chance[k] = (self.slots[k // 64] >> np.uint64(k % 64) & np.uint64(1)).mean() ** PROBES

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text and language: the share of n-grams that the language contains, corrected for chance."""
        hits, total = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        for n in GRAMS:
            at, packed = character_grams(data, n)
            slots = _slots(packed, n)
            total += np.diff(np.searchsorted(at, offsets))
            for word, bits in enumerate(self.slots):
                found = bits[slots[0]]
                for slot in slots[1:]:
                    found &= bits[slot]
                for k in range(64 * word, min(64 * word + 64, len(self.languages))):
                    hits[:, k] += sums_per_text(at, (found >> np.uint64(k % 64)) & np.uint64(1), offsets)
        share = hits / np.maximum(total, 1)[:, None]
        return np.clip((share - self.chance) / np.maximum(1 - self.chance, 1e-9), 0, 1)

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Language and score of every text; the score is the winner's part of all languages' shares."""
        names, scores = [], []
        for a, b in chunks(texts, 1 << 19):
            part = texts.slice(a, b - a)
            data, offsets = joined(part, lower=True)
            share = self.shares(data, offsets) if self.languages else np.zeros((b - a, 0))
            for text, row in zip(part.to_pylist(), share):
                if not text or not len(row) or not _LETTER.search(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    best = int(row.argmax())
                    names.append(self.languages[best])
                    scores.append(float(row[best] / row.sum()) if row[best] else 0.0)
        return names, scores


def build(texts: dict[str, list[str]]) -> Filters:
    """Filters from sample texts per language."""
    filters = Filters(sorted(texts))
    for n in GRAMS:
        use = []
        for language in filters.languages:
            data, _ = joined(pa.array(texts[language], pa.string()), lower=True)
            grams, times = np.unique(character_grams(data, n)[1], return_counts=True)
            use.append((grams, times / max(1, times.sum()), times))
        every, place = np.unique(np.concatenate([g for g, _, _ in use]), return_inverse=True)
        best = np.zeros(len(every))
        np.maximum.at(best, place, np.concatenate([s for _, s, _ in use]))
        for k, (grams, share, times) in enumerate(use):
            filters.add(k, grams[(share >= SHARE_OF_BEST * best[np.searchsorted(every, grams)]) & (times > 1)], n)
    filters.seal()
    return filters


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Filters:
    """Fit on about ``per_language`` texts of every non-null ``lang`` in ``labelled`` (``doc_id``, ``text``, ``lang``)."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = labelled.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    rows = labelled.select("doc_id", "text", "lang", draw.alias("draw")).join(F.broadcast(counts), "lang").where(F.col("draw") * F.col("count") < per_language)
    texts: dict[str, list[str]] = {}
    for row in rows.select("lang", "text").toLocalIterator():
        texts.setdefault(row.lang, []).append(row.text)
    return build({lang: sorted(own) for lang, own in texts.items()})


def identify_language(docs: DataFrame, filters: Filters) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    Texts that are null or have no letter get ``und`` and 0.  A text with letters that no
    language knows goes to the first language with score 0.  Columns named like a result are replaced.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(place))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema_with(docs, "lang_pred string, score double"))
