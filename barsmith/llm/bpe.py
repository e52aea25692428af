"""Byte-level BPE encoding and decoding with a public tokenizer file, never trained here.

Words are encoded by speculation: the longest known token is taken again and again, which is
quick but not always what merging gives.  A token sequence is the right one exactly when no merge
across any of its boundaries would have come first, so all adjacent pairs of a batch are tested
at once on arrays.  Only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from barsmith.llm.bytegrams import chunks, mix, prepare_workers, schema_with, span_hashes

# How a text is cut into words before merging, and the printable stand-ins of the 256 bytes: both as the file format defines them.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE, _LETTER, _NUMBER, _OTHER, _MARK = range(5)
_BETWEEN = "\ud800"  # ends each text; no valid text holds it
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
CACHED_WORDS = 200_000
_CHUNK_BYTES = 1 << 19  # text encoded at once
_WIDE = 200  # bytes from which a word is merged on its own
_NEVER = np.iinfo(np.int64).max


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of every code point: white space, letter, number, other, or the mark between texts."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, _OTHER, dtype=np.uint8)
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for run in regex.findall(pattern, every):
            kinds[ord(run[0]) : ord(run[-1]) + 1] = kind
    kinds[ord(_BETWEEN)] = _MARK
    return kinds


def word_starts(codes: np.ndarray) -> np.ndarray:
    """Where words begin in an array of code points, as matching ``WORDS`` again and again would cut it.

    Words are runs of one kind.  The last white space of a run goes to the next word if it is a
    plain space and stands alone otherwise; at the end of a text the run stays whole.  An
    apostrophe that begins a word takes a following contraction with it.
    """
    kind = _kinds()[codes]
    start = np.ones(len(codes), dtype=bool)
    start[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _MARK)
    after = np.flatnonzero(start[1:] & (kind[:-1] == _SPACE) & (kind[1:] != _MARK)) + 1
    start[after - 1] = True
    start[after[codes[after - 1] == 32]] = False
    quote = np.flatnonzero((codes[:-2] == 39) & start[:-2])
    one, two = codes[quote + 1], codes[quote + 2]
    size = np.isin(one, [ord(c) for c in "stmd"]) * 2
    for pair in ("re", "ve", "ll"):
        size[(one == ord(pair[0])) & (two == ord(pair[1]))] = 3
    quote, size = quote[size > 0], size[size > 0]
    start[quote + 1] = False
    start[quote + size] = True
    return np.flatnonzero(start)


def token_bytes(told: dict) -> dict[int, bytes]:
    """The bytes of every token, special ones included, by id; all that decoding needs."""
    others = [b for b in range(256) if b not in _PRINTABLE]
    plain = {chr(b): b for b in _PRINTABLE} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    own = {k: bytes(plain[c] for c in t) for t, k in told["model"]["vocab"].items() if t not in special}
    return own | {k: t.encode() for t, k in special.items()}


def text_of(tokens: dict[int, bytes], ids: list[int]) -> str:
    """Text of a list of ids; bytes that aren't UTF-8 become replacement characters."""
    return b"".join(map(tokens.__getitem__, ids)).decode("utf-8", "replace")


def _texts(tokens: dict[int, bytes], ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Texts of many lists of ids laid end to end; ``ends`` holds 0 and then where each list ends."""
    return pa.array([text_of(tokens, ids[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())


class ByteBPE:
    """Encoder for one tokenizer description (the JSON text of its file)."""

    def __init__(self, description: str):
        told = json.loads(description)
        names, self.special = told["model"]["vocab"], {t["content"]: t["id"] for t in told["added_tokens"]}
        self.bytes = token_bytes(told)
        self.ids = {self.bytes[k]: k for t, k in names.items() if t not in self.special}
        self.base = np.array([self.ids[bytes([b])] for b in range(256)])
        # A tree of token beginnings: from a node and a byte to the next node, and the token that ends at a node.
        nodes = {b"": 0}
        for token in sorted(self.ids):
            for n in range(1, len(token) + 1):
                nodes.setdefault(token[:n], len(nodes))
        steps = sorted((nodes[t[:-1]] * 256 + t[-1], k) for t, k in nodes.items() if t)
        self.steps, self.next = (np.array(x + (end,)) for x, end in zip(zip(*steps), (_NEVER, 0)))
        self.ends = np.array([self.ids.get(t, -1) for t in nodes])
        size = max(self.bytes) + 1
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.born = np.full(size, -1)  # rank of the merge that makes a token
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(told["model"]["merges"]):
            a, b = (names[t] for t in (pair if isinstance(pair, list) else pair.split(" ")))
            made = self.ids[self.bytes[a] + self.bytes[b]]
            if self.born[made] >= 0:
                raise ValueError("a token made by two merges can't be verified pair by pair")
            self.left[made], self.right[made], self.born[made] = a, b, rank
            self.merges[a, b] = rank, made
        self.made = np.array([made for _, made in self.merges.values()])
        keys = np.array([a * size + b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.size = np.append(keys[order], _NEVER), np.append(order, _NEVER), size
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known: dict[str, bytes] = {}  # 32-bit ids of words met before

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words by longest match, and the word each belongs to."""
        data = np.frombuffer(b"".join(words) + b" ", np.uint8)
        stops = np.cumsum([len(w) for w in words])
        word = np.arange(len(words))
        begin = at = stops - [len(w) for w in words]
        node, token, after = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64), at
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(word):
            key = node * 256 + data[at]
            slot = np.searchsorted(self.steps, key)
            on = (self.steps[slot] == key) & (at < stops[word])
            node = np.where(on, self.next[slot], 0)
            end = np.where(on, self.ends[node], -1)
            at = at + 1
            token, after = np.where(end >= 0, end, token), np.where(end >= 0, at, after)
            if not on.all():  # these took their longest token and go on behind it
                off = ~on
                found.append((word[off], begin[off], token[off]))
                at, begin = np.where(off, after, at), np.where(off, after, begin)
                more = on | (after < stops[word])
                word, begin, at, node, token, after = word[more], begin[more], at[more], node[more], token[more], after[more]
        owner, place, tokens = (np.concatenate(x) for x in zip(*found)) if found else (word, word, word)
        order = np.argsort(place, kind="stable")
        return tokens[order], owner[order]

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair; ``_NEVER`` where there is none."""
        key = a * self.size + b
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], _NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` can stand side by side: no merge across their boundary comes first.

        Undoes the merges of both tokens from the latest to the first.  Whenever the two pieces at the
        boundary lived together, their own merge must not outrank the merges that used them up.
        """
        fine, open_ = np.ones(len(a), dtype=bool), np.arange(len(a))
        end_a, end_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(open_):
            rank = self.rank(a, b)
            # Of equal merges the left one comes first.
            wrong = (rank < end_a) & (rank <= end_b) & (rank != _NEVER)
            fine[open_[wrong]] = False
            born_a, born_b = self.born[a], self.born[b]
            undo_a = born_a > born_b
            end_a, end_b = np.where(undo_a, born_a, end_a), np.where(undo_a, end_b, born_b)
            rest = ~wrong & (np.maximum(born_a, born_b) >= 0)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            a, b, end_a, end_b, open_ = a[rest], b[rest], end_a[rest], end_b[rest], open_[rest]
        return fine

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Exact merging, the lowest rank first and the leftmost of equals, one merge of every word at a time."""
        out: list[list[int]] = [[]] * len(words)
        order = sorted(range(len(words)), key=lambda k: len(words[k]))
        while order and len(words[order[-1]]) > _WIDE:
            k = order.pop()
            out[k] = self.merge_long(words[k])
        for at in range(0, len(order), 4096):
            rows = order[at : at + 4096]
            sizes = np.array([len(words[k]) for k in rows])
            tokens = np.full((len(rows), sizes[-1] + 1), -1)
            tokens[np.arange(sizes[-1] + 1) < sizes[:, None]] = self.base[np.frombuffer(b"".join(words[k] for k in rows), np.uint8)]
            ranks = np.full(tokens.shape, _NEVER)
            ranks[:, :-1] = np.where(tokens[:, 1:] >= 0, self.rank(tokens[:, :-1], tokens[:, 1:]), _NEVER)
            rows = np.array(rows)
            while len(rows):
                place = ranks.argmin(axis=1)
                lowest = ranks[np.arange(len(rows)), place]
                done = lowest == _NEVER
                for k, own in zip(rows[done].tolist(), tokens[done].tolist()):
                    out[k] = own[: own.index(-1)]
                rows, tokens, ranks, place, lowest = rows[~done], tokens[~done], ranks[~done], place[~done], lowest[~done]
                every = np.arange(len(rows))
                behind = np.arange(tokens.shape[1] - 1) > place[:, None]
                tokens = np.where(behind, tokens[:, 1:], tokens[:, :-1])
                ranks = np.where(behind, ranks[:, 1:], ranks[:, :-1])
                tokens[every, place] = self.made[lowest]
                for left in (place - 1, place):
                    some = np.flatnonzero((left >= 0) & (left + 1 < tokens.shape[1]))
                    a, b = tokens[some, left[some]], tokens[some, np.minimum(left[some] + 1, tokens.shape[1] - 1)]
                    ranks[some, left[some]] = np.where(b >= 0, self.rank(a, b), _NEVER)
        return out

    def merge_long(self, word: bytes) -> list[int]:
        """The same for one long word, with a queue of merges."""
        tokens, merges = self.base[np.frombuffer(word, np.uint8)].tolist(), self.merges
        after, before = [*range(1, len(tokens)), -1], [*range(-1, len(tokens) - 1)]
        queue = [(*merges[p], i, *p) for i, p in enumerate(zip(tokens, tokens[1:])) if p in merges]
        queue = [(rank, i, made, a, b) for rank, made, i, a, b in queue]
        heapq.heapify(queue)
        while queue:
            _, i, made, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j < 0 or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = made, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (found := merges.get((tokens[x], tokens[y]))):
                    heapq.heappush(queue, (found[0], x, found[1], tokens[x], tokens[y]))
        return [t for t in tokens if t >= 0]

    def learn(self, words: list[str]) -> None:
        """Encode words that aren't known yet."""
        raw = [w.encode("utf-8") for w in words]
        flat, owner = self.propose(raw)
        beside = np.flatnonzero(owner[1:] == owner[:-1])
        fine = self.compatible(flat[beside], flat[beside + 1])
        cuts = np.searchsorted(owner, np.arange(len(words) + 1)).tolist()
        tokens = flat.astype(np.int32).tobytes()
        self.known.update((w, tokens[4 * a : 4 * b]) for w, a, b in zip(words, cuts, cuts[1:]))
        failing = np.unique(owner[beside[~fine]]).tolist()
        merged = self.merge([raw[k] for k in failing])
        self.known.update((words[k], np.array(own, np.int32).tobytes()) for k, own in zip(failing, merged))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset at which each text's ids start."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        parts, marks = [], []
        for text in texts:
            own = self.marks.split(text) if text and self.marks and self.marks.search(text) else [text or ""]
            parts += own[::2]
            marks += [self.special[m] for m in own[1::2]] + [-1]
        whole = _BETWEEN.join([*parts, ""])
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = word_starts(codes)
        stops = np.append(starts[1:], len(codes))
        _, first, place = np.unique(span_hashes(mix(codes + np.uint64(1)), starts, stops), return_index=True, return_inverse=True)
        words = [whole[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist())]
        self.known[_BETWEEN] = np.int32(-1).tobytes()
        self.learn([w for w in words if w not in self.known])
        own = [self.known[w] for w in words]
        sizes, flat = np.array([len(t) // 4 for t in own], dtype=np.int64), np.frombuffer(b"".join(own), np.int32)
        begins, size = (np.cumsum(sizes) - sizes)[place], sizes[place]
        ids = flat[np.repeat(begins - np.cumsum(size) + size, size) + np.arange(size.sum())]
        # Marks become special tokens within a text and vanish at its end.
        ends = np.flatnonzero(ids == -1)
        ids[ends] = marks
        stay = ids >= 0
        return ids[stay], np.concatenate([[0], np.cumsum(stay)[ends[np.array(marks) == -1]]]) if len(texts) else np.zeros(1, int)


@lru_cache(maxsize=2)
def _tokenizer(description: str) -> ByteBPE:
    return ByteBPE(description)


@lru_cache(maxsize=2)
def _tokens(description: str) -> dict[int, bytes]:
    return token_bytes(json.loads(description))


def default_tokenizer() -> str:
    """Path of the byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _described(docs: DataFrame, path: str | None):
    prepare_workers(docs.sparkSession)
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, path: str | None = None, decoded: bool = False) -> DataFrame:
    """Every row of ``docs`` with ``ids``, the token ids of its ``text`` (none for null); a column ``ids`` is replaced.

    ``decoded`` adds the text that those ids stand for, as ``decode`` would.  Doing both in one pass
    needs half as many Python workers, and the ids don't travel between them.
    """
    added = {"ids": "array<int>"} | ({"decoded": "string"} if decoded else {})
    docs = docs.drop(*added)
    described, place = _described(docs, path), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column(place), _CHUNK_BYTES):
                part, tokenizer = batch.slice(a, b - a), _tokenizer(described.value)
                ids, ends = tokenizer.encode(part.column(place).to_pylist())
                made = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))]
                if decoded:
                    made.append(_texts(tokenizer.bytes, ids, ends))
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=[*part.schema.names, *added])

    return docs.mapInArrow(run, schema_with(docs, ", ".join(f"{name} {kind}" for name, kind in added.items())))


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Every row of ``encoded`` with ``decoded``, the text of its ``ids`` (null ids: null); a column ``decoded`` is replaced."""
    encoded = encoded.drop("decoded")
    described, place = _described(encoded, path), encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, tokens = batch.column(place), _tokens(described.value)
            for at in range(0, batch.num_rows, 512):
                part = lists.slice(at, 512)
                flat, sizes = np.asarray(part.flatten()), np.asarray(pc.fill_null(part.value_lengths(), 0))
                decoded = pc.if_else(part.is_valid(), _texts(tokens, flat, np.concatenate([[0], np.cumsum(sizes)])), None)
                yield pa.RecordBatch.from_arrays([*batch.slice(at, 512).columns, decoded], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema_with(encoded, "decoded string"))
