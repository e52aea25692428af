"""Packing, ranked search and infilling against plain versions on small made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsmith.llm import infilling, packing, ranked_search

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [None, "", " ", "<|endoftext|>", "a<|endoftext|> b", "x" * 3000 + " y", "one\x85two　three" + " " * 2500 + "é", "漢字" * 900, "same", "same"]


def packed(docs, **options):
    rows = packing.pack_documents(docs, path=PATH, **options).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4
        texts[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
    return texts, {k: sum(r.length for r in own) for k, own in sequences.items()}


@pytest.mark.skipif(not os.path.exists(PATH), reason="no tokenizer file")
def test_packing_keeps_every_token_once(spark):
    rng = random.Random(11)
    texts = ODD + [" ".join(rng.choice(["red", "green", "sky,", "12", "ofthe"]) for _ in range(int(rng.paretovariate(0.8) * 9) % 3000)) for _ in range(700)]
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    found, sizes = packed(docs, length=256, open_windows=8)
    known = Tokenizer.from_file(PATH)
    for k, text in enumerate(texts):
        pieces = sorted(found[k], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == known.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]] and {r.doc_tokens for r in pieces} == {len(ids)}
    padding = sum(256 - n for n in sizes.values() if n & (n - 1))
    assert max(sizes.values()) == 256 and padding < 0.02 * sum(sizes.values())


@pytest.mark.skipif(not os.path.exists(PATH), reason="no tokenizer file")
def test_packing_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "c"), (3, "c")], "doc_id long, text string")
    found, sizes = packed(docs)
    assert {k: len(v) for k, v in found.items()} == {None: 2, 3: 2} and sum(sizes.values()) == 2 * 3 + 2 * 2
    assert packed(docs.limit(0)) == ({}, {})


def brute_force(docs, items, top=20):
    term, lower = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: term.findall((text or "").translate(lower))
    bags = [(k, Counter(terms(t))) for k, t in docs]
    count, total, held = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags), Counter(t for _, b in bags for t in b)
    out = []
    for item, text in set(items):
        scores = []
        for k, bag in bags:
            m = 75 + (25 * bag.total() * count) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text) if bag[t])
            scores += [(-score, math.inf if k is None else k, k)] if score else []
        out += [(item, rank, k, -score) for rank, (score, _, k) in enumerate(sorted(scores, key=lambda s: s[:2])[:top], 1)]
    return Counter(out)


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(12)
    words = ["Sky", "sky", "É", "é", "straße", "x1", "a-b", "it's", "漢", "of", "\x00nul", "red"] + [f"w{k}" for k in range(40)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(k, say(rng.randint(0, 12))) for k in range(300)] + [(k + 1000, "red sky") for k in range(90)] + [(7, None), (None, "red w1"), (None, "red w1"), (8, "red w1"), (5, "!?"), (9, "sky " * 5000)]
    rng.shuffle(docs)
    items = [(k, say(rng.randint(1, 9))) for k in range(30)] + [(90, "red RED sky"), (90, "red RED sky"), (91, None), (92, ""), (93, "unheard"), (94, "!"), (None, "w1")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(7)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = Counter(map(tuple, ranked_search.search(frame, asked).collect()))
    assert found == brute_force(docs, items)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 300)
    assert Counter(map(tuple, ranked_search.search(frame, asked).collect())) == found
    assert ranked_search.search(frame.limit(0), asked).count() == 0 and ranked_search.search(frame, asked.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1 << 16, 1, 5])
def test_infilling_and_restoration(spark, monkeypatch, size):
    monkeypatch.setattr(infilling, "PIECE", size)
    rng = random.Random(13)
    # Made up: texts full of beginnings of marks.
    texts = ["<P>", "a<S>", "<M", None, "", "<", "é", "𝄞<M𝄞"] + ["".join(rng.choice("<PSM>a𝄞\n") for _ in range(rng.randint(1, 40))) for _ in range(400)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(3, "again"), (3, "again"), (None, "no id at all")]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, form string").repartition(3)
    pieces = infilling.output_pieces(docs)
    outputs = Counter((r.doc_id, r.form, r.output) for r in infilling.output_texts(pieces).collect())
    found = Counter((r.doc_id, r.n, r.form, r.output_sha256, r.restored_sha256) for r in infilling.digests(infilling.source_pieces(pieces)).collect())
    want, digests = Counter(), Counter()
    for k, text in rows:
        text = text or ""
        told = hashlib.sha256(f"1:{'' if k is None else k}".encode()).hexdigest()
        one, two, kind, order = (int(told[a : a + 8], 16) for a in (0, 8, 16, 24))
        a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        form, output = "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
        if order % 100 < 20:
            form, output = "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or kind % 100 >= 90:
            form, output = "plain", text
        want[k, form, output] += 1
        digests[k, len(text), form, hashlib.sha256(output.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert outputs == want and found == digests
    assert infilling.digests(infilling.source_pieces(infilling.output_pieces(docs.limit(0)))).count() == 0


def test_infilling_cuts_are_null_for_plain_texts(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    for row in infilling.output_texts(infilling.output_pieces(docs)).collect():
        assert (row.form == "plain") == (row.prefix_chars is None) == (row.middle_chars is None)
