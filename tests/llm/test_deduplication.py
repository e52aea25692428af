"""Deduplication against brute force, on small made-up rows."""

import random

import numpy as np
import pytest
import xxhash

from barsmith.llm import embedding_dedup
from barsmith.llm.components import components
from barsmith.llm.embedding_dedup import near_duplicate_vectors
from barsmith.llm.simhash_dedup import fingerprint, link_labels, near_duplicate_groups
from barsmith.llm.substring_dedup import remove_repeated_passages


def groups(ids, links):
    """Smallest reachable id of every id."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups({x for pair in links for x in pair}, links)
    assert found == {k: v for k, v in want.items() if k != v}


def removed_by_hand(rows, window):
    first, words = {}, {i: (t or "").encode().split() for i, t in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k : k + window])] < i:
                gone |= set(range(k, k + window))
        out[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    return out


def passages():
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choice(["ab", "cd", "é f", "Gh", "i"]) for _ in range(n))
    shared, long = say(30), say(3000)
    rows = [(k, f"{say(k % 9)}\t{shared}\n {say(k % 7)}") for k in range(40)]
    rows += [(50, long), (51, long), (52, shared[: len(shared) // 2]), (53, None), (54, ""), (55, " \v\f "), (56, f"{shared} {shared}"), (-3, long[:900])]
    return rows


def test_repeated_passages_match_brute_force(spark):
    rows = passages()
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), window=20, sketch_bits=18).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == removed_by_hand(rows, 20)


def test_repeated_passages_on_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    rows = [(1, text, "x", 1), (1, "other " + text, "x", 2), (1, text, "x", 3), (2, text, None, 4), (None, text, "y", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed string, start int")
    found = {r.start: (r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(docs, window=50, sketch_bits=18).collect()}
    assert found == {1: (1, 60, 0), 2: (1, 61, 0), 3: (1, 60, 0), 4: (2, 60, 60), 5: (None, 60, 0)}
    assert remove_repeated_passages(docs.limit(0), sketch_bits=18).count() == 0


def simhash_by_hand(text, shingle):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not lowered:
        return 0
    parts = [b" ".join(lowered[i : i + shingle]) for i in range(max(1, len(lowered) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "A b C d É e\tf", "x " * 500])
def test_fingerprint(text):
    assert fingerprint(text, 3) == simhash_by_hand(text, 3)


def test_close_fingerprints_are_all_linked():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 700, dtype=np.uint64)
    flips = [s ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for s in seeds[:300] for a, b in [rng.integers(0, 64, 2)]]
    points = np.unique(np.concatenate([seeds, np.array(flips, dtype=np.uint64), np.arange(60, dtype=np.uint64)]))
    near = np.argwhere(np.bitwise_count(points[:, None] ^ points[None]) <= 2)
    want = groups(range(len(points)), [(a, b) for a, b in near.tolist() if a < b])
    assert link_labels(points, 2).tolist() == [want[k] for k in range(len(points))]


def test_near_duplicate_documents(spark):
    base = " ".join(f"word{k}" for k in range(400))
    rows = [(5, base), (3, base.upper()), (9, base + " more"), (8, None), (4, ""), (6, "quite another text here"), (6, "quite another text here"), (None, base)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    found = near_duplicate_groups(docs).collect()
    prints = {r.doc_id: r.fingerprint % (1 << 64) for r in found}
    assert all(prints[i] == simhash_by_hand(t, 3) for i, t in rows)
    ids = [i for i, _ in rows if i is not None]
    want = groups(ids, [(a, b) for a in ids for b in ids if (prints[a] ^ prints[b]).bit_count() <= 2])
    assert {r.doc_id: r.component_id for r in found} == {**want, None: None} and len(found) == len(rows)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    rows = [(k, (centres[k % 40] + 0.1 * (k % 3) * rng.standard_normal(16)).tolist(), k % 2) for k in range(900)]
    rows += [(1000 + k, rows[0][1], 0) for k in range(50)]
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0), (2004, rows[0][1], None), (2005, [1.0, 2.0], 0), (2006, [], 0), (2007, [float("inf")] * 16, 0)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    x, label = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = (x @ x.T >= 0.93) & (label[:, None] == label[None])
    np.fill_diagonal(linked, False)
    ids = [r[0] for r in rows]
    want = groups(ids, [(ids[a], ids[b]) for a, b in np.argwhere(linked).tolist()])
    assert sum(found[i].n_links for i in ids) >= 0.999 * linked.sum()
    assert all(found[i].n_links <= n for i, n in zip(ids, linked.sum(axis=1)))
    assert {i: found[i].component_id for i in ids} == want
    assert all(found[i].kept == (want[i] == i) for i in ids)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _, _ in odd)


def test_no_link_is_lost_in_crowded_groups_and_deep_trees(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF", 40)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 150)
    rng = np.random.default_rng(9)
    centre = rng.standard_normal(32)
    crowd = centre / np.linalg.norm(centre) + 0.2 * rng.standard_normal((700, 32)) / 32**0.5
    spread = rng.standard_normal((1500, 32))
    vectors = np.concatenate([crowd, spread, spread[:300] + 0.3 * rng.standard_normal((300, 32))])
    labels = np.concatenate([np.zeros(700, int), np.arange(1500) % 3, np.arange(300) % 3])
    rows = [(k, v.tolist(), int(x)) for k, (v, x) in enumerate(zip(vectors, labels))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(frame).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = ((unit @ unit.T >= 0.93) & (labels[:, None] == labels)).sum(axis=1) - 1
    got = np.array([found[k] for k in range(len(rows))])
    assert (got <= want).all() and got.sum() >= 0.999 * want.sum() and (got[700:] == want[700:]).mean() > 0.999
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_passages_are_removed_whatever_other_columns_are_called(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text, "a", "b", "c"), (2, text + " end", "d", "e", "f")], "doc_id long, text string, _doc string, _row string, _SPANS string")
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert (found[1].n_removed, found[2].n_removed, found[2].kept_text) == (0, 60, "end")
    assert (found[2]._doc, found[2]._row, found[2]._SPANS) == ("d", "e", "f")
