"""Scoring, tokens, chats, fingerprints and mixing on small made-up rows."""

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsmith.llm import bpe, chat_format, fingerprints, language_id, lm_scoring, mixing, toxicity
from tests.conftest import sf_dir

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def table(spark, name, scale="sf0.1"):
    return spark.read.parquet(os.path.join(sf_dir(scale), f"{name}.parquet"))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.skipif(not os.path.exists(PATH), reason="no tokenizer file")
def test_tokens_equal_the_tokenizers_library(spark):
    rng = random.Random(1)
    texts = [None, "", "  ", "a<|endoftext|> b!<|endoftext|><|endoftext|>  x", "it's we'LL 's\n's 've", "ab" * 3000, "� 　x\x1c\x85"]
    texts += ["".join(rng.choice("aab he'tsin\n\t1é漢") for _ in range(rng.randint(1, 60))) for _ in range(1500)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    known = Tokenizer.from_file(PATH)
    apart = bpe.decode(bpe.encode(docs, PATH), PATH).collect()
    assert bpe.encode(docs, PATH, decoded=True).collect() == apart
    for row in apart:
        assert row.ids == known.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_toxicity_on_held_out_texts(spark):
    docs, labels = table(spark, "documents"), table(spark, "labels")
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0
    model = toxicity.fit(docs, labels.where(learn))
    found = toxicity.score_toxicity(docs.join(labels, "doc_id"), model).where(~learn).select("toxic", "predicted").toPandas()
    assert found[found.toxic == 1].predicted.mean() > 0.9
    assert found[found.toxic == 0].predicted.mean() < 0.03
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "!" * 70000, "z")], "doc_id long, text string, score string")
    rows = toxicity.score_toxicity(odd, model).collect()
    assert rows[0].score == rows[1].score and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score_toxicity(odd.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0


def test_toxic_labels_of_other_documents_reject_nothing(spark):
    docs = spark.createDataFrame([(k, f"plain words {k}") for k in range(20)] + [(50, None)], "doc_id long, text string")
    clean, other, toxic = [(k, 0) for k in range(10)], [(k, 1) for k in range(50, 90)], [(k, 1) for k in range(10)]
    for rows, verdict in ((clean + other, 0), (other, 0), (toxic + [(99, 0)], 1)):
        model = toxicity.fit(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert {r.predicted for r in toxicity.score_toxicity(docs, model).collect()} == {verdict}


def test_language_on_held_out_texts(spark):
    docs = table(spark, "documents", "sf0.01")
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0
    filters = language_id.fit(docs.where(learn))
    found = language_id.identify_language(docs.where(~learn), filters).toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97 and found.score.between(0, 1).all()
    odd = spark.createDataFrame([(None, "x"), ("", "y"), ("12 !?", "z")], "text string, lang_pred string")
    assert [(r.lang_pred, r.score) for r in language_id.identify_language(odd, filters).collect()] == [("und", 0.0)] * 3


def test_many_languages_share_one_filter():
    texts = {f"l{k:02}": [" ".join(f"{chr(0x4E00 + 50 * k + (i * j) % 40)}{chr(0x4E00 + 50 * k + i)}" for i in range(20)) for j in (1, 2)] for k in range(70)}
    filters = language_id.build(texts)
    assert filters.predict(pa.array([own[0] for own in texts.values()]))[0] == list(texts)


def test_target_texts_score_lower(spark):
    rng = random.Random(3)
    say = lambda words: " ".join(rng.choice(words) for _ in range(80))
    near, far = ["red", "green", "blue", "sky"], ["stock", "bond", "price", "rate", "sky"]
    rows = [(k, say(near if k % 2 else far)) for k in range(200)] + [(900, None), (901, ""), (902, "sky")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.score_by_target(docs, F.expr("doc_id % 2 = 1 AND doc_id < 60")).collect()}
    assert max(found[k].score for k in range(1, 200, 2)) < min(found[k].score for k in range(0, 200, 2))
    assert found[900].score is None and found[901].score is None and found[902].n_words == 1


def test_losses_count_every_word_and_pair_apart(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 60_000)
    monkeypatch.setattr(lm_scoring, "RANGE_BYTES", 100_000)
    rng = random.Random(8)
    texts = [[f"w{int(rng.paretovariate(0.3)) % 30_000}" for _ in range(rng.randint(1, 200))] for _ in range(800)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in lm_scoring.score_by_target(docs, F.expr("doc_id % 4 = 0")).collect()}

    def model(own):
        single = Counter(w for t in own for w in t)
        pairs = Counter(p for t in own for p in zip([None, *t], t))
        return single + Counter({None: len(own)}), pairs, single.total()

    near, wide = model(texts[::4]), model(texts)
    vocabulary = len({w for t in texts for w in t})
    for k, text in enumerate(texts):
        own, none = model([text]), (Counter(), Counter(), 0)
        without = lambda all_texts, out: (all_texts[0] - out[0], all_texts[1] - out[1], all_texts[2] - out[2])
        others, rest = without(near, none if k % 4 else own), without(wide, own)
        total = others[2]
        for (single, pairs, size), got in ((others, found[k].target_loss), (rest, found[k].background_loss)):
            scale, loss = total / size, 0.0
            for before, word in zip([None, *text], text):
                alone = (single[word] * scale + 1) / (total + vocabulary)
                loss -= math.log((pairs[before, word] * scale + 4 * alone) / (single[before] * scale + 4))
            assert got == pytest.approx(loss / len(text), rel=1e-9)


def test_blocks_ask_only_ranges_that_hold_their_words():
    texts = ["a b c a b", "c d", None, ""]
    docs = pa.table({"text": texts, "member": [True, False, False, True], "block": [7] * 4})
    distinct = 1 + 4 + 6  # the start, the words, and the pairs (start, a), (a, b), (b, c), (c, a), (start, c), (c, d)
    for ranges in (1, 10, 1_000_000_000):
        assert lm_scoring._request(docs, ranges).num_rows <= min(ranges, distinct)


def test_scoring_a_block_takes_little_memory_besides_its_text():
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(20_000)}" for _ in range(1_500)) for _ in range(600)]
    docs = pa.table({"doc_id": range(600), "text": texts, "member": [k % 3 == 0 for k in range(600)], "block": [0] * 600})
    answers = lm_scoring._answer(lm_scoring._request(docs, 1))
    told = [answers.column(name)[0].as_py() for name in ("vocabulary", "near_words", "wide_words")]
    tracemalloc.start()
    try:
        assert lm_scoring._score(docs, answers, *told).num_rows == 600
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 16 * sum(map(len, texts))


def test_word_counts_of_many_blocks_take_little_memory():
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(20_000)}" for _ in range(1_500)) for _ in range(900)]
    blocks = [pa.table({"text": texts[b::3], "member": [k % 3 == 0 for k in range(300)], "block": [b] * 300}) for b in range(3)]
    asked = pa.concat_tables([lm_scoring._request(docs, 1) for docs in blocks])
    tracemalloc.start()
    try:
        answers = lm_scoring._answer(asked)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    size = sum(map(len, texts))
    assert peak < 5 * size and asked.nbytes < 2 * size and answers.nbytes < size


def test_members_of_a_random_target_score_like_others(spark):
    docs = table(spark, "documents", "sf0.01").dropDuplicates(["text"])
    found = lm_scoring.score_by_target(docs, F.expr("doc_id % 10 = 3")).where("n_words >= 20")
    member, other = (found.where(f"{sign} (doc_id % 10 = 3)").agg(F.avg("score"), F.stddev("score"), F.count("*")).first() for sign in ("", "NOT"))
    assert abs(member[0] - other[0]) < 4 * other[1] / member[2] ** 0.5
    assert lm_scoring.score_by_target(docs.limit(0), F.lit(True)).count() == 0


def test_chats_read_back(spark):
    # Made-up turns, full of marks that a template could mistake for its own.
    nasty = ["<|end|>", "<\\|end|>", "<<|user|>", "a<|next|>b", "<\\", "<", "|>", "</s>[INST]", "$1 \\ \n", "", None, "é𝄞<|"]
    rows = [(1, k, ("user", "assistant", "assistant", "a|>b c", None)[k % 5], t) for k, t in enumerate(nasty)] + [(2, 1, "user", "x"), (2, 1, "user", "x"), (2, None, "assistant", "y"), (None, 0, "user", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.read_chats(chat_format.format_chats(turns)).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(r[2] or "", r[3] or "") for r in rows[: len(nasty)]]
    assert found[1].learned == "".join(r[3] or "" for r in rows if r[0] == 1 and r[2] == "assistant")
    assert [(t.role, t.text) for t in found[2].turns] == [("assistant", "y"), ("user", "x"), ("user", "x")]
    assert found[2].formatted == "<|assistant|>y<|end|><|user|>x<|next|>x<|end|>" and len(found) == 3


def test_long_conversations_read_back(spark):
    # Made-up turns; some are longer than the stretches that spans are taken from, some end where one ends.
    rows = [(1, k, "assistant" if k % 3 else "user", "é𝄞<|\n" * (k % 7) + "x" * (chat_format.STRETCH * (k % 50 == 1) + k % 11)) for k in range(1500)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat_format.read_chats(chat_format.format_chats(turns)).first()
    assert [t.text for t in found.turns] == [r[3] for r in rows]
    assert found.learned == "".join(r[3] for r in rows if r[2] == "assistant")
    assert chat_format.read_chats(chat_format.format_chats(turns.limit(0))).count() == 0


def test_fingerprints_and_block_tables(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) - (1 << 63) for _ in range(300)]
    prints += [p ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for p in prints[:100]] + prints[:5]
    rows = spark.createDataFrame([(p,) for p in [*prints, None]], "fingerprint long")
    found = {(r.query, r.fingerprint, r.distance) for r in fingerprints.within_distance(rows, rows.limit(60), 3).collect()}
    queries = {r.fingerprint for r in rows.limit(60).collect()}
    far = lambda a, b: ((a ^ b) % (1 << 64)).bit_count()
    assert found == {(a, b, far(a, b)) for a in queries for b in set(prints) if far(a, b) <= 3}

    texts = [(1, "a b c d"), (2, "D c\tb A"), (3, None), (4, " "), (5, "a a a a b")]
    found = {r.id: r.fingerprint for r in fingerprints.fingerprint_texts(spark.createDataFrame(texts, "id int, text string"), ["id"]).collect()}
    one = spark.range(1).select(F.xxhash64(F.lit("a")).alias("h")).first().h
    assert found[1] == found[2] and found[3] == found[4] == 0 and found[5] == one


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    rows = [(k, ("b", "a", None, "c", "é")[k % 5 if k % 3 else 0], "w " * rng.choice([0, 1, 5, 40, 41, 300])) for k in range(3000)] + [(5000, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix_sources(docs).toPandas()
    assert len(found) == len(rows) and (found.taken <= 2 * found["size"]).all()
    by = found.groupby("source", dropna=False).agg(words=("size", "sum"), told=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by.words == by.told).all() and ((by.taken - by.target).abs() <= 1).all() and abs(by.target.sum() - 1.5 * by.words.sum()) < 1e-6
    weight = dict(zip(["a", "b", "c", "empty", "é"], (5, 2, 1, 5, 2))) | {None: 1}
    free = [(t / weight[None if s != s or s is None else s]) for s, t, w in zip(by.index, by.target, by.words) if t < 2 * w - 1e-6]
    assert max(free) - min(free) < 1e-6 * max(free)
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert dict(zip(found.doc_id, found.taken)) == dict(zip(again.doc_id, again.taken))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_tilts_solve_the_balance_and_copies_agree_without_ids(spark):
    rng = random.Random(16)
    rows = [(None, rng.choice("aaab"), " ".join(["w"] * rng.choice([1, 2, 3, 7, 900]) + [str(k)])) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = lambda found: sorted((r.text, r.copies) for r in found.collect())
    assert taken(mixing.mix_sources(docs, keep=["text"])) == taken(mixing.mix_sources(docs.repartition(5), keep=["text"]))

    sizes = {"a": {1: 500, 40: 30, 9000: 1}, "b": {5: 10}, None: {3: 7, 4: 1}}
    counts = spark.createDataFrame([(s, k, n) for s, own in sizes.items() for k, n in own.items()], "source string, size long, n long")
    words = {s: sum(k * n for k, n in own.items()) for s, own in sizes.items()}
    share = {"a": 0.07, "b": 2.0, None: 1.9}
    targets = spark.createDataFrame([(s, w, share[s] * w) for s, w in words.items()], "source string, source_size long, target double")
    for r in mixing.balanced_tilts(counts, targets, 2).collect():
        if r.source != "b":
            got = sum(k * n * 2 / (1 + math.exp(-r.tilt * k / r.mean)) for k, n in sizes[r.source].items())
            assert got == pytest.approx(r.target, abs=0.01)
