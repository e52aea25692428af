"""Pipeline steps on made-up documents with missing and repeated ids."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(k, t, "en", s, len(t)) for k, t, s in rows], SCHEMA)


def made_up(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_one_row_of_a_group_stays_though_ids_repeat(spark):
    a, b, c = made_up(1), made_up(2), made_up(3)
    rows = [(5, a, "x")] * 40 + [(5, b, "x"), (4, b, "x"), (9, a, "x"), (None, c, "x"), (None, c, "x"), (7, c, "x")]
    found = corpus_pipeline.drop_near_copies(spark, documents(spark, rows), "")
    assert Counter((r.doc_id, r.text) for r in found.collect()) == {(5, a): 1, (4, b): 1, (None, c): 2, (7, c): 1}


def test_mix_takes_rows_with_missing_and_repeated_ids_at_most_twice(spark):
    rows = [(None, made_up(k), "x") for k in range(30)] + [(3, made_up(99), "x")] * 50 + [(k, made_up(k + 100), "y") for k in range(200)]
    found = Counter((r.doc_id, r.text) for r in corpus_pipeline.mix_to_weights(spark, documents(spark, rows), "").collect())
    have = Counter((k, t) for k, t, _ in rows)
    assert all(n <= 2 * have[row] for row, n in found.items())
    assert sum(n for (k, _), n in found.items() if k is None) > 0
    assert found.total() == 1.5 * len(rows)
