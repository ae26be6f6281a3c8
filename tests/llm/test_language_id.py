"""Language identification: exact marginals, and accuracy on documents held out from training."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from ferrolake.llm.language_id import Labeller, fit, identify_languages, marginals, words_of
from ferrolake.llm.queries import document_languages


def test_marginals_sum_over_all_paths():
    rng = np.random.default_rng(1)
    scores, step = rng.normal(size=(4, 2, 3)), rng.normal(size=(3, 3))
    mask = np.array([[True, True]] * 2 + [[True, False]] * 2)
    words, pairs = marginals(scores, step, mask)
    expected, expected_pairs = np.zeros((4, 2, 3)), np.zeros((3, 3))
    for chain, size in ((0, 4), (1, 2)):
        paths = list(product(range(3), repeat=size))
        weights = np.exp([sum(scores[t, chain, k] for t, k in enumerate(p)) + sum(step[a, b] for a, b in zip(p, p[1:], strict=False))
                          for p in paths])
        for path, weight in zip(paths, weights / weights.sum(), strict=True):
            for t, k in enumerate(path):
                expected[t, chain, k] += weight
            for a, b in zip(path, path[1:], strict=False):
                expected_pairs[a, b] += weight
    assert np.allclose(words, expected) and np.allclose(pairs, expected_pairs)


def test_code_switched_text_is_split():
    english = "the house and the garden are where they were with some other people of this town " * 5
    german = "das haus und der garten sind dort wo sie mit anderen leuten aus dieser stadt waren " * 5
    model = fit([("en", english), ("de", german)] * 3, chains=300, rounds=60)
    counts = Labeller(model).expected_words([(english + german * 2), "", None, "12 34"])
    assert np.allclose(counts[0], [2 * len(german.split()), len(english.split())], atol=6) and not counts[1:].any()


def test_held_out_documents(spark, sf001):
    got = document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert held[0] >= 0.97 and held[1] > 100
    assert got.where("score NOT BETWEEN 0 AND 1").count() == 0


def test_texts_without_letters_and_without_training(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, " 12 ", "x"), (3, "word", "x"), (3, "word", "x")], "doc_id bigint, text string, score string")
    one = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, fit([("en", "some words")])).collect()}
    assert one == {1: ("und", 0.0), 2: ("und", 0.0), 3: ("en", 1.0)}
    assert {r["lang_pred"] for r in identify_languages(docs, fit([])).collect()} == {"und"}


def test_words_are_letters_of_any_script():
    assert words_of("½ ² ③ 12 _") == [] and words_of("x² is a½b, É") == ["x", "is", "a", "b", "é"]
    assert "".join(words_of("本" * 95)) == "本" * 95 and len(words_of("本" * 95)) == 3
