"""Quality measures against a plain count."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ferrolake.llm.quality import apply_quality_rules, repeated_window_words


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


@given(st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40), max_size=6))
@settings(deadline=None)
def test_repeated_windows(texts):
    assert repeated_window_words(texts).tolist() == [plain(" ".join(w.decode() for w in t))[4] for t in texts]


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_measures(spark, data_root, size):
    odd = ["", None, " \n\x85\xa0 ", "a\x85b c d", "x\n\nx\n x\nx", "# *" * 20]
    docs = spark.read.parquet(f"{data_root}/{size}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame(list(enumerate(odd, 10**6)), "doc_id bigint, text string"))
    rows = apply_quality_rules(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == plain(r["text"])
        assert not (r["kept"] and r["base_failed"])


def test_lines_are_removed_before_documents_are_rejected(spark):
    good = "This line has a number of different words and ends with a stop."
    other = "Another one says something else, at much the same length."
    texts = [f"Home | News | Shop | About\n{good}\n{other}\nAll rights reserved.", "Home | News | Shop | About | Help | More | Jobs"]
    got = apply_quality_rules(spark.createDataFrame([(t, "x") for t in texts], "text string, kept string")).collect()
    assert [(r["kept"], r["cleaned"]) for r in got] == [(True, f"{good}\n{other}"), (False, "")]


def test_furniture_goes_and_sentences_about_it_stay(spark):
    good = "This line has a number of different words and ends with a stop."
    sentence = "In winter I read more books than in summer, as the days are short."
    furniture = ["Home › News › Shop", "Alle Rechte vorbehalten.", "Read more", "Start\nNews\nShop\nJobs\nKontakt"]
    kept = ["A short title", "Milk\nBread\nSalt"]  # too few lines for a menu
    texts = [f"{good}\n{line}\n{sentence}" for line in [*furniture, *kept]]
    got = apply_quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert [r["cleaned"] for r in sorted(got, key=lambda r: r["doc_id"])] == [f"{good}\n{sentence}"] * 4 + texts[4:]
