"""Periodic runs against a plain search over all periods and places."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ferrolake.llm import periodic


def plain_runs(words) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing all words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((a, b - a, period) for (a, b), period in found.items())


def plain_collapse(words, runs) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repeats(inner):
    """Sequences that repeat whole or cut short, also within each other."""
    return st.tuples(inner, st.integers(1, 12), st.integers(0, 9)).map(lambda t: (t[0] * t[1])[:max(1, len(t[0]) * t[1] - t[2])])


letters = st.lists(st.sampled_from("abc"), min_size=1, max_size=12)
texts = st.lists(st.one_of(letters, repeats(letters), repeats(repeats(letters)),
                           repeats(st.tuples(repeats(letters), repeats(letters)).map(lambda t: t[0] + t[1]))),
                 min_size=1, max_size=4).map(lambda parts: [w for part in parts for w in part][:700])


@given(st.lists(texts, min_size=1, max_size=4))
@settings(deadline=None, max_examples=400)
def test_finds_the_runs_of_a_plain_search(many):
    runs, collapsed = periodic._runs_of_texts([" ".join(words) for words in many])
    assert runs == [plain_runs(words) for words in many]
    assert collapsed == [plain_collapse(words, own) for words, own in zip(many, runs, strict=True)]


@pytest.mark.parametrize("period", [1, 7, 8, 9, 15, 16, 17, 31, 33, 100, 700])
def test_long_runs_between_other_words(period):
    rng = np.random.default_rng(period)
    for cut in range(0, 17, 4):
        unit = [f"u{i}" for i in range(period)]
        words = [f"a{i}" for i in range(cut)] + (unit * (40 // period + 4))[:-cut or None] + ["end", *rng.permutation(unit)]
        assert periodic._runs_of_texts([" ".join(words)])[0] == [plain_runs(words)]
        assert plain_runs(words)[0][2] == period


def test_one_word_many_times():
    runs, collapsed = periodic._runs_of_texts(["la " * 300_000, "x"])
    assert runs == [[(0, 300_000, 1)], []] and collapsed == ["la", "x"]


def test_summary_and_odd_rows(spark):
    loop = " ".join(["a b c"] * 9 + ["x"] + ["d e"] * 15)  # 9 and 15 periods
    rows = [(1, loop, "own"), (1, loop, "own"), (2, None, ""), (3, "", ""), (None, " \t ", ""), (4, "a  b\n\xa0c", ""),
            (5, " ".join(["a b c"] * 8 + ["x"] + ["d e f"] * 8), "")]
    found = periodic.run_summary(spark.createDataFrame(rows, "doc_id bigint, text string, runs string")).collect()
    sha = {text: hashlib.sha256(text.encode()).hexdigest() for text in ("", "a b \xa0c", "a b c x d e", "0,27,3\n28,30,2\n")}
    by_id = {r["doc_id"]: tuple(r)[1:] for r in found}
    assert len(found) == len(rows)
    assert by_id[1] == (2, 28, 30, 2, 15_000, sha["0,27,3\n28,30,2\n"], sha["a b c x d e"])
    assert by_id[2] == by_id[3] == by_id[None] == (0, None, None, None, None, sha[""], sha[""])
    assert by_id[4] == (0, None, None, None, None, sha[""], sha["a b \xa0c"])
    assert by_id[5][:5] == (2, 0, 24, 3, 8000)


def test_no_documents(spark):
    assert periodic.run_summary(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
