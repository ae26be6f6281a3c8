"""Quality rules that look at the lines of a document first.

Lines that fail a rule of punctuation, navigation or boilerplate are removed.  A document
is then rejected if it lost too much of its text, or if the whole text is too short or
repeats itself too much.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ferrolake.llm.storage import text_groups


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; shares are of a text's or line's words."""

    min_words: int = 10
    max_repeat_percent: int = 20
    #: A line fails if a larger share of its words is separators, or carries symbols or shouting marks.
    max_separator_share: float = 0.25
    max_marked_share: float = 0.3
    #: Running text of this many words needs closing punctuation somewhere.
    min_unpunctuated_words: int = 30
    #: This many lines in a row, each of at most so many words and without closing punctuation, are a menu.
    min_menu_lines: int = 5
    menu_words: int = 2
    #: A line that one word fills to this share says nothing.
    max_word_share: float = 0.5
    #: The share of words that a document may lose with its lines.
    max_lost_share: float = 0.5


#: Phrases of page furniture; a line of up to 25 words that holds one is boilerplate.
BOILERPLATE = ("all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
               "enable javascript", "subscribe to our newsletter", "is licensed under", "skip to content",
               "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados")
#: Phrases that ordinary sentences hold too; only a line of up to 6 words that holds one is boilerplate.
PROMPTS = ("sign up for", "click here", "read more", "powered by", "back to top", "share this")
_BOILERPLATE = re.compile("|".join(BOILERPLATE), re.IGNORECASE)
_PROMPTS = re.compile("|".join(PROMPTS), re.IGNORECASE)
#: Words that only separate the entries of a menu or a path through a site.
SEPARATORS = ("|", "||", "›", "»", "·", "•", "→")
_SEPARATORS = frozenset(s.encode() for s in SEPARATORS)
_SYMBOLS = "#*$%&|<>"
_MARKED = re.compile(rb"[#*$%&<>]{2,}|!{2,}$")
_CLOSED = re.compile(r"""[.!?…。！？:;]["'”’»)\]]*(\s|$)""")
_WHITE = "\x20\x09\x0a\x0b\x0c\x0d"
COLUMNS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "base_failed boolean, kept boolean, cleaned string")


def line_fails(line: str, words: list[bytes], rules: QualityRules) -> bool:
    """Whether a line with ``words`` breaks a rule of navigation, symbols, boilerplate or punctuation."""
    n = len(words)
    if n <= 25 and (_BOILERPLATE.search(line) or n <= 6 and _PROMPTS.search(line)):
        return True
    if not _SEPARATORS.isdisjoint(words) and sum(w in _SEPARATORS for w in words) > rules.max_separator_share * n:
        return True
    if any(s in line for s in ("!!", "##", "**", "$$", "%%", "&&", "<<", ">>")) and \
            sum(_MARKED.search(w) is not None for w in words) > rules.max_marked_share * n:
        return True
    if n >= 10 and Counter(words).most_common(1)[0][1] > rules.max_word_share * n:
        return True
    return n >= rules.min_unpunctuated_words and not _CLOSED.search(line)


def repeated_window_words(words: list[list[bytes]], width: int = 5) -> np.ndarray:
    """Per text, how many of its words lie in a window of ``width`` words that it holds twice or more."""
    sizes = np.array([len(w) for w in words], np.int64)
    total = int(sizes.sum())
    if total < width:
        return np.zeros(len(words), np.int64)
    text = np.repeat(np.arange(len(words)), sizes)
    code = pd.factorize(np.array([w for own in words for w in own], dtype=object))[0].astype(np.int64)
    window = code
    for step in range(1, width):  # number the windows of each length by their start and their next word
        left, right = window[:total - step], code[step:]
        window = pd.factorize(left * (int(code.max()) + 1) + right)[0].astype(np.int64)
    inside = text[:total - width + 1] == text[width - 1:]
    start = np.flatnonzero(inside)
    group = pd.factorize(window[start] * len(words) + text[start])[0]
    start = start[np.bincount(group)[group] > 1]
    edge = np.zeros(total + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + width, -1)
    return np.bincount(text, weights=np.cumsum(edge[:-1]) > 0, minlength=len(words)).astype(np.int64)


def _judge(text: str, words: list[bytes], repeat_words: int, rules: QualityRules) -> tuple:
    seen, repeated, good, left = set(), 0, [], 0
    n = len(words)
    menu: list[tuple[str, int]] = []  # short open lines that follow each other
    menu_lines = 0
    for line in text.split("\n"):
        own = line.encode("utf-8", "surrogatepass").split()
        if not own:
            continue
        repeated += line in seen
        seen.add(line)
        fails = line_fails(line, own, rules)
        if len(own) <= rules.menu_words and not _CLOSED.search(line):
            menu_lines += 1
            if not fails:
                menu.append((line, len(own)))
            continue
        if menu_lines:
            if menu_lines < rules.min_menu_lines:
                good += [entry for entry, _ in menu]
                left += sum(size for _, size in menu)
            menu, menu_lines = [], 0
        if not fails:
            good.append(line)
            left += len(own)
    if menu_lines < rules.min_menu_lines:
        good += [entry for entry, _ in menu]
        left += sum(size for _, size in menu)
    failed = n < rules.min_words or 100 * repeat_words > rules.max_repeat_percent * n
    return (n, len(text) - sum(map(text.count, _WHITE)), sum(map(text.count, _SYMBOLS)), repeated, repeat_words,
            failed, not failed and n - left <= rules.max_lost_share * n, "\n".join(good))


def apply_quality_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the rules' measures, ``base_failed``, ``kept`` and the ``cleaned`` text to every row of ``docs``.

    Words are runs without ASCII white space.  ``base_failed`` judges the whole text by its
    number of words and repeated five-word windows; ``kept`` also needs enough text in good
    lines.  A null text counts as empty and fails.  Columns of ``docs`` named like an added
    one are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "cleaned"]
    kinds = [pa.int64()] * 5 + [pa.bool_(), pa.bool_(), pa.string()]
    carried = [c for c in docs.columns if c not in names]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at, texts in text_groups(whole.column("text")):
                batch = whole.slice(at, len(texts))
                words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
                rows = [_judge(*x, rules) for x in zip(texts, words, repeated_window_words(words).tolist(), strict=True)]
                made = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), *made], names=[*carried, *names])

    kept = docs.select(*(f"`{c}`" for c in carried))
    return kept.mapInArrow(judged, ", ".join([*(f"`{c}` {t}" for c, t in kept.dtypes), COLUMNS]))
