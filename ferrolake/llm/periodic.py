"""Finds stretches of text that repeat with a fixed period, such as looping lines or pasted blocks.

A run is a stretch of words that repeats at least three times and holds at least 24 words.
Texts are cut into aligned blocks of 8, 16, 32, ... words.  A run with period q holds such a
block of half to all of q words that occurs again q words later.  Equal blocks stand
together in the suffix array; a wavelet tree over it gives a block's next occurrences within
the neighbouring window.  Each distance is a candidate period, whose run is then measured
in the text itself.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrolake.llm.storage import text_groups

MIN_WORDS = 24
MIN_PERIODS = 3
#: Words of the shortest blocks: a run of 24 words and period 8 or less holds an aligned block that recurs in it.
SHORTEST = 8

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class WaveletTree:
    """Answers how many values of a range of places lie below a limit, and which is the n-th smallest."""

    def __init__(self, values: np.ndarray, most: int):
        self.levels = []
        for shift in reversed(range(int(most).bit_length())):
            high = (values >> shift & 1).astype(bool)
            self.levels.append((shift, np.concatenate([[0], np.cumsum(~high)])))
            values = np.concatenate([values[~high], values[high]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Values under ``limit`` at the places from ``low`` to before ``high``."""
        found = np.zeros(len(low), np.int64)
        for shift, zeros in self.levels:
            right = (limit >> shift & 1).astype(bool)
            a, b = zeros[low], zeros[high]
            found += np.where(right, b - a, 0)
            low, high = np.where(right, zeros[-1] + low - a, a), np.where(right, zeros[-1] + high - b, b)
        return found

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The ``n``-th smallest value, from 0, at the places from ``low`` to before ``high``."""
        value = np.zeros(len(low), np.int64)
        for shift, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            right = n >= b - a
            value += right.astype(np.int64) << shift
            n = np.where(right, n - (b - a), n)
            low, high = np.where(right, zeros[-1] + low - a, a), np.where(right, zeros[-1] + high - b, b)
        return value


def _named(keys: np.ndarray) -> np.ndarray:
    """Numbers that order and tell apart the keys."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def recurring_blocks(words: np.ndarray, text: np.ndarray, ends: np.ndarray
                     ) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """Sort the suffixes that share their first 8 words with another one of the same text.

    ``text`` and ``ends`` give each word's text number and its end.  Returns the suffix array
    and, per block length, the aligned blocks that recur: their place in the text and the
    range in the array of all suffixes that begin with them.
    """
    n = len(words)
    names, size = words, 1
    while size < SHORTEST:  # the last step tells the texts apart too
        later = np.concatenate([names[size:], np.zeros(min(size, n), np.int64)])
        size *= 2
        names = _named(names * (n + 1) + later if size < SHORTEST else (text * (n + 1) + names) * (n + 1) + later)
    places = np.arange(n)
    shared = (np.bincount(names, minlength=1)[names] > 1) & (places + size <= ends)
    array = places[shared][np.argsort(names[shared], kind="stable")]
    m = len(array)
    rank = m + np.arange(n + 1)  # a suffix with a partner has the rank of the first one equal so far; others are unique
    keys, slots = names[array], np.arange(m)
    levels = []
    while True:
        first = np.concatenate([[True], (keys[1:] != keys[:-1])]) if len(keys) else np.empty(0, bool)
        group = np.cumsum(first) - 1
        counts, starts = np.bincount(group), slots[first]
        rank[array[slots]] = starts[group]
        tied = counts[group] > 1
        slots, low, high = slots[tied], starts[group][tied], (starts + counts)[group][tied]
        if not len(slots):
            return array, levels
        aligned = array[slots] % size == 0
        levels.append((size, array[slots][aligned], low[aligned], high[aligned]))
        keys = low * (m + n + 1) + rank[np.minimum(array[slots] + size, n)]
        order = np.argsort(keys, kind="stable")
        array[slots], keys = array[slots][order], keys[order]
        size *= 2


class Stretches:
    """Longest stretches in which every word equals the one a period later."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.known: dict[int, list[tuple[int, int]]] = {}

    def _equal(self, at: int, period: int, most: int, step: int) -> int:
        """How many words from ``at`` on, forwards or backwards, equal the one a period later."""
        done, size = 0, 32
        while done < most:
            size = min(2 * size, most - done)
            a = at + done if step > 0 else at - done - size + 1
            differ = self.words[a:a + size] != self.words[a + period:a + period + size]
            if differ.any():
                return done + int(np.argmax(differ[::step]))
            done += size
        return done

    def around(self, at: int, period: int, start: int, end: int) -> tuple[int, int]:
        """Start and end of the words around ``at`` that repeat with ``period``, within a text's bounds."""
        known = self.known.setdefault(period, [])
        i = bisect_right(known, (at, end))
        if i and known[i - 1][0] <= at < known[i - 1][1] - period:
            return known[i - 1]
        ahead = self._equal(at, period, end - period - at, 1)
        if not ahead:
            return at, at
        found = at - self._equal(at - 1, period, at - start, -1), at + ahead + period
        known.insert(i, found)
        return found


def find_runs(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of texts that stand one after the other in ``words``, as (start, end, period)."""
    text = np.repeat(np.arange(len(starts)), ends - starts)
    array, levels = recurring_blocks(words, text, ends[text])
    if not levels:
        return []
    tree, stretches = WaveletTree(array, len(words)), Stretches(words)
    candidates: set[tuple[int, int]] = set()

    def bounds(at: int) -> tuple[int, int]:
        return int(starts[text[at]]), int(ends[text[at]])

    for size, at, low, high in levels:
        near = at + (1 if size == SHORTEST else size)
        before = tree.below(low, high, np.minimum(near, len(words)))
        count = tree.below(low, high, np.minimum(at + 2 * size, len(words))) - before
        if size == SHORTEST:
            each = np.repeat(np.arange(len(at)), count)
            number = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            period = tree.nth(low[each], high[each], before[each] + number) - at[each]
            candidates.update(zip(period.tolist(), at[each].tolist(), strict=True))
            continue
        at, low, high, before, count = (values[count > 0] for values in (at, low, high, before, count))
        next_one, last_one = tree.nth(low, high, before), tree.nth(low, high, before + count - 1)
        for i, near, far, n in zip(at.tolist(), next_one.tolist(), last_one.tolist(), count.tolist(), strict=True):
            if n < 3:
                candidates |= {(near - i, i), (far - i, i)}
                continue
            # Three or more lie at equal distances, as the block itself repeats with that shorter period.
            # A longer period shifts the whole stretch around the block, so it shows at the stretch's ends.
            short = (far - near) // (n - 1)
            here, there = (stretches.around(place, short, *bounds(i)) for place in (i, near))
            if here != there:
                candidates |= {(b - a, i) for a, b in zip(here, there, strict=True)}
    runs: dict[tuple[int, int], int] = {}
    for period, at in sorted(candidates):  # a run's multiples of its smallest period come later
        start, end = stretches.around(at, period, *bounds(at))
        if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
            runs.setdefault((start, end), period)
    return sorted((start, end, period) for (start, end), period in runs.items())


def _runs_of_texts(texts: list[str]) -> tuple[list[list[tuple[int, int, int]]], list[str]]:
    """Each text's runs as (start, length, period), and the text without their repetitions."""
    split = [text.encode("utf-8").split() for text in texts]  # bytes split at ASCII white space alone
    ends = np.cumsum([len(words) for words in split])
    starts = ends - [len(words) for words in split]
    words = [word for own in split for word in own]
    codes = pa.array(words, pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    repeated = np.zeros(len(words) + 1, np.int64)
    for start, end, period in find_runs(codes, starts, ends):
        own = int(np.searchsorted(ends, start, side="right"))
        runs[own].append((start - int(starts[own]), end - start, period))
        repeated[start + period] += 1
        repeated[end] -= 1
    dropped = np.cumsum(repeated) > 0
    kept = [[word for word, drop in zip(own, dropped[a:].tolist(), strict=False) if not drop] if found else own
            for own, a, found in zip(split, starts.tolist(), runs, strict=True)]
    return runs, [b" ".join(own).decode("utf-8") for own in kept]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, runs and collapsed.

    ``runs`` lists the start, length and smallest period of every run in words, by start and
    period.  ``collapsed`` is the text with the first period of each run only, its words joined
    by one space.  A null or empty text has no runs and an empty ``collapsed``.  Repeated rows
    are treated alike, and other columns of ``docs`` are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_groups(batch.column("text")):
                runs, collapsed = _runs_of_texts(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(runs, RUNS), pa.array(collapsed)],
                    names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    The columns of the run are null where there is none.  Of runs with equally many periods the first counts.
    """
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.lit(1000) * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
