"""Language identification with a linear-chain conditional random field.

Words are labelled one by one from their affixes, character n-grams and a lexicon of words
typical of one language; learned transitions between neighbours carry the language across
words that tell little.  Forward-backward gives each word's probabilities, so text that
switches languages is split between them, and a document's language is the one that
expects most of its words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrolake.llm.storage import text_groups

#: Labelled documents per language that the model is fitted on.
TRAINING_DOCS = 300
#: Words per chain; longer texts are several chains.
CHAIN = 64
BUCKETS = 1 << 16
#: Words whose scores a task remembers.
KEPT_WORDS = 400_000
UNDETERMINED = "und"

LONGEST_WORD = 40

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """The runs of letters in a text, in lower case.

    Digits such as ² or ½ are no letters.  Runs over 40 letters, as in scripts without spaces, are several words.
    """
    words = _WORD.findall(text.lower()) if text else []
    if not all(map(str.isalpha, words)):
        words = ["".join(run) for word in words for letters, run in groupby(word, str.isalpha) if letters]
    if max(map(len, words), default=0) > LONGEST_WORD:
        words = [word[i:i + LONGEST_WORD] for word in words for i in range(0, len(word), LONGEST_WORD)]
    return words


def _features(word: str, lexicon: dict[str, str]) -> list[int]:
    """Hash buckets of the word's affixes, trigrams, itself and its language in the lexicon."""
    edged = f"^{word}$"
    names = ["bias", "w" + word, "l" + lexicon.get(word, "")]
    names += [f"p{word[:n]}" for n in (1, 2, 3)] + [f"s{word[-n:]}" for n in (1, 2, 3)]
    names += [edged[i:i + 3] for i in range(len(edged) - 2)]
    return [zlib.crc32(name.encode("utf-8", "surrogatepass")) % BUCKETS for name in names]


def marginals(scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains: (word probabilities, expected transition counts).

    ``scores`` is (position, chain, label), ``mask`` (position, chain) tells words from padding
    at the chains' ends, ``transitions`` holds log weights from label to label.
    """
    step = np.exp(transitions)
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
    for t in range(1, len(emit)):
        now = (forward[t - 1] @ step) * emit[t]
        forward[t] = np.where(mask[t][:, None], now / now.sum(axis=1, keepdims=True), forward[t - 1])
    for t in range(len(emit) - 2, -1, -1):
        now = (backward[t + 1] * emit[t + 1]) @ step.T
        backward[t] = np.where(mask[t + 1][:, None], now / now.sum(axis=1, keepdims=True), 1.0)
    words = forward * backward
    words = words / words.sum(axis=2, keepdims=True) * mask[:, :, None]
    pairs = forward[:-1, :, :, None] * step * (emit[1:] * backward[1:])[:, :, None, :]
    pairs = pairs / pairs.sum(axis=(2, 3), keepdims=True) * mask[1:, :, None, None]
    return words, pairs.sum(axis=(0, 1))


@dataclass
class LanguageModel:
    """Labels, the lexicon and the weights of features and transitions."""

    labels: list[str]
    lexicon: dict[str, str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        features = [_features(word, self.lexicon) for word in words]
        starts = np.cumsum([0, *map(len, features[:-1])])
        return np.add.reduceat(self.weights[np.concatenate(features).astype(np.int64)], starts, axis=0)


def _lexicon(texts: list[tuple[str, list[str]]]) -> dict[str, str]:
    """Words seen five times or more, nine times in ten in one language."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for label, words in texts:
        for word in words:
            counts[word][label] += 1
    best = {word: (*c.most_common(1)[0], sum(c.values())) for word, c in counts.items()}
    return {word: label for word, (label, n, total) in best.items() if total >= 5 and n >= 0.9 * total}


def fit(samples: list[tuple[str, str]], chains: int = 4000, rounds: int = 160, seed: int = 7) -> LanguageModel:
    """Fit a model on (label, text) samples.

    The samples have one language each.  To learn how languages alternate, chains are spliced
    from runs of words out of several samples.
    """
    texts = [(label, words) for label, text in sorted(samples) if (words := words_of(text))]
    labels = sorted({label for label, _ in texts})
    model = LanguageModel(labels, _lexicon(texts), np.zeros((BUCKETS, max(1, len(labels))), np.float64),
                          np.zeros((len(labels), len(labels))))
    if len(labels) < 2:
        return model
    random = np.random.default_rng(seed)
    by_label = [[words for label, words in texts if label == wanted] for wanted in labels]
    ids: dict[str, int] = {}
    words, truth = np.zeros((CHAIN, chains), np.int64), np.zeros((CHAIN, chains), np.int64)
    for chain in range(chains):
        at = 0
        while at < CHAIN:
            label = int(random.integers(len(labels)))
            source = by_label[label][int(random.integers(len(by_label[label])))]
            start, size = int(random.integers(len(source))), min(CHAIN - at, 1 + int(random.geometric(1 / 24)))
            for word in source[start:start + size]:
                words[at, chain], truth[at, chain] = ids.setdefault(word, len(ids)), label
                at += 1
    features = [_features(word, model.lexicon) for word in ids]
    owner = np.repeat(np.arange(len(features)), list(map(len, features)))
    flat = np.concatenate(features).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1])
    speed, speed_t = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    mask = np.ones((CHAIN, 256), bool)
    for _ in range(rounds):
        batch = random.integers(chains, size=256)
        own, right = words[:, batch], truth[:, batch]
        seen, place = np.unique(own, return_inverse=True)
        table = np.add.reduceat(model.weights[flat], starts, axis=0)
        expected, pairs = marginals(table[own], model.transitions, mask)
        expected -= np.eye(len(labels))[right]
        seen_pairs = np.bincount((right[:-1] * len(labels) + right[1:]).ravel(), minlength=len(labels) ** 2)
        change_t = (pairs - seen_pairs.reshape(pairs.shape)) / own.size + 1e-4 * model.transitions
        change = np.empty_like(model.weights)
        for k in range(len(labels)):
            by_word = np.zeros(len(features))
            by_word[seen] = np.bincount(place.ravel(), weights=expected[:, :, k].ravel(), minlength=len(seen))
            change[:, k] = np.bincount(flat, weights=by_word[owner], minlength=BUCKETS)
        change = change / own.size + 1e-6 * model.weights
        speed += change ** 2
        speed_t += change_t ** 2
        model.weights -= 0.2 * change / np.sqrt(speed)
        model.transitions -= 0.2 * change_t / np.sqrt(speed_t)
    return model


class Labeller:
    """Predicts languages with a model, remembering the scores of frequent words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.ids: dict[str, int] = {}
        self.scores = np.empty((0, len(self.model.labels)))

    def expected_words(self, texts: list[str | None]) -> np.ndarray:
        """Per text, how many of its words each language expects."""
        if len(self.ids) > KEPT_WORDS:
            self._forget()
        words = [words_of(text) for text in texts]
        new = [w for w in dict.fromkeys(w for own in words for w in own) if w not in self.ids]
        if new:
            self.ids.update(zip(new, range(len(self.ids), len(self.ids) + len(new)), strict=True))
            self.scores = np.concatenate([self.scores, self.model.word_scores(new)])
        sizes = np.array([len(own) for own in words], np.int64)
        flat = np.fromiter((self.ids[w] for own in words for w in own), np.int64, int(sizes.sum()))
        chains = -(-sizes // CHAIN)
        owner = np.repeat(np.arange(len(texts)), sizes)
        inside = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        column = np.repeat(np.cumsum(chains) - chains, sizes) + inside // CHAIN
        out = np.zeros((len(texts), len(self.model.labels)))
        for at in range(0, int(chains.sum()), 4096):
            own = (column >= at) & (column < at + 4096)
            place = (inside[own] % CHAIN, column[own] - at)
            mask = np.zeros((CHAIN, int(place[1].max()) + 1), bool)
            mask[place] = True
            scores = np.zeros((*mask.shape, out.shape[1]))
            scores[place] = self.scores[flat[own]]
            found = marginals(scores, self.model.transitions, mask)[0][place]
            for k in range(out.shape[1]):
                out[:, k] += np.bincount(owner[own], weights=found[:, k], minlength=len(texts))
        return out


def training_sample(docs: DataFrame, per_language: int = TRAINING_DOCS) -> list[tuple[str, str]]:
    """(lang, text) of at most ``per_language`` documents of each language, spread over the table by a hash."""
    place = F.xxhash64("doc_id", "text")  # rows that share an id, but not those that repeat, have places of their own
    order = Window.partitionBy("lang").orderBy("place")
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = (known.select("doc_id", "lang", place.alias("place"))
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language))
    last = chosen.groupBy("lang").agg(F.max("place").alias("last")).collect()  # one row per language
    wanted = reduce(Column.__or__, [(F.col("lang") == row["lang"]) & (place <= row["last"]) for row in last], F.lit(False))
    rows = known.where(wanted).select("doc_id", "lang", "text").distinct().collect()
    return [(row["lang"], row["text"]) for row in rows]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row (doc_id, lang_pred, score) per row of ``docs`` (doc_id, text, ...).

    score is the share of the text's words that the model expects in lang_pred.  A text that is
    null or has no letter is ``und`` with score 0, as is every text if nothing was learned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(sent.value)
        labels = np.array([*sent.value.labels, UNDETERMINED], dtype=object)
        for batch in batches:
            for at, texts in text_groups(batch.column("text")):
                found = np.zeros((len(texts), 1))
                if sent.value.labels:
                    found = labeller.expected_words(texts)
                total = found.sum(axis=1)
                best = np.where(total > 0, found.argmax(axis=1), len(labels) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(labels[best], pa.string()),
                     pa.array(np.clip(found.max(axis=1) / np.maximum(total, 1e-300), 0, 1) * (total > 0))],
                    names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        predicted, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")
