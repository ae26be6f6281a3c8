"""Chat transcripts: recover who speaks from plain text, then write turns in one canonical form.

Speaker markers vary ("User:", "### Assistant", "[system]", names) and are sometimes missing.
A hidden Markov model reads a transcript line by line.  Its states say which role speaks and
whether the line begins the turn; each line shows its marker, shape and tone.  The Viterbi path
gives the most likely split into turns.  All probabilities are counted from labelled lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrolake.session import stored

TURNS = "array<struct<role: string, text: string>>"
#: An opening bracket or heading, a name, and what closes it.
_MARKER = re.compile(
    r"^\s*(?:#{1,4}\s+([^\W\d_][\w ]{0,23}?)\s*:?\s*$"
    r"|(?:\*\*|<\|?|\[)?([^\W\d_][\w ]{0,23}?)(?:\s*\([^)]{0,40}\))?\s*(?:\|>|>|\]:?|:\*\*|\*\*:|:)(?:\s+|$))")


def split_marker(line: str) -> tuple[str, str]:
    """(name in the line's speaker marker, lower-cased, or empty; the rest of the line)."""
    found = _MARKER.match(line)
    return ((found[1] or found[2]).strip().lower(), line[found.end():]) if found else ("", line)


def line_features(line: str, before: str | None) -> list[str]:
    """What a line shows: one value for each of its marker, place, length, end and tone."""
    name, rest = split_marker(line)
    words = rest.split()
    return [f"marker={name}",
            "place=" + ("first" if before is None else "after blank" if not before.strip() else "inside"),
            f"length={min(6, len(words).bit_length())}",
            "end=" + (rest.rstrip()[-1:] if rest.rstrip()[-1:] in "?!.:," else "other"),
            "tone=" + ("you are" if rest.lower().startswith(("you are", "you will", "answer ", "always ")) else "plain")]


@dataclass
class SpeakerModel:
    """Log probabilities of the first state, the next state and each feature per state."""

    states: list[tuple[str, bool]]
    start: np.ndarray
    next: np.ndarray
    features: dict[str, np.ndarray]
    unseen: dict[str, np.ndarray]

    def emission(self, line: str, before: str | None) -> np.ndarray:
        return sum(self.features.get(f, self.unseen[f.partition("=")[0]]) for f in line_features(line, before))

    def roles(self, lines: list[str]) -> list[tuple[str, bool]]:
        """The most likely (role, begins a turn) of each line."""
        score, back = self.start, []
        for i, line in enumerate(lines):
            if i:
                steps = score[:, None] + self.next
                back.append(steps.argmax(axis=0))
                score = steps.max(axis=0)
            score = score + self.emission(line, lines[i - 1] if i else None)
        path = [int(score.argmax())]
        for best in reversed(back):
            path.append(int(best[path[-1]]))
        return [self.states[s] for s in reversed(path)]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the labelled lines of each batch show, as (kind, state, next state or feature, number)."""
    for batch in batches:
        counts: dict[tuple[str, str, str], int] = {}
        for lines in batch.column("lines").to_pylist():
            state, before = "", None
            for line in lines or []:
                now = f"{'+' if line['begins'] else '-'}{line['role']}"
                seen = [("state", state, now), *(("shows", now, f) for f in line_features(line["text"], before))]
                for key in seen:
                    counts[key] = counts.get(key, 0) + 1
                state, before = now, line["text"]
        kinds, states, whats = zip(*counts, strict=True) if counts else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(x, pa.string()) for x in (kinds, states, whats)), pa.array(counts.values(), pa.int64())],
            names=["kind", "state", "what", "n"])


def fit_speaker_model(labelled: DataFrame, least: int = 3, most_markers: int = 10_000) -> SpeakerModel:
    """Count a model from ``labelled`` chats with ``lines``: array<struct<role, begins, text>>.

    Markers seen fewer than ``least`` times with a role, and all but the ``most_markers`` most
    frequent ones, count as unknown names.  Roles, transitions and the other features are few and
    kept however rare, so what reaches the driver is bounded.
    """
    counts = (labelled.select("lines").mapInArrow(_counted, "kind string, state string, what string, n bigint")
              .groupBy("kind", "state", "what").agg(F.sum("n").alias("n")))
    is_marker = (F.col("kind") == "shows") & F.col("what").startswith("marker=") & (F.col("what") != "marker=")
    counts = stored(counts, "line-counts")
    common = counts.where(is_marker & (F.col("n") >= least)).orderBy(F.desc("n"), "state", "what").limit(most_markers)
    counts = counts.where(~is_marker).collect() + common.collect()
    names = sorted({row["what"] for row in counts if row["kind"] == "state"})
    at = {name: i for i, name in enumerate(names)}
    start, step, shown = np.ones(len(names)), np.full((len(names), len(names)), 0.1), {}
    for row in counts:
        if row["kind"] == "shows" and row["state"] in at:
            shown.setdefault(row["what"], np.full(len(names), 0.5))[at[row["state"]]] += row["n"]
        elif row["kind"] == "state" and row["state"] in at:
            step[at[row["state"]], at[row["what"]]] += row["n"]
        elif row["kind"] == "state" and not row["state"]:
            start[at[row["what"]]] += row["n"]
    totals: dict[str, np.ndarray] = {}
    for feature, n in shown.items():
        kind = feature.partition("=")[0]
        totals[kind] = totals.get(kind, np.ones(len(names))) + n
    unseen = {kind: np.zeros(len(names)) for kind in ("marker", "place", "length", "end", "tone")}
    # a name nobody knows still marks the beginning of a turn
    unseen["marker"] = np.log([0.01 if name[0] == "+" else 0.001 for name in names]) if names else np.zeros(0)
    return SpeakerModel(
        [(name[1:], name[0] == "+") for name in names], np.log(start / start.sum()) if names else start,
        np.log(step / step.sum(axis=1, keepdims=True)) if names else step,
        {feature: np.log(n / totals[feature.partition("=")[0]]) for feature, n in shown.items()}, unseen)


def split_turns(transcript: str | None, model: SpeakerModel) -> list[dict[str, str]]:
    """The transcript's turns, markers removed; text before any turn begins one."""
    lines = (transcript or "").split("\n")
    if not model.states or not any(line.strip() for line in lines):
        return []
    turns: list[dict[str, str]] = []
    for line, (role, begins) in zip(lines, model.roles(lines), strict=True):
        if begins or not turns or turns[-1]["role"] != role:
            turns.append({"role": role, "text": split_marker(line)[1] if begins else line})
        else:
            turns[-1]["text"] += "\n" + line
    return [{"role": turn["role"], "text": turn["text"].strip()} for turn in turns]


def render_turns(turns: list[dict[str, str]]) -> str:
    """Turns between explicit start and end marks, one after the other."""
    return "".join(f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n" for turn in turns)


def parse_transcripts(chats: DataFrame, model: SpeakerModel) -> DataFrame:
    """One row (chat_id, turns, rendered) per row of ``chats`` (chat_id, transcript, ...).

    A null or blank transcript has no turns and renders as an empty text.
    """
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns = [split_turns(text, model) for text in batch.column("transcript").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("chat_id"), pa.array(turns, kind), pa.array(map(render_turns, turns), pa.string())],
                names=["chat_id", "turns", "rendered"])

    return chats.select("chat_id", "transcript").mapInArrow(
        parsed, f"chat_id {dict(chats.dtypes)['chat_id']}, turns {TURNS}, rendered string")
