"""Recovery of speaker turns from plain transcripts, and their canonical rendering.

A transcript is text with one utterance or part of one on each line. Some
utterances carry a speaker marker, some do not, and markers vary. A hidden
Markov model tells who speaks: its states are (role, opens or continues a
turn), its observations the marker and the shape of each line. The most likely
path gives the turns, which are rendered in one fixed format.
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
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = [(role, opens) for role in ROLES for opens in (True, False)]
MARKER = re.compile(r"\s*[\[(<*#]*\s*([^\W\d_]{1,12})\s*[\])>*]*\s*(?:[:>\]|]|-(?=\s))\s*")
MARKERS = {
    "system": "system", "instructions": "system", "context": "system",
    "user": "user", "human": "user", "question": "user", "q": "user", "customer": "user", "me": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "answer": "assistant", "a": "assistant",
    "agent": "assistant",
}
NO_MARKER = "none"
SMOOTHING = 0.5


def split_marker(line: str) -> tuple[str, str]:
    """The role that a line's marker names (or ``none``), and the line without the marker."""
    found = MARKER.match(line)
    role = MARKERS.get(found[1].lower()) if found else None
    return (role, line[found.end():]) if role else (NO_MARKER, line)


def line_features(lines: list[str]) -> list[tuple[str, str]]:
    """Marker and shape of each line; the shape tells length, a question, a list item and a blank line before."""
    out, blank_before = [], True
    for line in lines:
        marker, rest = split_marker(line)
        rest = rest.strip()
        size = 0 if not rest else 1 + min(4, len(rest).bit_length() // 2)
        shape = f"{size}{'?' if rest.endswith('?') else ''}{'-' if rest[:1] in ('-', '*') else ''}{'^' if blank_before else ''}"
        out.append((marker, shape))
        blank_before = not rest
    return out


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities: first state, next state given this one, and observations given the state."""

    first: np.ndarray
    step: np.ndarray
    markers: dict[str, np.ndarray]
    shapes: dict[str, np.ndarray]
    rare_shape: np.ndarray

    def decode(self, lines: list[str]) -> list[tuple[str, bool]]:
        """The most likely state of each line (Viterbi)."""
        if not lines:
            return []
        seen = [self.markers[marker] + self.shapes.get(shape, self.rare_shape) for marker, shape in line_features(lines)]
        best, back = self.first + seen[0], []
        for here in seen[1:]:
            through = best[:, None] + self.step
            back.append(through.argmax(axis=0))
            best = through.max(axis=0) + here
        path = [int(best.argmax())]
        for came_from in reversed(back):
            path.append(int(came_from[path[-1]]))
        return [STATES[state] for state in reversed(path)]


def fit_role_model(examples: DataFrame, text: str, states: str) -> RoleModel:
    """Count states, steps and observations in transcripts whose lines are labelled.

    ``states`` holds for each line of ``text`` its state's number in
    ``STATES``; transcripts whose numbers of lines and labels differ are left
    out. One small table of counts comes back. Without examples every state is
    as likely as any other and only the markers decide.
    """
    def count(batches):
        counts: Counter[tuple[str, str, int]] = Counter()
        for batch in batches:
            for value, labels in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines = (value or "").split("\n")
                if not labels or len(labels) != len(lines) or None in labels:
                    continue
                counts["first", "", labels[0]] += 1
                counts.update(("step", str(a), b) for a, b in zip(labels, labels[1:]))
                for (marker, shape), state in zip(line_features(lines), labels):
                    counts["marker", marker, state] += 1
                    counts["shape", shape, state] += 1
        kinds, values, states_ = zip(*counts) if counts else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(values, pa.string()), pa.array(states_, pa.int64()),
             pa.array(list(counts.values()), pa.int64())], ["kind", "value", "state", "n"])

    rows = (examples.select(text, F.col(states).cast("array<int>")).mapInArrow(
        count, "kind string, value string, state long, n long")
        .groupBy("kind", "value", "state").agg(F.sum("n").alias("n")).collect())
    size = len(STATES)
    tables: dict[tuple[str, str], np.ndarray] = {}
    for row in rows:
        tables.setdefault((row["kind"], row["value"]), np.zeros(size))[row["state"]] = row["n"]
    table = lambda kind, value: tables.get((kind, value), np.zeros(size)) + SMOOTHING
    named = {NO_MARKER, *ROLES}
    markers = np.array([table("marker", marker) for marker in sorted(named)])
    if not rows:  # a marker opens a turn of the role it names
        markers += [[10.0 * (marker == role and opens) for role, opens in STATES] for marker in sorted(named)]
    shapes = {value: table("shape", value) for kind, value in tables if kind == "shape"}
    all_shapes = sum(shapes.values(), np.full(size, SMOOTHING))
    first, step = table("first", ""), np.array([table("step", str(state)) for state in range(size)])
    return RoleModel(
        np.log(first / first.sum()), np.log(step / step.sum(axis=1, keepdims=True)),
        dict(zip(sorted(named), np.log(markers / markers.sum(axis=0)))),
        {value: np.log(n / all_shapes) for value, n in shapes.items()}, np.log(SMOOTHING / all_shapes))


def parse_transcript(text: str, model: RoleModel) -> list[tuple[str, str]]:
    """Turns (role, text) of a transcript; a turn opens where the model says so or the role changes."""
    if not text.strip():
        return []
    lines = text.split("\n")
    turns: list[tuple[str, list[str]]] = []
    for line, (role, opens) in zip(lines, model.decode(lines)):
        marker, rest = split_marker(line)
        if opens or not turns or turns[-1][0] != role:
            turns.append((role, [rest if marker == role else line]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(parts).strip()) for role, parts in turns]


def render_turns(turns: list[tuple[str, str]]) -> str:
    """Canonical form: each turn between a role tag and an end tag."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def format_transcripts(df: DataFrame, text: str, model: RoleModel) -> DataFrame:
    """Add ``turns`` (role and text of each) and ``rendered`` to every row, in place of columns of these names.

    A missing or blank transcript has no turns and renders as an empty text.
    """
    @F.pandas_udf("turns array<struct<role:string,text:string>>, rendered string")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [parse_transcript(value or "", model) for value in texts]
            yield pd.DataFrame({"turns": [[{"role": r, "text": t} for r, t in turns] for turns in found],
                                "rendered": [render_turns(turns) for turns in found]})

    parsed = df.withColumn("_parsed", parse(F.col(text)))
    return parsed.withColumns({"turns": F.col("_parsed.turns"), "rendered": F.col("_parsed.rendered")}).drop("_parsed")
