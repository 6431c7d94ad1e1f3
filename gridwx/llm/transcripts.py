"""Recover who speaks in plain-text transcripts, and render the turns in one format.

A hidden Markov model reads a transcript line by line. Its states are a role that
begins or continues a turn; a line shows its speaker marker ("User:", "Q:"), if any, and
simple features of its form. Start, transition and feature probabilities are counted on labelled turns,
and the likeliest roles of all lines together are found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One to three words, the first of letters: "User:", "Speaker 1:", "**Customer Service**:".
MARKER = re.compile(r"\s*[#*<|\[]*\s*([^\W\d_]{1,20}(?: [^\W_]{1,20}){0,2})\s*[\]|>*]*:[*]*\s?")
TURNS = "array<struct<role:string,text:string>>"


def features(line: str, first: bool) -> dict[str, str]:
    marker = MARKER.match(line)
    return {"marker": marker[1].lower() if marker else "", "length": str(len(line.split()).bit_length()),
            "question": str(line.rstrip().endswith("?")), "first": str(first)}


@dataclass
class RoleModel:
    """Log probabilities: of states at the start and after each state, and of feature values per state."""

    states: list[tuple[str, bool]]
    start: np.ndarray
    move: np.ndarray
    shown: dict[tuple[str, str], np.ndarray]
    unseen: dict[str, np.ndarray]

    def roles(self, lines: list[str]) -> list[tuple[str, bool]]:
        """The likeliest (role, begins a turn) of every line."""
        if not lines or not self.states:
            return []
        best, back = None, np.zeros((len(lines), len(self.states)), np.int16)
        for n, line in enumerate(lines):
            seen = sum(self.shown.get(f, self.unseen[f[0]]) for f in features(line, n == 0).items())
            if best is None:
                best = self.start + seen
            else:
                paths = best[:, None] + self.move
                back[n] = paths.argmax(axis=0)
                best = paths.max(axis=0) + seen
        path = [int(best.argmax())]
        for n in range(len(lines) - 1, 0, -1):
            path.append(int(back[n, path[-1]]))
        return [self.states[s] for s in reversed(path)]

    def turns(self, text: str | None) -> list[tuple[str, str]]:
        """Role and text of every turn; the markers that the model knows are taken off.

        Blank lines within a turn stay, so paragraphs and code keep their form.
        """
        lines = (text or "").split("\n")
        states = iter(self.roles([line for line in lines if line.strip()]))
        out: list[tuple[str, list[str]]] = []
        for line in lines:
            if not line.strip():
                if out:
                    out[-1][1].append("")
                continue
            role, begins = next(states, ("", False))
            marker = MARKER.match(line)
            if begins and marker and ("marker", marker[1].lower()) in self.shown:
                line = line[marker.end():]
            if begins or not out or out[-1][0] != role:
                out.append((role, []))
            out[-1][1].append(line)
        return [(role, "\n".join(part).strip("\n")) for role, part in out] if self.states else []


def learn_roles(labelled: DataFrame, lines: str = "lines", markers: int = 1000) -> RoleModel:
    """Count the model on ``lines``: per transcript an array of (role, begins, text).

    Counts are summed in Spark. Of the marker words, the ``markers`` most frequent are kept;
    any others count as an unknown marker.
    """
    def count(batches):
        for b in batches:
            found = []
            for transcript in b[lines]:
                last = ""
                for n, line in enumerate(transcript if transcript is not None else []):
                    state = f"{line['role']}\t{bool(line['begins'])}"
                    found.append(("after", last, state))
                    found += [(f, v, state) for f, v in features(line["text"] or "", n == 0).items()]
                    last = state
            yield pd.DataFrame(found, columns=["feature", "value", "state"])

    counts = (labelled.select(lines).mapInPandas(count, "feature string, value string, state string")
              .groupBy("feature", "value", "state").agg(F.count(F.lit(1)).alias("n")))
    top = counts.where("feature = 'marker'").orderBy(F.desc("n"), "value", "state").limit(markers)
    rows = counts.where("feature <> 'marker'").union(top).collect()
    names = sorted({r.state for r in rows})
    at = {s: i for i, s in enumerate(names)}
    table: dict[tuple[str, str], np.ndarray] = {}
    for r in rows:
        table.setdefault((r.feature, r.value), np.full(len(names), 0.1))[at[r.state]] += r.n
    total = {f: sum((v for k, v in table.items() if k[0] == f), np.full(len(names), 0.1))
             for f in ("marker", "length", "question", "first")}
    log_share = lambda x: np.log(x / x.sum())
    none = np.full(len(names), 0.1)
    return RoleModel(
        [(s.split("\t")[0], s.endswith("True")) for s in names], log_share(table.get(("after", ""), none)) if names else none,
        np.array([log_share(table.get(("after", s), none)) for s in names]),
        {k: np.log(v / total[k[0]]) for k, v in table.items() if k[0] != "after"}, {f: np.log(0.1 / t) for f, t in total.items()})


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form: each turn between its role and an end mark."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def parse_transcripts(df: DataFrame, model: RoleModel, text: str = "transcript") -> DataFrame:
    """Add ``turns`` (role and text) and ``rendered``. NULL and blank transcripts have no turns.

    Columns with added names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"turns {TURNS}, rendered string")
    def parse(texts: pd.Series) -> pd.DataFrame:
        turns = [shared.value.turns(t) for t in texts]
        return pd.DataFrame({"turns": turns, "rendered": [render(t) for t in turns]})

    keep = [c for c in df.columns if c not in ("turns", "rendered")]
    return df.select(*keep, parse(F.col(text)).alias("_parsed")).select(*keep, "_parsed.*")
