"""The role parser against all paths, and on markers and blank lines. All transcripts here are made up."""

from __future__ import annotations

from itertools import product

import pytest

from gridwx.llm.transcripts import MARKER, features, learn_roles, parse_transcripts, render

LINES = "conv bigint, lines array<struct<role:string,begins:boolean,text:string>>"


@pytest.fixture(scope="module")
def model(spark):
    def talk(ask: str, answer: str):
        return [("user", True, f"{ask}: how does this work?"), ("assistant", True, f"{answer}: it works like that, in two steps."),
                ("assistant", False, "first one, then the other"), ("user", True, f"{ask}: and then?"), ("assistant", True, f"{answer}: done")]
    rows = [(i, talk(*[("User", "AI"), ("Speaker 1", "Customer Service")][i % 2])) for i in range(20)]
    return learn_roles(spark.createDataFrame([*rows, (90, None), (91, [])], LINES))


def test_likeliest_of_all_paths(model):
    for lines in (["User: hello?", "AI: hello", "more of it", "User: bye"], ["no marker here", "AI: hm?"], ["one"]):
        def score(path):
            total = 0.0
            for n, (line, s) in enumerate(zip(lines, path)):
                total += model.start[s] if n == 0 else model.move[path[n - 1], s]
                total += sum(model.shown.get(f, model.unseen[f[0]])[s] for f in features(line, n == 0).items())
            return total
        best = max(product(range(len(model.states)), repeat=len(lines)), key=score)
        found = [model.states.index(s) for s in model.roles(lines)]
        assert score(found) == pytest.approx(score(best))


def test_markers_of_several_words_and_blank_lines(model):
    text = "Speaker 1: how?\n\nCustomer Service: like this\n\n    code\n\n    more code\nSpeaker 1: thanks?"
    assert model.turns(text) == [("user", "how?"), ("assistant", "like this\n\n    code\n\n    more code"), ("user", "thanks?")]
    assert MARKER.match("**Customer Service**: hi")[1] == "Customer Service" and not MARKER.match("a line of many words: no")
    assert model.turns(None) == model.turns(" \n") == []


def test_table_of_transcripts(spark, model):
    df = spark.createDataFrame([(1, "User: a?\nAI: b", "x"), (1, None, "y"), (2, "", None)], "conv_id bigint, transcript string, turns string")
    got = {r.transcript: (r.rendered, [tuple(t) for t in r.turns]) for r in parse_transcripts(df, model).collect()}
    turns = [("user", "a?"), ("assistant", "b")]
    assert got == {"User: a?\nAI: b": (render(turns), turns), None: ("", []), "": ("", [])}
    assert parse_transcripts(df.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    model = learn_roles(spark.createDataFrame([], LINES))
    assert model.turns("User: hello") == []
