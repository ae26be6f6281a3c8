"""Transcript parsing on made-up chats."""

from __future__ import annotations

import pytest

from ferrolake.llm.transcripts import fit_speaker_model, parse_transcripts, split_marker

LINES = "lines array<struct<role: string, begins: boolean, text: string>>"


@pytest.mark.parametrize(("line", "name", "rest"), [
    ("User: hi", "user", "hi"), ("### Assistant", "assistant", ""), ("[system] be kind", "system", "be kind"),
    ("**Agent:** yes", "agent", "yes"), ("<|user|> x", "user", "x"), ("Bob (10:31): x", "bob", "x"),
    ("see http://x", "", "see http://x"), ("plain text", "", "plain text"), ("", "", "")])
def test_markers(line, name, rest):
    assert split_marker(line) == (name, rest)


def test_roles_are_recovered(spark):
    chats = []
    for i in range(40):
        names = (("User", "Assistant"), ("Q", "A"))[i % 2]
        chats.append(([("user", True, f"{names[0]}: what is {i}?"), ("assistant", True, f"{names[1]}: It is a number."),
                       ("assistant", False, "It follows another one."), ("user", True, f"{names[0]}: thanks")],))
    model = fit_speaker_model(spark.createDataFrame(chats, LINES))
    texts = [(1, "Q: why?\nA: Because.\nIt is so.\nQ: oh"), (2, None), (2, " \n"), (3, "Zoe: what?\nA: That.")]
    got = {(r["chat_id"], len(r["turns"])): r for r in parse_transcripts(
        spark.createDataFrame([(*t, "x") for t in texts], "chat_id bigint, transcript string, turns string"), model).collect()}
    assert [tuple(t) for t in got[1, 3]["turns"]] == [("user", "why?"), ("assistant", "Because.\nIt is so."), ("user", "oh")]
    assert got[1, 3]["rendered"].startswith("<|im_start|>user\nwhy?<|im_end|>\n")
    assert got[2, 0]["rendered"] == "" and [t["role"] for t in got[3, 2]["turns"]] == ["user", "assistant"]


def test_one_chat_teaches_all_its_roles(spark):
    chat = [("user", True, "User: what is it?"), ("assistant", True, "Assistant: It is a number."), ("user", True, "User: thanks")]
    model = fit_speaker_model(spark.createDataFrame([(chat,)], LINES))
    assert {role for role, _ in model.states} == {"user", "assistant"}
    turns = parse_transcripts(spark.createDataFrame([(1, "User: why?\nAssistant: Because.")], "chat_id bigint, transcript string"),
                              model).first()["turns"]
    assert len(turns) == 2


def test_nothing_to_learn_from(spark):
    model = fit_speaker_model(spark.createDataFrame([], LINES))
    assert parse_transcripts(spark.createDataFrame([(1, "A: x")], "chat_id bigint, transcript string"), model).first()["turns"] == []
