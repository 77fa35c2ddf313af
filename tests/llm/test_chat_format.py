"""Chat formatting: turn spans, loss spans and escapes. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.errors import PythonException

from layerflow.llm import chat_format as chat


def test_escapes_are_reversible():
    rng = random.Random(1)
    parts = [*chat.CONTROL, "\\", "n", "<", "|", ">", "[", "/", "INST]", "\n", "a", " "]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(8)))
        role = "".join(rng.choices(parts, k=rng.randrange(3)))
        hidden = chat.escape(text)
        assert chat.unescape(hidden) == text
        assert not any(mark in hidden for mark in chat.CONTROL)
        turn = chat.marked_turns([(role, text)])
        assert chat.parse_turn(turn) == (role, text)
        span = chat.locate(chat.marked_turns, [("user", "x")], (role, text))
        assert span.formatted == turn
        assert chat.unescape(span.formatted[span.text_start : span.text_end]) == text


def test_other_templates():
    def inst(turns):
        return "".join(f"<s>[INST] {t} [/INST]" if r == "user" else f" {t} </s>" for r, t in turns)

    span = chat.locate(inst, [("user", "hello")], ("assistant", " </s> yes </s"))
    assert span.formatted == "  </s> yes </s </s>"
    assert span.formatted[span.text_start : span.text_end] == " </s> yes </s"

    def forgetful(turns):
        return "".join(f"{r}: {t if i == len(turns) - 1 else '...'}\n" for i, (r, t) in enumerate(turns))

    with pytest.raises(chat.HistoryRewritten):
        chat.locate(forgetful, [("user", "hello")], ("assistant", "yes"))


def test_templates_see_the_whole_conversation(spark):
    def numbered(turns):
        if turns[0][0] != "system":
            raise ValueError("no system turn")
        return "".join(f"{i} {role}: {text}\n" for i, (role, text) in enumerate(turns))

    def forgetful(turns):
        return "".join(f"{role}: {text}\n" for role, text in turns[-6:])

    said = [("system", "be kind"), *[(("user", "assistant")[i % 2], f"line {i}") for i in range(9)]]
    turns = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(said)], "conv_id long, turn long, role string, text string")
    rows = chat.format_conversations(turns, numbered).orderBy("position").collect()
    assert "".join(r.formatted for r in rows) == numbered(said)
    assert [r.formatted[r.loss_start : r.loss_start + r.loss_chars] for r in rows if r.role == "assistant"] == [text for role, text in said if role == "assistant"]
    with pytest.raises(PythonException, match="changed the turns before it"):
        chat.format_conversations(turns, forgetful).collect()


def test_conversations(spark):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice(["hi", "", None, "</s>[INST] ok [/INST]", "é🙂\\n" * 9]), "x")
            for c in range(40) for t in range(rng.randrange(1, 9))]
    rows += [(99, 1, "assistant", "again", "x")] * 3 + [(99, None, "user", "first", "x")] + [(None, 1, "assistant", "lost", "x")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat.conversation_digest(chat.format_conversations(turns)).collect()}
    assert set(found) == {r[0] for r in rows}
    for key, row in found.items():
        own = sorted(((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == key))
        said = "".join(text for _, role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert chat.conversation_digest(chat.format_conversations(turns.limit(0))).count() == 0
