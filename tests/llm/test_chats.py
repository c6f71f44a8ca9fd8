"""Chat transcripts: snapshots collapse and the longest conversations remain. All turns are made up for the test."""

from __future__ import annotations

from churnwise.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string"


def test_snapshots_of_longer_conversations_go(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), (None, None)]
    rows = [(1, t, *talk[t]) for t in range(2)]  # begins 2
    rows += [(2, t, *talk[t]) for t in range(4)] + [(2, 1, *talk[1])]  # a repeated turn
    rows += [(3, t, *talk[t]) for t in range(4)]  # equals 2
    rows += [(4, 0, "user", "hi"), (4, 1, "assistant", "other")]
    rows += [(5, None, "user", "alone")]
    got = {r.conv_id: r for r in chat_format.render_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == {2, 4, 5}
    assert got[2].n_turns == 4
    assert got[2].text.startswith("<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n")
    assert got[2].text.endswith("<|unknown|>\n\n<|end|>\n")
    assert chat_format.render_chats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_many_turns_without_conversation_or_number_are_cut_into_parts(spark):
    rows = [(None, i % 8, "user", f"text {i}") for i in range(1500)] + [(7, None, "user", f"other {i}") for i in range(600)]
    got = chat_format.render_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    turns = {(r.conv_id, r.part): r.text.count("<|user|>") for r in got}
    assert turns == {(None, 0): 512, (None, 1): 512, (None, 2): 476, (7, 0): 512, (7, 1): 88}
    lines = "".join(r.text for r in sorted(got, key=lambda r: r.part) if r.conv_id is None).split("\n")[1::3]
    assert sorted(lines) == sorted(r[3] for r in rows[:1500])
    assert [int(t.split()[1]) % 8 for t in lines] == sorted(i % 8 for i in range(1500))
