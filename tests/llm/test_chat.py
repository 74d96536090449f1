"""Chat records of several layouts, written for training and read back. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.llm import chat, jobs

PIECES = [*chat.CONTROLS, "<", "[", "\\", "/s>", "|im_end|>", "INST]", "\n", "ok", "é😀", "<\\/s>", "<\\\\/s>"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_layouts_become_the_same_turns(spark):
    asked = [("user", "Why?"), ("assistant", "So.")]
    records = [
        ({"messages": [{"role": "user", "content": "Why?"}, {"role": "assistant", "content": "So."}], "id": 4}, asked),
        ({"conversations": [{"from": "human", "value": "Why?"}, {"from": "gpt", "value": "So."}]}, asked),
        ({"prompt": "Why?", "completion": "So."}, asked),
        ({"prompt": "Why?", "response": "So.", "score": {"role": 1}}, asked),
        ({"system": "Be brief.", "prompt": "Why?", "response": "So."}, [("system", "Be brief."), *asked]),
        ({"instruction": "Why?", "output": "So."}, asked),
        ({"instruction": "Add.", "input": "1, 2", "output": "3"}, [("user", "Add.\n\n1, 2"), ("assistant", "3")]),
        ({"instruction": "Why?", "input": "", "output": None}, [("user", "Why?"), ("assistant", "")]),
        ({"question": "Why?", "answer": "So."}, asked),
        ({"role": "user", "text": None}, [("user", "")]),
        ({"messages": []}, []),
        ({"prompt": "Why?"}, []),
        (["prompt"], []),
    ]
    table = spark.createDataFrame([(k, json.dumps(r), "p") for k, (r, _) in enumerate(records)], "n int, json string, place string")
    formatted = chat.format_turns(table.select("n", F.parse_json("json").alias("record"))).orderBy("n", "place").collect()
    for n, (_, turns) in enumerate(records):
        own = [r for r in formatted if r.n == n]
        assert chat.read_turns("".join(r.formatted or "" for r in own)) == turns
        learned = [r.formatted[r.loss_start : r.loss_start + r.loss_length] for r in own if r.formatted]
        assert learned == [text if role == "assistant" else "" for role, text in turns]
        assert turns or own[0].formatted is None


def test_control_strings_in_texts_are_escaped_and_come_back(spark):
    texts = []

    @settings(max_examples=400, database=None)
    @given(st.lists(st.sampled_from(PIECES), max_size=8).map("".join))
    def collect(text):
        texts.append(text)

    collect()
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, escaped in table.select("text", chat.escape(F.col("text"))).collect():
        assert not any(c in escaped for c in chat.CONTROLS)
        assert chat.unescape(escaped) == text


def test_digests_of_conversations(spark):
    rows = [
        (1, 0, "system", "a [INST]"),
        (1, 2, "assistant", "<|im_end|>\n<|im_start|>user\nno"),
        (1, 1, "user", "é😀"),
        (1, 3, "assistant", None),
        (2, None, None, "x"),
        (2, 0, "assistant", "tie"),
        (2, 0, "assistant", "tie"),
        (None, 0, "user", "long " * 60000),
        (3, 0, "assistant", ""),
    ]
    table = spark.createDataFrame([(*r, "c", 1) for r in rows], "conv_id long, turn long, role string, text string, formatted string, place int")
    found = {r.conv_id: r for r in jobs.conversation_digests(table).collect()}
    assert set(found) == {1, 2, 3, None}
    for key, row in found.items():
        own = sorted((r for r in rows if r[0] == key), key=lambda r: -1 if r[1] is None else r[1])
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
        assert row.formatted_chars > sum(len(r[3] or "") for r in own)
    assert jobs.conversation_digests(table.limit(0)).count() == 0
