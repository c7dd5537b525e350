"""Chat layouts and the way back from formatted text; all chats are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from feedlane.llm import chat

RECORDS = [
    ('{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}], "source": "x"}',
     [("user", "hi"), ("assistant", "yes")]),
    ('{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}, {"from": "tool", "value": null}]}',
     [("user", "hi"), ("assistant", "yes"), ("tool", "")]),
    ('{"instruction": "add", "input": "1 2", "output": "3"}', [("user", "add\n\n1 2"), ("assistant", "3")]),
    ('{"instruction": "add", "output": "3", "system": "short"}', [("system", "short"), ("user", "add"), ("assistant", "3")]),
    ('{"prompt": "a", "completion": "b"}', [("user", "a"), ("assistant", "b")]),
    ('{"prompt": "a", "response": "b", "system": ""}', [("system", ""), ("user", "a"), ("assistant", "b")]),
    ('{"question": "a", "answer": null}', [("user", "a"), ("assistant", "")]),
    ('{"role": "user", "text": "a"}', [("user", "a")]),
    ('{"role": null, "content": "a"}', [("", "a")]),
    ('{"unknown": 1}', [(None, None)]),
    ('{"messages": []}', [(None, None)]),
    ("[1]", [(None, None)]),
    (None, [(None, None)]),
]


def test_layouts(spark):
    rows = [(i, 0, json, "x") for i, (json, _) in enumerate(RECORDS)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, json string, text string").withColumn("record", F.expr("parse_json(json)"))
    found = chat.canonical_turns(df).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.role, r.text) for r in found] == [(i, *turn) for i, (_, turns) in enumerate(RECORDS) for turn in turns]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def turns():
    """Texts pieced together from control strings and parts of them, in turns that repeat and lack values."""
    rng = random.Random(3)
    parts = ["<|im_start|>", "<|im_end|>", "\n", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<", "[", "\\", "|im_end|>",
             "s>", "$1", "a", "é", "🙂", " ", "<br>", "assistant"]
    text = lambda: "".join(rng.choices(parts, k=rng.randrange(9)))
    rows = [(i // 6, i % 6, rng.choice(["user", "assistant", "system", "a\nb<br>", text()]), text()) for i in range(900)]
    return rows + [(500, None, None, None), (500, 0, "assistant", None), (500, 0, "assistant", None), (None, 1, "user", "x"),
                   (501, 0, "assistant", "long " * 50_000)]


def test_formatted_chats_read_back(spark, turns):
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("part", F.lit("own column"))
    found = {r.conv_id: r for r in chat.chat_digests(df).collect()}
    chats = {}
    for conv_id, turn, role, text in turns:
        chats.setdefault(conv_id, []).append((-1 if turn is None else turn, role or "", text or ""))
    assert found.keys() == chats.keys()
    for conv_id, said in chats.items():
        said.sort(key=lambda t: (t[0], t[1].encode(), t[2].encode()))
        trained = "".join(text for _, role, text in said if role == "assistant")
        assert found[conv_id][1:5] == (len(said), digest("".join(f"{role}\n{text}\n" for _, role, text in said)), len(trained), digest(trained))


def test_no_python_workers_and_no_control_strings_in_texts(spark, turns):
    df = spark.createDataFrame(turns[:600], "conv_id long, turn long, role string, text string")
    records = df.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    segments = chat.format_chats(chat.canonical_turns(records))
    assert "Python" not in segments._jdf.queryExecution().executedPlan().toString()
    texts = [s.text for r in segments.collect() for s in r.segments[1::3]]
    assert texts and not any(c in t for t in texts for c in ("<|im_start|>", "<|im_end|>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_empty_table(spark):
    assert chat.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
