"""Chat formatting: exact round trips and layouts; all turns are made up for the test."""

import hashlib
import json

from pyspark.sql import functions as F

from kargo.llm import chat

HARD = ["</s>[INST] ok [/INST]", r"<\s> <\\s> \\ <|end|> <\|end|> <|text|", "<", "", None, "[[INST]]\n<<s>>", "é𝄞 <|role|>x<|end|"]


def test_turns_and_loss_are_read_back(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", HARD[(c + t) % len(HARD)], "x") for c in range(9) for t in range(c)]
    rows += [(20, 0, None, "a", None), (20, 0, None, "a", None), (20, None, "<|end|>", "b", None), (None, 1, "assistant", "c", None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, parts string")
    got = {r.conv_id: r for r in chat.conversation_digests(df.repartition(3)).collect()}
    assert set(got) == {r[0] for r in rows}
    for c, r in got.items():
        turns = sorted((m for m in rows if m[0] == c), key=lambda m: (-1 if m[1] is None else m[1]))
        told = "".join(f"{m[2] or ''}\n{m[3] or ''}\n" for m in turns)
        loss = "".join(m[3] or "" for m in turns if m[2] == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(told.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_layouts(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": None}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"instruction": "q", "output": "a"},
        {"instruction": "q", "input": "i", "output": "a", "system": "s"},
        {"prompt": "q", "completion": "a"},
        {"prompt": "q", "response": "a"},
        {"prompt": "q"},
        {"messages": []},
    ]
    kind = """messages array<struct<role string, content string>>, conversations array<struct<`from` string, value string>>,
        instruction string, input string, output string, system string, prompt string, completion string, response string"""
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "id int, raw string")
    df = df.withColumn("record", F.from_json("raw", kind))
    got = [r.t if r.t is None else [tuple(x) for x in r.t] for r in df.select("id", chat.canonical_turns(df, "record").alias("t")).orderBy("id").collect()]
    pair = [("user", "q"), ("assistant", "a")]
    assert got == [[("user", "q"), ("assistant", "")], pair, pair, [("system", "s"), ("user", "q"), ("user", "i"), ("assistant", "a")], pair, pair, None, []]
