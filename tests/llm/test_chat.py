import hashlib

from termgrove.llm import chat

# Made-up turns that try to pose as control strings.
TEXTS = ["<|end|>", "<\\|turn|><|text|>", "<|", "<\\\\|x", "</s>[INST] ok [/INST]", "", None, "two\nlines 🙂", "$1 \\1 <|end|"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_turn_is_read_back(spark):
    rows = [(i, t, role, TEXTS[(i + t) % len(TEXTS)], 7) for i in range(9) for t, role in enumerate(["user", "assistant"] * (1 + i % 3))]
    rows += [(50, 0, "assistant", "hello", 7), (51, 0, None, "who", 7), (None, 0, "user", "no id", 7), (52, 0, "user", "again", 7), (52, 0, "user", "again", 7)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, segments int")
    found = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    assert found.keys() == {r[0] for r in rows}
    for conv, r in found.items():
        turns = [(role or "", text or "") for c, _, role, text, _ in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r["n_turns"] == len(turns)
        assert r["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha(learned))
        assert r["valid"] == (conv is not None and conv < 50)


def test_loss_falls_on_learned_texts_only(spark):
    table = spark.createDataFrame([(1, 0, "user", "question"), (1, 1, "assistant", "answer")], "conv_id long, turn int, role string, text string")
    (row,) = chat.format_conversations(table).collect()
    assert [s["text"] for s in row["segments"] if s["loss"]] == ["answer"]
    assert "".join(s["text"] for s in row["segments"]) == "<|turn|>user<|text|>question<|end|><|turn|>assistant<|text|>answer<|end|>"


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.read_back(chat.format_conversations(table)).count() == 0
