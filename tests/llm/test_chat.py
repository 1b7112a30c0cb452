"""Formatted conversations read back exactly, however texts are divided into parts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dassflow.llm import chat

SCHEMA = f"conv_id long, turn int, role string, parts array<{chat.PART}>, text string"


def test_no_division_of_texts_forges_a_mark(spark):
    draw = random.Random(11)
    # Made-up texts that hold marks, halves of marks and escapes.
    bits = ["<", "|", ">", ".", "<|", "|>", "<.", "<||", "turn|>", "|turn|>assistant<|body|>", "<|end|>", "<|part:image|>", "part:", "x", "\n", " ", "é", ""]
    text = lambda: "".join(draw.choices(bits, k=draw.randint(0, 6)))
    rows, expected = [], {}
    for conv in range(400):
        expected[conv] = []
        for turn in range(draw.randint(1, 3)):
            role = draw.choice(["user", "assistant", text()])
            parts = [("text", text(), None, None) if draw.random() < 0.7 else (draw.choice(["image", None, text()]), text(), "ref", 2.0) for _ in range(draw.randint(0, 5))]
            parts = [("other", *p[1:]) if p[0] == "text" and p[2] else p for p in parts]
            rows.append((conv, turn, role, parts, "clash"))
            expected[conv].append((role, "".join(p[1] for p in parts if p[0] == "text")))
    formatted = chat.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    read = formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    for row in read.collect():
        assert [tuple(t) for t in row.turns] == expected[row.conv_id]
        assert row.learned == "".join(text for role, text in expected[row.conv_id] if role == "assistant")


def test_no_messages(spark):
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
