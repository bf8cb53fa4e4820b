"""Branches of reply trees and their templates.  All turns are made up for the test."""

import random

from pyspark.sql import functions as F

from gruppetto.llm import chat

SCHEMA = "tree long, message long, parent long, role string, text string, score double"


def test_best_branches_of_a_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", None, 0.5), (1, 5, 3, "user", "more", 0.5), (1, 6, 5, "assistant", "end", None),
            (2, 9, 8, None, "lost parent", 1.0), (3, 1, None, "user", "alone", None), (3, 1, None, "user", "alone", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    ways = {(r.tree, r.leaf): r.way for r in chat.branches(df.distinct()).groupBy("tree", "leaf").agg(
        F.sort_array(F.collect_list(F.struct(-F.col("up"), "message"))).getField("message").alias("way")).collect()}
    assert ways == {(1, 2): [1, 2], (1, 4): [1, 3, 4], (1, 6): [1, 3, 5, 6], (2, 9): [9], (3, 1): [1]}
    made = {r.tree: r for r in chat.format_conversations(df).collect()}
    assert {k: r.leaf for k, r in made.items()} == {1: 4, 2: 9, 3: 1}
    assert made[1].formatted == ("<|turn|>user<|text|>q<|end|><|turn|>assistant<|text|>good<|end|>"
                                 "<|turn|>user<|text|><|end|>")
    assert [s.text for s in made[1].segments if s.loss] == ["good"]


def test_long_chain_and_circle(spark):
    chain = [(1, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(300)]
    circle = [(2, 1, 2, "user", "a", 0.0), (2, 2, 1, "user", "b", 0.0), (2, 3, 1, "user", "c", 0.0)]
    found = chat.branches(spark.createDataFrame(chain + circle, SCHEMA)).groupBy("tree", "leaf").count().collect()
    assert sorted(map(tuple, found)) == [(1, 299, 300), (2, 3, 3)]


def test_escaping_is_reversible(spark):
    rng = random.Random(6)
    marks = ["\\", "<", "[", "|", "/", "s>", "INST]", "<|turn|>", "<|end|>", "<|text|>", "</s>", "a", "\n"]
    texts = ["".join(rng.choices(marks, k=rng.randrange(12))) for _ in range(2000)]
    turns = spark.createDataFrame([(i // 4, i % 4, "assistant" if i % 2 else t, t) for i, t in enumerate(texts)],
                                  "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(chat.replies_by_turn(turns)).select(
        "tree", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("segments")).alias("learned"))
    for row in made.collect():
        own = texts[4 * row.tree:4 * row.tree + 4]
        assert [(t.role, t.text) for t in row.turns] == [("assistant" if i % 2 else t, t) for i, t in enumerate(own)]
        assert row.learned == "".join(own[1::2])
        assert row.formatted.count("<|") == 3 * len(own) and "</s>" not in row.formatted


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(chat.replies_by_turn(turns)).count() == 0
