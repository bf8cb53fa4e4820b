"""Benchmark items in documents against plain sets of shingles."""

import random

from gruppetto.llm.decontamination import leaked_items


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_matches_plain_containment(spark):
    rng = random.Random(3)

    def made(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    items = {k: made(n) for k, n in enumerate([3, 5, 9, 20, 21, 40, 60, 120, 300])}
    documents = {0: None, 1: "", 2: " ".join(items[0]), 3: " ".join(made(400))}
    for k, item in items.items():
        for changed in (0, 1, 3, 6):
            copy = list(item)
            for _ in range(changed):
                copy[rng.randrange(len(copy))] = "other"
            documents[10 * (k + 1) + changed] = " ".join([*made(rng.randrange(3000)), *copy, *made(50)])
    benchmark = [(k, " ".join(x), 1) for k, x in items.items()] + [(90, None, 1), (91, " ", 1), (0, " ".join(items[0]), 2)]
    found = leaked_items(
        spark.createDataFrame([(i, t, i) for i, t in documents.items()] * 2, "doc_id long, text string, item long"),
        spark.createDataFrame(benchmark, "item_id long, text string, id int")).collect()
    expected = {}
    for i, text in documents.items():
        for k, item in items.items():
            wanted = shingles(" ".join(item))
            if (share := len(wanted & shingles(text)) / len(wanted)) >= 0.8:
                expected[i, k] = round(share, 6)
    assert {(r.doc_id, r.item_id): round(r.containment, 6) for r in found} == expected
    assert len(found) == len(expected) > 15


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert leaked_items(documents, items).count() == 1
    assert leaked_items(documents, items.limit(0)).count() == 0
    assert leaked_items(documents.limit(0), items).count() == 0


def test_different_texts_of_one_item_id(spark):
    texts = ["one two three four five six seven", "red green blue white black brown grey"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, t) for t in texts], "item_id long, text string")
    found = leaked_items(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 7), (1, 7)]
