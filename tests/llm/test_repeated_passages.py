"""Removal of repeated passages against looking up every string of 400 bytes."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gruppetto.llm import repeated_passages as passages


def without_repeats(texts):
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = [True] * 400
        out.append((len(t), sum(gone), sum(g and not p for g, p in zip(gone, [False, *gone], strict=False)),
                    bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize(("seed", "merged"), [(1, 2_000), (2, 2_000), (2, 3)])
def test_matches_every_string(spark, monkeypatch, seed, merged):
    monkeypatch.setattr(passages, "MERGED_PLACES", merged)
    rng = random.Random(seed)

    def made(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    shared = [made(n) for n in (340, 360, 380, 500, 900)]
    texts = [None, "", "short", "z" * 399, "z" * 700, "ab" * 450, shared[4], shared[4]]
    for _ in range(40):
        part = rng.choice(shared)
        start = rng.randrange(0, 60)
        texts.append(made(rng.randrange(300)) + part[start:] + made(rng.randrange(300)))
    texts += [shared[3] + "x" + shared[3], made(3000)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, begin int")
    found = sorted(passages.remove_repeated(df.repartition(4)).collect())
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == without_repeats(
        [(t or "").encode() for t in texts])


def test_no_task_merges_a_passage_of_very_many_texts(spark, monkeypatch):
    rng = random.Random(6)
    footer = "".join(rng.choice("abcdefgh ") for _ in range(600))
    texts = [f"{rng.random()} " * 12 + footer + f" {rng.random()}" * 12 for _ in range(300)]
    merged = []
    by_text = passages._by_text
    monkeypatch.setattr(passages, "MERGED_PLACES", 100, raising=False)
    monkeypatch.setattr(passages, "_by_text", lambda places: merged.append(
        places.groupBy("prefix").count().agg({"count": "max"}).first()[0]) or by_text(places))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(passages.remove_repeated(df).collect())
    assert [bytes(r.kept) for r in found] == [kept for *_, kept in without_repeats([t.encode() for t in texts])]
    assert (merged[0] or 0) <= 100 < merged[1]


def test_empty_table(spark):
    assert passages.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.binary(max_size=4).map(lambda b: bytes(x % 2 for x in b)), max_size=8), min_size=1, max_size=7))
def test_merge_keeps_order_and_shared_lengths(runs):
    runs = [sorted(r) for r in runs]
    before, merged = b"", []
    for run, i, shared in passages.merge_runs([passages.front_code(r) for r in runs]):
        suffix = runs[run][i]
        assert shared == passages.common_length(before, suffix, 0)
        merged.append(suffix)
        before = suffix
    assert merged == sorted(s for r in runs for s in r)
