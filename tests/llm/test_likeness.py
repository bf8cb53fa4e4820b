"""Differences of losses against counting all pairs in plain Python."""

import math
import random
from collections import Counter

import pytest

from gruppetto.llm import likeness

START = object()


def pairs(text):
    words = (text or "").split()
    return list(zip([START, *words], words, strict=False))


def differences(texts, wanted):
    """The score of each document, with counts that leave out the document itself."""
    own = {i: (Counter(pairs(t)), Counter(v for v, _ in pairs(t))) for i, t in texts.items()}
    total = {kind: [sum((own[i][k] for i in texts if (i in wanted) == kind), Counter()) for k in (0, 1)] for kind in (True, False)}
    words = {kind: max(total[kind][0].total(), 1) for kind in total}
    scale = {kind: sum(words.values()) / 2 / words[kind] for kind in total}
    out = {}
    for i, t in texts.items():
        def part(kind, k, key, added, i=i):
            n = total[kind][k][key] - (own[i][k][key] if (i in wanted) == kind else 0)
            return math.log(n * scale[kind] + added)
        sums = [part(False, 0, p, likeness.ADDED) - part(True, 0, p, likeness.ADDED)
                - part(False, 1, p[0], likeness.ADDED * likeness.VOCABULARY)
                + part(True, 1, p[0], likeness.ADDED * likeness.VOCABULARY) for p in pairs(t)]
        out[i] = sum(sums) / len(sums) if sums else None
    return out


@pytest.mark.parametrize("frequent", [1e-4, 0.02, 2.0])
def test_matches_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(likeness, "FREQUENT", frequent)
    monkeypatch.setattr(likeness, "BUCKET_BYTES", 2000)
    rng = random.Random(2)
    texts = {i: " ".join(rng.choice("abcdefgh" if i % 3 else "aceghijk") for _ in range(rng.randrange(60))) for i in range(60)}
    texts |= {70: None, 71: "", 72: "new words only", 73: "a " * 3000}
    wanted = set(range(0, 60, 3))
    df = spark.createDataFrame([(i, t, True) for i, t in texts.items()], "doc_id long, text string, wanted boolean")
    found = likeness.loss_difference(df.repartition(3), spark.createDataFrame([(i,) for i in [*wanted, 999]], "doc_id long")).collect()
    expected = differences(texts, wanted)
    assert len(found) == len(texts)
    for row in found:
        assert row.n_words == len((texts[row.doc_id] or "").split())
        assert row.difference == (None if expected[row.doc_id] is None else pytest.approx(expected[row.doc_id], abs=1e-4))


def test_pair_repeated_very_often_in_one_text(spark, monkeypatch):
    monkeypatch.setattr(likeness, "FREQUENT", 2.0)
    texts = {1: "0 " * 200_000, 2: "0 0 0 1", 3: "1 2 3"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = likeness.loss_difference(df, spark.createDataFrame([(2,)], "doc_id long")).collect()
    assert {r.doc_id: r.difference for r in found} == pytest.approx(differences(texts, {2}), rel=1e-4, abs=1e-4)


def test_nothing_wanted_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, "a b d")], "doc_id long, text string")
    assert likeness.loss_difference(df, df.limit(0)).count() == 2
    assert likeness.loss_difference(df.limit(0), df).count() == 0
