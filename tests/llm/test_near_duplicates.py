"""Near-duplicate groups against all pairs compared word by word."""

import random
from collections import Counter

import numpy as np
import pytest

from gruppetto.llm import near_duplicates as near


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def overlap(a, b):
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def groups_of(texts):
    """Smallest id of every document's group, from all pairs."""
    bags, group = {i: bag(t) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if group[a] < group[b] and bags[a] and overlap(bags[a], bags[b]) >= 0.8:
                    group[b], changed = group[a], True
    return group


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = {0: None, 1: "", 2: " \n", 3: "two words", 4: "two  words", 5: "two words more"}
    for k in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([6, 40, 150, 400]))]
        for copy in range(rng.choice([1, 2, 6])):
            changed = list(words)
            for _ in range(copy * len(words) // 150):
                changed[rng.randrange(len(words))] = "other"
            made[100 * (k + 1) + copy] = " ".join(changed)
    return made


def test_groups_match_all_pairs(spark, texts):
    rows = [(i, t, "x", i) for i, t in texts.items()]
    df = spark.createDataFrame(rows + rows[-2:], "doc_id long, text string, bands string, a long")
    found = near.near_duplicates(df).collect()
    assert {r.doc_id: r.group_id for r in found} == groups_of(texts)
    assert len(found) == len(texts)
    first = {}
    for i in sorted(texts):
        first.setdefault(texts[i], i)
    assert all(r.exact_copy == (bool(bag(texts[r.doc_id])) and first[texts[r.doc_id]] < r.doc_id) for r in found)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near.near_duplicates(empty).count() == 0


def test_pair_behind_abridged_versions(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    texts = {}
    for k in range(60):  # each lacks 30 of every 100 words
        start = [rng.randrange(70) for _ in range(3)]
        texts[k] = " ".join(w for i, w in enumerate(words) if not 0 <= i % 100 - start[i // 100] < 30)
    texts[100] = " ".join(words)
    texts[101] = " ".join("other" if i in (50, 150, 250) else w for i, w in enumerate(words))
    found = near.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    got = {r.doc_id: r.group_id for r in found.collect()}
    assert got[101] == 100
    assert got == groups_of(texts)


def test_pair_among_a_thousand_variants(spark):
    rng = random.Random(8)

    def variant(k):
        """500 words, one of every 50 changed; two of these overlap by about 0.7."""
        changed = {50 * block + rng.randrange(50) for block in range(10)}
        return [f"v{k}" if i in changed else f"w{i}" for i in range(500)]

    made = [variant(k) for k in range(1000)]
    made.append(["other" if i % 100 == 7 else w for i, w in enumerate(made[700])])
    texts = {k: " ".join(words) for k, words in enumerate(made)}
    assert 0.87 < overlap(bag(texts[700]), bag(texts[1000])) < 0.93
    found = near.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in found.collect()} == {k: min(k, 700) if k == 1000 else k for k in texts}


def test_registers_agree_as_often_as_bags_overlap():
    hashes = np.arange(1, 61, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    left, right = np.arange(60) % 7 + 1, np.arange(60) % 5 + 1
    signatures = near.bag_signatures(np.append(hashes, hashes), np.append(left, right),
                                     np.repeat([0, 1], 60), 2, 6000)
    agree = (signatures[0] == signatures[1]).mean()
    assert abs(agree - np.minimum(left, right).sum() / np.maximum(left, right).sum()) < 0.03
