"""Collocations against every phrase counted in plain Python."""

import random
import re
from collections import Counter

import pytest

from gruppetto.llm import phrases


def mined(rows, least, reported):
    """What ``collocations`` returns, from all phrases of all texts."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        inner = {q for p, n in found.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                 if f[q := p[i:i + size]] <= n}
        scored = []
        for p in found.keys() - inner:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:reported], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    fixed = ["New York City hall", "a b a b a", "x x x x x x", "naïve Éclair", "of the", "in\tthe  end"]
    made = [(None, "en"), ("", "en"), (" \n.", None), ("word " * 30, None), ("one", None)]
    for k in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else f"w{rng.randrange(12)}" for _ in range(rng.randrange(25))]
        made.append((rng.choice([" ", " ", ", ", "\n"]).join(parts), rng.choice(["en", "en", "de", None])))
    return made + made[:20]


@pytest.mark.parametrize(("least", "reported"), [(5, 2000), (20, 7)])
def test_matches_all_phrases(spark, rows, least, reported):
    df = spark.createDataFrame([(t, x, 1) for t, x in rows], "text string, lang string, id int")
    found = phrases.collocations(df, least=least, reported=reported).collect()
    assert sorted(map(tuple, found)) == mined(rows, least, reported)
    assert len(found) > 10


def test_full_map_of_frequent_phrases(spark, rows, monkeypatch):
    df = spark.createDataFrame(rows, "text string, lang string")
    monkeypatch.setattr(phrases, "MAP_BITS", 6)
    assert sorted(map(tuple, phrases.collocations(df, least=20).collect())) == mined(rows, 20, 2000)


def test_products_beyond_64_bits(spark):
    n = 10**12
    row = spark.createDataFrame([([n, n - 1], [n, n - 1], n - 1, 10**13)], "fronts array<long>, backs array<long>, n long, total long")
    cut = row.select(phrases._weakest_cut(row["total"]).alias("cut")).first().cut
    assert cut.score == 1000 * (n - 1) * 10**13 // (n * n)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
