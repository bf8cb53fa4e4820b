"""Licence wordings against a plain search for their words."""

import random
import re

from gruppetto.llm import licenses

MIT = licenses.NOTICES[7]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(text, phrase):
    words, phrase = words_of(text), phrase.split()
    return [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]


def test_names_match_plain_search(spark):
    rng = random.Random(2)
    parts = ["GNU General Public License", "mit", "license", "Apache-License", "cc by", "CC/BY", "gnu", "public", "é",
             "the MIT License.", "K", "MIT_license", "mit\nlicense", "cc", "by nc", "2.0"]
    texts = [None, "", "...", "mit " * 9000 + "license", "mit license " * 3000]
    texts += [" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(200)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[3]])], "id int, text string, licenses string")
    found = licenses.find_licenses(df, licenses.NAMES).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        assert row.licenses.n_words == len(words_of(row.text))
        for name, got in zip(licenses.NAMES, row.licenses.places, strict=True):
            assert sorted(p.start for p in got) == places(row.text, name.text)


def test_notices_need_their_key_phrases(spark):
    notice = MIT.text
    texts = {
        "whole": "See below. " + notice.replace("charge to", "charge, to\n *"), "cut": notice[10:], "other words": notice.replace("person", "body"),
        "changed key": notice.replace("free of", "without"), "shifted": notice.replace("associated ", ""), "twice": notice + " and " + notice}
    df = spark.createDataFrame(list(texts.items()), "id string, text string")
    found = {r.id: [(p.start, round(p.share, 2)) for p in r.licenses.places[0]] for r in licenses.find_licenses(df, [MIT]).collect()}
    n = len(notice.split())
    assert found == {"whole": [(2, 1.0)], "cut": [], "other words": [(0, round(1 - 1 / n, 2))], "changed key": [],
                     "shifted": [], "twice": [(0, 1.0), (n + 1, 1.0)]}


def test_labels(spark):
    df = spark.createDataFrame([("under CC BY-NC 4.0 or the BSD license",), ("nothing",), (None,)], "text string")
    known = [*licenses.NAMES, *licenses.NOTICES]
    found = licenses.find_licenses(df)
    assert [r[0] for r in found.select(licenses.labels_of(found.licenses.places, known)).collect()] == ["bsd,cc-by,cc-by-nc", "", ""]


def test_rarest_words_are_indexed(spark):
    df = spark.createDataFrame([("mit",), ("mit gnu",), ("mit license",)], "text string")
    texts = licenses.texts_with_words(df, licenses.NAMES)
    assert texts == {"mit": 3, "gnu": 1, "license": 1}
    assert licenses.rare_words(licenses.NAMES[0], texts) == {"general": 1, "public": 2}
    assert licenses.find_licenses(df.limit(0)).count() == 0
