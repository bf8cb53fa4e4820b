"""Counts of texts against plain Python, and votes on good and bad texts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gruppetto.llm import quality


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = Counter(line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(n - 1 for n in lines.values()), len(again)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("ab é\n\t#|日 \r"), max_size=60), min_size=1, max_size=6))
def test_counts_match_plain_python(texts):
    found = quality.count_texts(pa.array(texts, pa.string()))
    assert np.array([found[c] for c in quality.COUNTS[:5]]).T.tolist() == [plain_counts(t) for t in texts]


def test_votes_part_good_from_bad(spark):
    plain = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80)) + "."
    noisy = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}%%% |" for i in range(80))
    texts = [plain] * 60 + [noisy] * 12 + [plain.upper().replace(" ", "!! ")] * 8 + ["short text.", "", None, "a b c " * 60]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, votes string")
    rows = {r.doc_id: r for r in quality.judge_quality(df).collect()}
    assert [rows[i].kept for i in range(len(texts))] == [True] * 60 + [False] * 24
    assert [rows[i].base_failed for i in range(78, 84)] == [False] * 2 + [True] * 4


def test_empty_table(spark):
    assert quality.judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
