"""Text helpers against plain Python versions on generated strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from gruppetto.functions import rank_number, text_to_double, trim_all

# The white space the jobs trim: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space, the en/em
# space family, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b)))
         + "\u2028\u2029\u202f\u205f\u3000")
# Digits, signs and points build numbers; a zero-width space (not white
# space) and a few letters and words make texts that must not parse.
ALPHABET = st.sampled_from(list(WHITE) + list("0123456789.-+aZ\u00e9\u200b,") + ["DNF", "NaN"])
TEXTS = st.lists(ALPHABET, max_size=8).map("".join)


def py_trim(s):
    return s.strip(WHITE)


def py_rank(s):
    t = py_trim(s)
    return int(re.match(r"[0-9]+", t).group()) if re.fullmatch(r"[0-9]+(\.0)?", t) else None


def py_double(s):
    t = py_trim(s)
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXTS, min_size=200, max_size=200))
def test_text_helpers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select("v", trim_all("v").alias("t"), rank_number("v").alias("r"),
                    text_to_double("v").alias("d")).collect()
    for row in got:
        assert row["t"] == py_trim(row["v"]), repr(row["v"])
        assert row["r"] == py_rank(row["v"]), repr(row["v"])
        assert row["d"] == py_double(row["v"]), repr(row["v"])
