"""Token ids against the tokenizers library, and back to the text."""

import os
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from gruppetto.llm import byte_pairs
from gruppetto.sources.tables import read_table


@pytest.fixture(scope="module")
def known():
    return byte_pairs.read_vocabulary()


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


ODD = [None, "", " ", "a", "<|endoftext|>x<|endoftext|>", "  hello   world\n\n\t x ", "'s it's 'S", "a" * 3000, "é" * 33,
       "\x1c\x1f a\x85b", "日本語のテキスト", "👩‍👩‍👧 ok", "x" + " " * 500 + "y", "theinger" * 3000, "ab" * 1024 + "é" * 4097]


def test_column_matches_library(spark, known, library, sf_small):
    odd = spark.createDataFrame([(t,) for t in ODD], "text string")
    texts = odd.union(read_table(spark, sf_small, "documents").select("text"))
    encoded = texts.withColumn("ids", byte_pairs.encode(F.col("text"), known))
    rows = encoded.withColumn("decoded", byte_pairs.decode(F.col("ids"), known)).collect()
    assert len(rows) == texts.count()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == (row.text or "") == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("abcdefgh the in ng er"), min_size=1, max_size=70))
def test_merges_of_one_piece(known, library, piece):
    piece = piece.replace(" ", "")
    if piece:
        ids = np.frombuffer(byte_pairs.merge_pieces([piece.encode()], known)[0], "<u4").tolist()
        assert ids == library.encode(piece, add_special_tokens=False).ids


def test_every_character_splits_as_in_library(known):
    split, library = byte_pairs._splitter(known), pre_tokenizers.ByteLevel(add_prefix_space=False)
    every = [chr(c) for c in [*range(0xD800), *range(0xE000, 0x110000)]]
    for start in range(0, len(every), 5000):
        text = "".join(f"a{c}1{c}!{c}" for c in every[start:start + 5000])
        at, pieces = 0, split(text)
        for piece, (_, (first, end)) in zip(pieces, library.pre_tokenize_str(text), strict=True):
            assert (at, at + len(piece)) == (first, end)
            at = end


def test_a_megabyte_without_spaces(known):
    piece = b"theingandofthe" * 75_000
    began = time.monotonic()
    ids = np.frombuffer(byte_pairs.merge_pieces([piece], known)[0], "<u4")
    assert b"".join(known.token_bytes[i] for i in ids) == piece and time.monotonic() - began < 60


def test_check_of_decoded_text(spark, known):
    df = spark.createDataFrame([(t,) for t in ODD], "text string").select(byte_pairs.encode_and_check(F.col("text"), known).alias("of"))
    assert [r.of.decodes for r in df.collect()] == [True] * len(ODD)
