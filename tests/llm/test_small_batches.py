"""Python workers get whole documents in small batches."""

from __future__ import annotations

import corpus_pipeline
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gruppetto.llm import near_duplicates, packed
from gruppetto.session import small_batches

ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_small_batches_bound_what_a_worker_gets_and_end(spark):
    def sizes_of(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    before = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, "10000")
    try:
        with small_batches(spark, 100):
            most = spark.range(1000, numPartitions=1).mapInArrow(sizes_of, "n bigint").agg(F.max("n")).first()[0]
        assert most == 100 and spark.conf.get(ARROW_ROWS) == "10000"
    finally:
        spark.conf.set(ARROW_ROWS, before)


def test_documents_are_encoded_in_small_batches(spark, monkeypatch):
    before, seen = spark.conf.get(ARROW_ROWS), []
    monkeypatch.setattr(corpus_pipeline, "materialize", lambda df: (seen.append(int(spark.conf.get(ARROW_ROWS))), df)[1])
    spark.conf.set(ARROW_ROWS, "10000")
    try:
        docs = spark.createDataFrame([(1, "en", "web", "Made-up text")], "doc_id bigint, lang string, source string, text string")
        assert corpus_pipeline.encode_documents(spark, docs, "").first()["decodes"]
        assert seen == [1024]
    finally:
        spark.conf.set(ARROW_ROWS, before)


def test_documents_are_labelled_and_compared_in_small_batches(spark, monkeypatch):
    before, seen = spark.conf.get(ARROW_ROWS), []
    for module in (corpus_pipeline, near_duplicates):
        def stored(df, name=module.__name__, store=module.materialize):
            seen.append((name, int(spark.conf.get(ARROW_ROWS))))
            return store(df)

        monkeypatch.setattr(module, "materialize", stored)
    spark.conf.set(ARROW_ROWS, "10000")
    try:
        docs = spark.createDataFrame([(1, "en", "Made-up text"), (2, None, "Made-up text"), (3, "en", None)],
                                     "doc_id bigint, lang string, text string")
        known = corpus_pipeline.keep_known_languages(spark, docs, "")
        assert sorted(map(tuple, known.collect())) == [(1, "en", "Made-up text"), (2, "en", "Made-up text")]
        groups = near_duplicates.near_duplicates(known)
        assert {(r["doc_id"], r["group_id"]) for r in groups.collect()} == {(1, 1), (2, 1)}
        assert {name for name, _ in seen} == {"corpus_pipeline", "gruppetto.llm.near_duplicates"}
        assert {rows for _, rows in seen} == {1024}
        assert spark.conf.get(ARROW_ROWS) == "10000"
    finally:
        spark.conf.set(ARROW_ROWS, before)


def test_words_are_hashed_in_parts_with_the_same_hashes(monkeypatch):
    texts = pa.array(["one two  three", None, "", "four", "averyverylongword and é ü", " two one "])
    data, offsets = packed.text_bytes(texts)
    begins, ends, _ = packed.word_spans(data, offsets)
    whole = packed.span_hashes(*packed.prefix_sums(data), begins, ends)
    summed, sums_of = [], packed.prefix_sums
    monkeypatch.setattr(packed, "prefix_sums", lambda part: (summed.append(len(part)), sums_of(part))[1])
    monkeypatch.setattr(packed, "SUMMED_BYTES", 8)
    hashes, cuts = packed.word_hashes(texts)
    assert np.array_equal(hashes, whole) and cuts.tolist() == [0, 3, 3, 3, 4, 8, 10]
    # Only a longer word goes beyond the bound, and it stands alone.
    assert max(summed) == len("averyverylongword") and sorted(summed)[-2] <= 8
