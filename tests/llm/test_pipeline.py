"""The corpus pipeline on small tables with made-up credentials and odd rows."""

import os

import corpus_pipeline
from gruppetto.sources.tables import read_table


def test_stages_on_odd_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, odd_dir).collect()}
    assert 0.7 * docs.count() < len(kept) < docs.count()
    assert all(r.decodes and r.n_tokens == len(r.ids) / 4 and r.n_tokens > 0 for r in kept.values())


def test_each_stage_decides(spark, tmp_path):
    plain = ["The house stands near the old river and the children walk there with their friends every {} day of the year. "
             .format(w) * 3 + f"Nobody {w} else knows about {w} and {w}ish things in that {w} place." for w in
             ("sunny", "rainy", "windy", "quiet", "happy", "lucky", "brave", "tired")]
    leak = "which of these seven answers names the correct capital city of the small island state"
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(plain[:6])]
    rows += [(10, plain[0], None, "a", 0), (11, "12 34 56", None, "a", 0), (12, None, None, None, None),
             (13, plain[6] + " " + leak, "en", "a", 0), (14, plain[7] + " password=8f3k29dk20fkq1", "en", "b", 0)]
    root = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(root, "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(os.path.join(root, "benchmark.parquet"))
    docs, left = read_table(spark, root, "documents"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
        if name != "encoding":
            assert docs.columns == columns
        if name == "secrets":
            texts = {r.doc_id: r for r in docs.collect()}
            assert "8f3k29dk20fkq1" not in texts[14].text and texts[14].n_chars == len(texts[14].text)
    assert left[0] == [0, 1, 2, 3, 4, 5, 10, 13, 14]
    assert left[1] == [0, 1, 2, 3, 4, 5, 13, 14]
    assert left[2] == left[3] == left[4] == [0, 1, 2, 3, 4, 5, 14]


def test_repeated_rows_leave_one_document(spark, tmp_path):
    text = "Eight plain words stand here in a row, and then some more of them follow at the end."
    rows = [(1, text), (1, text), (2, text), (3, None), (3, None), (4, "another text that is not like the first one at all"), (None, text)]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4]
