"""Language labels on documents held out from learning, and on mixed texts."""

import itertools
import os
import unicodedata

import numpy as np
from pyspark.sql import functions as F

from gruppetto.llm import languages
from gruppetto.sources.tables import read_table


def test_held_out_accuracy(spark, sf_mid):
    documents = read_table(spark, sf_mid, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.learn_languages(documents.where(~held_out))
    tested = documents.where(held_out).where("text is not null and lang is not null")
    found = tested.select("lang", languages.language_of(F.col("text"), model).alias("of"))
    right, score = found.agg(F.avg((F.col("lang") == F.col("of.lang")).cast("int")), F.avg("of.score")).first()
    assert right > 0.98 and 0.9 < score <= 1


def test_spans_scripts_and_texts_without_letters(spark):
    # Made-up training texts: three languages, one of them in another script.
    learned = [("one two three four five the and of that with this " * 20, "en"),
               ("eins zwei drei vier fünf und der die das nicht auch " * 20, "de"),
               ("один два три четыре пять это как что для " * 20, "ru"), (None, "en"), ("lost", None)]
    model = languages.learn_languages(spark.createDataFrame(learned, "text string, lang string"))
    assert model.languages == ["de", "en", "ru"]
    english, german = "this and that with the five of two three ", "und nicht der auch die fünf das zwei drei vier "
    texts = [english * 3 + german * 5, "это как", None, "", "12 + 34 = 46 !", "x" * 5000, english * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    rows = [r.of for r in df.select("i", languages.language_of(F.col("text"), model).alias("of")).orderBy("i").collect()]
    assert [r.lang for r in rows[:5]] == ["de", "ru", "und", "und", "und"]
    assert [(s.lang, s.begin) for s in rows[0].spans] == [("en", 0), ("de", len(english * 3))]
    assert rows[2].score == 0 and rows[2].spans == [] and rows[1].score == 1
    assert rows[5].lang in model.languages and rows[6].lang == "en" and len(rows[6].spans) == 1


def test_nothing_learned(spark):
    model = languages.learn_languages(spark.createDataFrame([], "text string, lang string"))
    df = spark.createDataFrame([("a text",)], "text string")
    assert df.select(languages.language_of(F.col("text"), model)["lang"]).first()[0] == "und"


def test_odd_documents_keep_their_rows(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = read_table(spark, path, "documents")
    model = languages.learn_languages(documents)
    assert documents.select(languages.language_of(F.col("text"), model)["lang"].alias("lang")).where("lang is null").count() == 0


def test_letters_of_all_scripts(spark):
    model = languages.learn_languages(spark.createDataFrame([("one two three", "en")], "text string, lang string"))
    texts = [chr(c) for c in range(0x21, 0x110000) if not 0xD800 <= c < 0xE000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = df.select("text", (languages.language_of(F.col("text"), model)["lang"] != "und").alias("known")).collect()
    assert [r.text for r in found if r.known != (unicodedata.category(r.text)[0] == "L")] == []


def test_best_path_among_all_paths():
    rng = np.random.default_rng(6)
    cuts = np.array([0, 6, 6, 7, 12])
    for _ in range(50):
        scores = rng.normal(size=(12, 3)).astype(np.float32)
        found = languages.best_paths(scores, cuts, 0.8)
        for start, end in itertools.pairwise(cuts.tolist()):
            def total(path, start=start):
                return sum(scores[start + i, k] for i, k in enumerate(path)) - 0.8 * sum(a != b for a, b in itertools.pairwise(path))
            best = max(map(total, itertools.product(range(3), repeat=end - start)))
            assert abs(total(found[start:end].tolist()) - best) < 1e-5
