"""Secrets in texts: passwords, access keys and tokens.

A candidate is a word with a run of twelve or more letters, digits and signs of
base 64 that has a digit or a known format, or whatever follows a key name such as
``password=``, however short and with any signs.  Most candidates are harmless: card and order numbers,
addresses, file names.  A random forest tells them apart by length, how characters
follow each other, how much of the value dictionary words make up, whether it
stands in a path, and the words next to it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gruppetto.llm.columns import word_list
from gruppetto.llm.tables import broadcast_if_small
from gruppetto.session import materialize

VALUE = r"[A-Za-z0-9+/_\-]{12,}"
#: Labelled candidates that the forest is trained on, about, and its size.
TRAINING_ROWS, TREES, DEPTH = 20_000, 30, 8
REPLACEMENT = "[SECRET]"

KEY_NAME = r"(?i:pass(?:word|wd)?|pwd|token|secret|api_?key|access_?key|credential)s?"
#: A key name and its value: in quotes up to the closing one, else up to the next space,
#: from where closing punctuation is taken off.
ASSIGNED = KEY_NAME + r"""["']?\s*[:=]+\s*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"':=]\S*))"""
CLOSING = "\"'`,;.)]}>"

#: Formats whose meaning is known: what marks a secret, and what looks like one but isn't.
SECRET_FORMATS = {
    "key name": KEY_NAME + r"[\"']?\s*[:=]",
    "cloud access key": r"(^|[^A-Za-z0-9])(AKIA|ASIA)[A-Z0-9]{16}($|[^A-Za-z0-9])",
    "forge token": r"(^|[^A-Za-z0-9])gh[pousr]_[A-Za-z0-9]{36}",
}
#: Values that are candidates: those with a digit, and formats that may have none.
MARKED = r"[0-9]|(AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}"
HARMLESS_FORMATS = {
    "number": r"^[^A-Za-z]*$",
    "mail address": r"@[A-Za-z0-9.\-]+\.[a-z]{2,}",
    "web address or file": r"://|^/|\.(html?|php|jpe?g|png|pdf|txt|csv|py|js|css)\b",
    "plain identifier": r"^[^A-Za-z0-9]*[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}[^A-Za-z0-9]*$",
}

#: Made-up texts, so that both kinds are known even where the documents have none.
EXAMPLES = [
    "the login has password=q8Zr51mmKw0xTe and works", "set api_key: 'Zk39fjQpw81LmvX20aa' before the start",
    "paid with 4000123412341234 on Monday", "see http://example.com/files/report20240117.html for more",
]

NUMBERS = ["length", "switches", "digits", "capitals", "hex", "variety", "vowels", "dictionary", "in_path"]
WORDS = ["before", "key"]


def candidates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, word, value, key, before)``: each candidate with the word it stands in,
    what that word has before the value, and the last real word or key before it."""
    words = documents.select(F.col(id_column).alias("id"), word_list(F.col(text_column)).alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.when(
        (F.length(w) >= 12) & w.rlike(MARKED) & w.rlike(VALUE), i)), lambda i: i.isNotNull())
    found = words.withColumn("at", F.explode(places))
    earlier = [F.when(F.col("at") >= k, F.get("words", F.col("at") - k)).otherwise("") for k in (1, 2)]
    found = found.select("id", F.get("words", "at").alias("word"), *[e.alias(f"w{k}") for k, e in enumerate(earlier, 1)])
    found = (found.withColumn("value", F.explode(F.regexp_extract_all("word", F.lit(f"({VALUE})"), F.lit(1))))
            .where(F.col("value").rlike(MARKED))
            .select("id", "word", "value", _plain(F.expr("substring_index(word, value, 1)")).alias("key"),
                    _plain(F.when(F.col("w1").rlike("[A-Za-z]"), F.col("w1")).otherwise(F.col("w2"))).alias("before"),
                    F.concat_ws(" ", "w2", "w1", "word").alias("context")))
    assigned = documents.select(F.col(id_column).alias("id"), F.explode(
        F.regexp_extract_all(F.col(text_column), F.lit(ASSIGNED), F.lit(0))).alias("word"))
    value = F.concat(*[F.regexp_extract("word", ASSIGNED, k) for k in (1, 2)],
                     F.rtrim(F.regexp_extract("word", ASSIGNED, 3), F.lit(CLOSING)))
    return found.union(assigned.select(
        "id", "word", value.alias("value"), _plain(F.regexp_extract("word", KEY_NAME, 0)).alias("key"),
        F.lit("").alias("before"), F.col("word").alias("context")).where("value <> ''"))


def _plain(word: Column) -> Column:
    """Letters of a word in lower case, to compare neighbours by."""
    return F.lower(F.regexp_replace(word, r"[^\p{L}]", ""))


def dictionary(documents: DataFrame, text_column: str = "text", least: int = 20) -> DataFrame:
    """``(part)``: words of three to twelve plain letters that stand in the texts
    ``least`` times or more, in lower case."""
    word = F.explode(F.filter(word_list(F.lower(F.col(text_column))), lambda w: w.rlike("^[a-z]{3,12}$")))
    return (documents.select(word.alias("part")).groupBy("part").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least).select("part"))


def with_features(found: DataFrame, known: DataFrame) -> DataFrame:
    """Candidates with the columns NUMBERS; ``known`` is a dictionary."""
    value, length = F.col("value"), F.length("value")
    parts = found.select("value").distinct().withColumn(
        "part", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("([a-z]{3,12})"), F.lit(1))))
    covered = (parts.join(broadcast_if_small(known), "part").groupBy("value")
               .agg(F.sum(F.length("part")).alias("covered")))

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    return found.join(covered, "value", "left").select(
        found["*"], length.cast("double").alias("length"),
        share("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])").alias("switches"),
        share("[0-9]").alias("digits"), share("[A-Z]").alias("capitals"), share("[0-9a-f]").alias("hex"),
        (F.size(F.array_distinct(F.split(value, ""))) / length).alias("variety"),
        share("(?i)[aeiou]").alias("vowels"), (F.coalesce("covered", F.lit(0)) / length).alias("dictionary"),
        F.col("word").rlike(r"://|/[^/]+/|\\|@|\.[a-z]{2,4}$").cast("double").alias("in_path"))


def known_findings(found: DataFrame) -> DataFrame:
    """Candidates of a known format with ``label``: 1 for a secret, 0 for another
    value; candidates of no known format are left out.  An ordinary word after a key
    name, as in "the secret: patience", is no secret."""
    def fits(formats: dict[str, str]) -> Column:
        return F.col("context").rlike("|".join(f"({p})" for p in formats.values()))
    secret = fits(SECRET_FORMATS)
    harmless = F.col("word").rlike("|".join(f"({p})" for p in HARMLESS_FORMATS.values()))
    ordinary = F.col("value").rlike("^[A-Za-z]?[a-z]*$") & ((F.col("dictionary") == 1) | (F.col("length") < 3))
    return found.withColumn("label", F.when(ordinary, 0.0).when(secret, 1.0).when(harmless, 0.0)).where("label is not null")


def _sample(labelled: DataFrame) -> DataFrame:
    """About ``TRAINING_ROWS`` rows, half of them of each label if there are as many; a hash
    of their words chooses them, so the same rows are drawn however they are stored."""
    counts = dict(labelled.groupBy("label").count().collect())
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("label") == label, TRAINING_ROWS / 2 / n).otherwise(share)
    return labelled.where(F.pmod("drawn_by", F.lit(1_000_003)) / 1_000_003 < share)


def train_filter(findings: DataFrame, seed: int = 7) -> PipelineModel:
    """A random forest from labelled candidates with features; ``label`` is 1 for a
    secret.  Neighbouring words are hashed, so unknown ones do no harm."""
    return Pipeline(stages=[
        FeatureHasher(inputCols=WORDS, outputCol="words", numFeatures=256),
        VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features"),
        RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed),
    ]).fit(findings)


def secrets(documents: DataFrame, findings: DataFrame | None = None, id_column: str = "doc_id",
            text_column: str = "text", least: float = 0.5) -> DataFrame:
    """``(id_column, value, key, probability)``: every secret found in the texts, once
    for each document.

    ``findings (text, value, label)`` are reviewed findings to learn from.  Without
    them the forest learns from candidates of well-known formats, at most about
    ``TRAINING_ROWS`` of them, and carries over to the others.  Texts that are null,
    empty or have no candidate give no rows; rows without an id are left out.
    """
    documents = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(
        "id is not null")
    found = materialize(candidates(documents, "id"))
    known = materialize(dictionary(documents))
    if findings is None:
        examples = documents.sparkSession.createDataFrame([(x,) for x in EXAMPLES], "text string").withColumn(
            "id", F.lit(None))
        labelled = known_findings(with_features(found.drop("id").union(candidates(examples, "id").drop("id")), known))
    else:
        reviewed = candidates(findings.withColumn("id", F.struct("value", "label")), "id")
        labelled = with_features(reviewed.where("value = id.value"), known).withColumn(
            "label", F.col("id.label").cast("double"))
    labelled = materialize(labelled.select("label", *NUMBERS, *WORDS, F.xxhash64("context").alias("drawn_by")))
    model = train_filter(_sample(labelled))
    likely = vector_to_array("probability")[1]
    return (model.transform(with_features(found, known)).withColumn("likely", likely)
            .where(F.col("likely") >= least).groupBy("id", "value")
            .agg(F.max_by("key", "likely").alias("key"), F.max("likely").alias("probability"))
            .withColumnRenamed("id", id_column))


def without_secrets(documents: DataFrame, found: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``documents`` with every secret of ``found (id_column, value)`` replaced by
    ``[SECRET]``, longer ones first; all other columns and rows stay as they are."""
    values = broadcast_if_small(materialize(found.groupBy(F.col(id_column).alias("_secrets_of")).agg(
        F.sort_array(F.collect_set(F.struct(F.length("value"), "value")), asc=False)["value"].alias("_secrets"))))
    def whole(value: Column) -> Column:
        """Pattern of a value that is not part of a longer word."""
        quoted = F.replace(value, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
        return F.concat(F.lit("(?<![A-Za-z0-9])\\Q"), quoted, F.lit("\\E(?![A-Za-z0-9])"))
    text = F.coalesce(F.aggregate("_secrets", F.col(text_column),
                                  lambda t, v: F.regexp_replace(t, whole(v), F.lit(REPLACEMENT))),
                      F.col(text_column))
    return documents.join(values, F.col(id_column) == F.col("_secrets_of"), "left").select(
        *[text.alias(c) if c == text_column else documents[c] for c in documents.columns])
