"""From raw documents to token ids for training, stage by stage.

Every stage is a function of ``(spark, docs, sf_dir)``.  ``run`` writes what a stage
returns as Parquet into the shared checkpoint folder and reads it again, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gruppetto.llm import byte_pairs, decontamination, languages, near_duplicates, secrets
from gruppetto.llm.tables import broadcast_if_small
from gruppetto.session import materialize, small_batches
from gruppetto.sources.tables import read_table

#: Share of its letters that a document's main language must have.
LEAST_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a main language; a missing ``lang`` is filled in.  Those without
    letters, or with no language for half of their letters, go."""
    model = languages.learn_languages(docs)
    found = docs.withColumn("_language", languages.language_of(F.col("text"), model))
    known = found.where((F.col("_language.lang") != languages.UNKNOWN) & (F.col("_language.score") >= LEAST_SHARE))
    with small_batches(spark):
        return materialize(known.withColumn("lang", F.coalesce("lang", "_language.lang")).drop("_language"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once if its
    row is repeated.  Documents without text are no duplicates of each other."""
    groups = near_duplicates.near_duplicates(docs)
    kept = _without(docs, groups.where("doc_id <> group_id"))
    repeated = broadcast_if_small(materialize(docs.groupBy("doc_id").count().where("count > 1").select("doc_id")))
    return kept.join(repeated, "doc_id", "left_anti").union(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    return _without(docs, decontamination.leaked_items(docs, read_table(spark, sf_dir, "benchmark")))


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``[SECRET]`` in place of passwords, keys and tokens."""
    clean = secrets.without_secrets(docs, secrets.secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (little-endian, 32 bits each), their number, and
    whether they decode to the very text."""
    known = byte_pairs.read_vocabulary()
    encoded = docs.select("doc_id", "lang", "source", byte_pairs.encode_and_check(F.col("text"), known).alias("of"))
    with small_batches(spark):
        stored = materialize(encoded.select("doc_id", "lang", "source", "of.*"))
    return stored.select(
        "doc_id", "lang", "source", "ids", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), "decodes")


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is not in ``found``."""
    return docs.join(broadcast_if_small(materialize(found.select("doc_id").distinct())), "doc_id", "left_anti").select(
        docs.columns)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", replace_secrets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
