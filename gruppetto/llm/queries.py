"""The operations of this subpackage over stored tables.

Each function takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns the result for every row of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gruppetto.llm import (
    byte_pairs,
    decontamination,
    languages,
    licenses,
    likeness,
    phrases,
    quality,
    repeated_passages,
    vector_codes,
)
from gruppetto.llm import near_duplicates as near
from gruppetto.llm import secrets as secret_scan
from gruppetto.sources.tables import read_table


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near.near_duplicates(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of each document and its spans, with a model learned from
    the labelled documents that are not held out for measuring it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, root, "documents")
    model = languages.learn_languages(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), languages.language_of(F.col("text"), model).alias("of")).select(
        "doc_id", "held_out", F.col("of.lang").alias("lang_pred"), "of.score", "of.spans")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document and digests of its token ids and of the text
    that they decode to."""
    known = byte_pairs.read_vocabulary()
    encoded = read_table(spark, root, "documents").select(
        "doc_id", byte_pairs.encode_and_decode(F.col("text"), known).alias("of")).select("doc_id", "of.*")
    return encoded.select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontamination.leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in documents, each as a digest with the start of its value."""
    return secret_scan.secrets(read_table(spark, root, "documents")).select(
        "doc_id", F.sha2("value", 256).alias("value_sha256"), F.substring("value", 1, 4).alias("begins"),
        "key", "probability")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, votes and verdict on the quality of each document."""
    return quality.judge_quality(read_table(spark, root, "documents"))


def likeness_to_good_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much better each document is predicted by the documents labelled as good
    and not toxic than by all others."""
    good = read_table(spark, root, "labels").where("quality = 1 and toxic = 0")
    return likeness.loss_difference(read_table(spark, root, "documents"), good)


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that stand elsewhere too."""
    kept = repeated_passages.remove_repeated(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fixed_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language that speak most for a fixed expression."""
    return phrases.collocations(read_table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in each document; the columns with ``base`` and the places
    are those of the four most common names alone."""
    known = [*licenses.NAMES, *licenses.NOTICES]
    found = licenses.find_licenses(read_table(spark, root, "documents").select("doc_id", "text"), known).select(
        "doc_id", "licenses.n_words", "licenses.places")
    starts = F.flatten(F.slice("places", 1, len(licenses.NAMES)))["start"]
    shares = F.flatten("places")["share"]
    return found.select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"), F.size(starts).cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"), F.array_max(starts).cast("bigint").alias("last_word"),
        licenses.labels_of(F.col("places"), licenses.NAMES).alias("base_labels"),
        licenses.labels_of(F.col("places"), known).alias("labels"),
        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"))


def vector_codes_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """A code of 16 bytes for each embedding, and how far it is from what it stands for."""
    coded, books = vector_codes.vector_codes(read_table(spark, root, "embeddings"))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))
