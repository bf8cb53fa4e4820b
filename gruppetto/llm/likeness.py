"""How much a text reads like a wanted kind of text rather than like the rest.

Two bigram models, one of the wanted documents and one of all others, share one
vocabulary and one smoothing.  A document's score is the mean difference of their
losses over its words: below 0, the model of the wanted documents predicts it better.
Counts leave out what the document itself adds, and each model's are scaled as if
both had read equally much.

Word pairs are too many to hand to every task, so texts go to the counts: each
pair's hash names a bucket, a bucket counts its pairs over all documents and sends
back one sum for each document.  Pairs and words so frequent that they would crowd
one bucket are few; they are counted first and scored where the text is read.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gruppetto.llm import packed
from gruppetto.llm.tables import broadcast_if_small
from gruppetto.session import materialize

cloudpickle.register_pickle_by_value(packed)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Added to the count of every pair, and word types that both models leave room for.
ADDED, VOCABULARY = 0.1, 100_000
#: Documents read to find frequent pairs, about, and how frequent these are.
SAMPLED, FREQUENT = 20_000, 1e-4
#: Bytes of text for each bucket.
BUCKET_BYTES = 8 << 20

WITHIN = np.uint64((1 << 48) - 1)


@dataclass(frozen=True)
class Counts:
    """Sorted hashes of frequent pairs and words, how often wanted and other documents
    have them, and the factors that make both kinds of documents equally large."""

    grams: np.ndarray
    wanted: np.ndarray
    others: np.ndarray
    scale: tuple[float, float]

    def losses(self, grams, wanted, others, own, is_wanted) -> np.ndarray:
        """What each pair (odd hash) or preceding word (even) adds to the difference."""
        wanted = np.maximum(wanted - np.where(is_wanted, own, 0), 0) * self.scale[0]
        others = np.maximum(others - np.where(is_wanted, 0, own), 0) * self.scale[1]
        pair = (grams & np.uint64(1)).astype(bool)
        added = np.where(pair, ADDED, ADDED * VOCABULARY)
        return own * np.where(pair, 1, -1) * np.log((others + added) / (wanted + added))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct pairs and preceding words: hash, text and count; and the
    number of words of each text.  The word before the first one is a mark of its own."""
    words, cuts = packed.word_hashes(texts)
    before = np.append(np.uint64(1), words[:-1]) if len(words) else words
    before[cuts[:-1][np.diff(cuts) > 0]] = 1
    owner = np.repeat(np.arange(len(texts)), np.diff(cuts))
    low = np.uint64(1 << 16)
    pairs = packed.mix(words * np.uint64(3) + packed.mix(before)) | low
    keys, counts = packed.counted(np.concatenate([pairs, packed.mix(before) & ~low]), np.append(owner, owner))
    return keys & WITHIN, (keys >> np.uint64(48)).astype(np.int64), counts, np.diff(cuts)


def _count(batches: Iterator[pa.RecordBatch], frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Occurrences in wanted and other documents, of ``frequent`` hashes only if given.
    The hash -1 stands for all words."""
    for batch in batches:
        for part in packed.slices(batch, "text"):
            grams, owner, counts, lengths = _grams(part.column("text"))
            is_wanted = part.column("wanted").to_numpy(zero_copy_only=False).astype(bool)
            if frequent is not None:
                held = np.isin(grams, frequent)
                grams, owner, counts = grams[held], owner[held], counts[held]
            found, at = np.unique(grams, return_inverse=True)
            by_kind = [np.append(np.bincount(at, counts * (is_wanted[owner] == kind), minlength=len(found)),
                                 lengths[is_wanted == kind].sum()).astype(np.int64) for kind in (True, False)]
            yield pa.RecordBatch.from_arrays([pa.array(np.append(found.astype(np.int64), -1)), *map(pa.array, by_kind)],
                                             names=["gram", "wanted", "others"])


def frequent_counts(texts: DataFrame) -> Counts:
    """Find frequent pairs and words in a sample and count them in all texts."""
    share = min(1.0, SAMPLED / max(texts.count(), 1))
    kind = "gram bigint, wanted bigint, others bigint"
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003)
    seen = materialize(sample.mapInArrow(lambda b: _count(b, None), kind).groupBy("gram").agg(
        F.sum(F.col("wanted") + F.col("others")).alias("n")))
    words = seen.where("gram = -1").first()
    # At most two for each 1 / FREQUENT words.
    often = [row[0] for row in seen.where((F.col("n") >= FREQUENT * (words["n"] if words else 0)) & (F.col("gram") >= 0))
             .select("gram").collect()]
    frequent = np.sort(np.array(often, np.uint64))
    found = (texts.mapInArrow(lambda b: _count(b, frequent), kind).groupBy("gram")
             .agg(F.sum("wanted").alias("wanted"), F.sum("others").alias("others")).toPandas().sort_values("gram"))
    all_words, found = found[found["gram"] == -1], found[found["gram"] >= 0]
    wanted, others = (max(int(all_words[c].sum()), 1) for c in ("wanted", "others"))
    return Counts(found["gram"].to_numpy(np.uint64), found["wanted"].to_numpy(np.int64),
                  found["others"].to_numpy(np.int64), ((wanted + others) / 2 / wanted, (wanted + others) / 2 / others))


def _deal(batches: Iterator[pa.RecordBatch], known: Counts, buckets: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """For each slice of texts, a row with its ids, lengths and sums over frequent pairs,
    and one row for each bucket with the other pairs."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in packed.slices(batch, "text"):
            grams, owner, counts, lengths = _grams(part.column("text"))
            is_wanted = part.column("wanted").to_numpy(zero_copy_only=False).astype(bool)
            at = np.minimum(np.searchsorted(known.grams, grams), max(len(known.grams) - 1, 0))
            common = known.grams[at] == grams if len(known.grams) else np.zeros(len(grams), bool)
            at, of = at[common], owner[common]
            sums = np.bincount(of, known.losses(grams[common], known.wanted[at], known.others[at], counts[common],
                                                is_wanted[of]), minlength=part.num_rows)
            rows = [{"bucket": number % buckets, "slice": number, "ids": part.column("id").to_pylist(),
                     "lengths": lengths.tolist(), "sums": sums.astype("<f4").tobytes()}]
            grams, owner, counts = grams[~common], owner[~common], counts[~common]
            half, odd = np.divmod(grams, np.uint64(2))
            bucket, rest = (half % np.uint64(buckets)).astype(np.int64), half // np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rest = ((rest * np.uint64(2) + odd) & np.uint64(0xFFFFFFFF)).astype("<u4")[order]
            owner = (owner * 2 + is_wanted[owner]).astype("<u4")[order]
            counts = counts.astype("<u4")[order]
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                s = slice(cuts[b], cuts[b + 1])
                rows.append({"bucket": b, "slice": number, "grams": rest[s].tobytes(), "owners": owner[s].tobytes(),
                             "counts": counts[s].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema)
            number += 1


def _score_bucket(table: pa.Table, known: Counts) -> pa.Table:
    """Sums for each slice from one bucket's pairs; rows with ids pass through."""
    through = table.filter(pa.compute.is_valid(table["ids"])).select(["slice", "ids", "lengths", "owners", "sums"])
    dealt = table.filter(pa.compute.is_null(table["ids"]))
    if not dealt.num_rows:
        return through
    grams, owner, own = (np.frombuffer(b"".join(dealt[c].to_pylist()), kind)
                         for c, kind in (("grams", "<u4"), ("owners", "<u4"), ("counts", "<u4")))
    order = np.argsort(grams, kind="stable")
    first = np.flatnonzero(np.append(True, grams[order][1:] != grams[order][:-1]))
    of_gram = np.empty(len(grams), np.int32)
    of_gram[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(grams))))
    del order
    is_wanted = (owner & 1).astype(bool)
    wanted, others = (np.bincount(of_gram, own * (is_wanted == kind))[of_gram] for kind in (True, False))
    losses = known.losses(grams.astype(np.uint64), wanted, others, own.astype(np.int64), is_wanted)
    owners, sums, start = [], [], 0
    for size in pa.compute.binary_length(dealt["counts"]).to_pylist():
        part = slice(start, start + size // 4)
        texts, at = np.unique(owner[part] >> 1, return_inverse=True)
        owners.append(texts.astype("<u4").tobytes())
        sums.append(np.bincount(at, losses[part]).astype("<f4").tobytes())
        start = part.stop
    scored = pa.table({"slice": dealt["slice"], "owners": pa.array(owners), "sums": pa.array(sums)})
    return pa.concat_tables([through, scored], promote_options="default").select(through.column_names).cast(through.schema)


def _add_up(table: pa.Table) -> pa.Table:
    """One row for each text of a slice."""
    head = table.filter(pa.compute.is_valid(table["ids"]))
    lengths = np.array(head["lengths"][0].as_py())
    total = np.frombuffer(head["sums"][0].as_py(), "<f4").astype(float)
    for owners, sums in zip(table["owners"].to_pylist(), table["sums"].to_pylist(), strict=True):
        if owners is not None:
            total[np.frombuffer(owners, "<u4")] += np.frombuffer(sums, "<f4")
    ids = head["ids"].combine_chunks().flatten()
    return pa.table({"id": ids, "n_words": pa.array(lengths), "difference": pa.array(
        np.where(lengths > 0, total / np.maximum(lengths, 1), np.nan), from_pandas=True)})


def loss_difference(documents: DataFrame, wanted: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(id_column, n_words, difference)`` of every document.

    ``wanted`` lists the ids of the wanted documents.  ``difference`` is the mean loss of
    a word under the wanted documents' model less that under the others'; it is null for a text
    without words.  Without any wanted document, or with nothing else, the missing model
    knows only its smoothing.  Every row gets its own score, repeated ones too.
    """
    ids = broadcast_if_small(materialize(wanted.select(F.col(id_column).alias("id")).where("id is not null").distinct()
                                         .withColumn("wanted", F.lit(True))))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(ids, "id", "left").select(
        "id", "text", F.coalesce("wanted", F.lit(False)).alias("wanted"))
    known = frequent_counts(texts)
    size = documents.agg(F.sum(F.octet_length(text_column).cast("bigint"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    id_type = texts.schema["id"].dataType.simpleString()
    passed = f"slice bigint, ids array<{id_type}>, lengths array<bigint>, owners binary, sums binary"
    dealt = f"bucket bigint, {passed}, grams binary, counts binary"
    arrow = pa.schema([("bucket", pa.int64()), ("slice", pa.int64()), ("ids", pa.list_(_arrow_type(texts))),
                       ("lengths", pa.list_(pa.int64())), ("owners", pa.binary()), ("sums", pa.binary()),
                       ("grams", pa.binary()), ("counts", pa.binary())])
    return (texts.mapInArrow(lambda b: _deal(b, known, buckets, arrow), dealt)
            .groupBy("bucket").applyInArrow(lambda t: _score_bucket(t, known), passed)
            .groupBy("slice").applyInArrow(_add_up, f"id {id_type}, n_words bigint, difference double")
            .withColumnRenamed("id", id_column))


def _arrow_type(texts: DataFrame) -> pa.DataType:
    return texts.select("id").limit(0).toArrow().schema.field("id").type
