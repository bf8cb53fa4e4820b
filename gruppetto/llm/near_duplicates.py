"""Groups of documents with nearly the same text.

Two documents are alike if their bags of five-word shingles overlap by 0.8 or
more: shared shingles, counted as often as both have them, over all shingles.
BagMinHash signatures find candidates.  Every shingle has Poisson processes of
its own over weight levels (0, 1], (1, 2], (2, 4] and so on; a document sees the
points that lie below the shingle's count, and each signature register keeps the
earliest point dealt to it.  Two registers agree with a probability equal to the
overlap of the two bags.  Bands of registers make buckets, and the real bags
decide on each candidate pair.

Where a bucket still holds several groups after its first document was compared with
the others, all pairs across groups that can be alike are found exactly: of two such
bags, the rarest elements of one surely meet the rarest elements of the other.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gruppetto.llm import packed
from gruppetto.llm.tables import broadcast_if_small
from gruppetto.operators.components import connected_components
from gruppetto.session import materialize, small_batches

cloudpickle.register_pickle_by_value(packed)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two documents at 0.8 share none of 32 bands of 6 registers once in 17,000 pairs.
BANDS, BAND_ROWS = 32, 6
#: Bytes of text that a task works on at once.
SLICE_BYTES = 2 << 20
#: Counters that tell rare shingles from frequent ones; several shingles share one.
COUNTERS, COUNTER_RUN = 1 << 20, 1 << 14


def bag_signatures(hashes: np.ndarray, counts: np.ndarray, texts: np.ndarray,
                   n_texts: int, registers: int) -> np.ndarray:
    """Signature of each text from its distinct shingles and their counts;
    infinite for a text without shingles."""
    low, high, levels = 0, 1, []
    while len(counts) and low < counts.max():
        at = np.flatnonzero(counts > low)
        levels.append((packed.mix(hashes[at] + np.uint64(high)), at,
                       np.full(len(at), low), np.full(len(at), high - low)))
        low, high = high, 2 * high
    first = np.full(n_texts * registers, np.inf)
    if not levels:
        return first.reshape(n_texts, registers)
    seeds, owner, lows, widths = (np.concatenate(x) for x in zip(*levels, strict=True))
    weights = np.bincount(texts, counts, minlength=n_texts)
    # Points after a text's horizon are not drawn; the few texts that then still
    # have an empty register get twice the horizon.
    horizon = registers * (np.log(registers) + 3) / np.maximum(weights, 1)
    wanted = weights > 0
    while wanted.any():
        live = np.flatnonzero(wanted[texts[owner]])
        state, time = seeds[live], np.zeros(len(live))
        while len(live):
            state = packed.mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((state >> np.uint64(11)) + 0.5) * 2.0**-53) / widths[live]
            near = np.flatnonzero(time < horizon[texts[owner[live]]])
            live, state, time = live[near], state[near], time[near]
            place = packed.mix(state)
            level = lows[live] + (place >> np.uint64(32)).astype(np.int64) % widths[live]
            seen = level < counts[owner[live]]
            register = ((place & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(first, (texts[owner[live]] * registers + register)[seen], time[seen])
        wanted &= np.isinf(first.reshape(n_texts, registers)).any(axis=1)
        horizon[wanted] *= 2
    return first.reshape(n_texts, registers)


def band_hashes(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One number for each band of a signature, different from band to band."""
    parts = signatures.view(np.uint64).reshape(len(signatures), bands, rows)
    out = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signatures), 1))
    for k in range(rows):
        out = packed.mix(out * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, k])
    return out.view(np.int64)


def _bag(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, cuts = packed.word_hashes(column)
    return packed.counted(*packed.shingle_hashes(words, cuts, SHINGLE_WORDS))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in packed.slices(batch, "text", most=SLICE_BYTES):
            keys, counts = _bag(part.column("text"))
            texts = (keys >> np.uint64(48)).astype(np.int64)
            signatures = bag_signatures(keys & np.uint64((1 << 48) - 1), counts, texts,
                                        part.num_rows, BANDS * BAND_ROWS)
            bare = np.isinf(signatures[:, 0])
            hashes = band_hashes(signatures[~bare], BANDS, BAND_ROWS)
            ends = np.cumsum(np.append(0, np.where(bare, 0, BANDS))).astype(np.int32)
            sizes = np.bincount(texts, counts, minlength=part.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("copy"), pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.ravel()))],
                names=["id", "copy", "shingles", "bands"])


def bag_overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Overlap of the shingle bags of the texts in the same row (0: none)."""
    (a, in_a), (b, in_b) = _bag(left), _bag(right)
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.bincount((a[at_a] >> np.uint64(48)).astype(np.int64),
                         np.minimum(in_a[at_a], in_b[at_b]), minlength=len(left))
    total = sum(np.bincount((x >> np.uint64(48)).astype(np.int64), n, minlength=len(left))
                for x, n in ((a, in_a), (b, in_b)))
    return shared / np.maximum(total - shared, 1)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in packed.slices(batch, "text_a", "text_b", most=SLICE_BYTES):
            near = bag_overlap(part.column("text_a"), part.column("text_b")) >= SIMILARITY
            yield part.select(["a", "b"]).filter(pa.array(near))


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs (a, b)`` whose texts are alike."""
    ids = broadcast_if_small(materialize(
        pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
    texts = texts.join(ids, "id", "left_semi")
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.mapInArrow(_alike, pairs.select("a", "b").schema)


def _elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every shingle; the second and later ones of a kind in a text
    have hashes of their own, so that bags can be compared as sets."""
    keys, counts = _bag(texts)
    at = np.repeat(np.arange(len(keys)), counts)
    earlier = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = keys[at] & np.uint64((1 << 48) - 1)
    return packed.mix(hashes + packed.mix(earlier.astype(np.uint64))), (keys[at] >> np.uint64(48)).astype(np.int64)


def _usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many elements fall on each counter."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for part in packed.slices(batch, "text", most=SLICE_BYTES):
            elements, _ = _elements(part.column("text"))
            counts += np.bincount((elements % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["counter", "n"])


def _levels(table: pa.Table) -> pa.Table:
    """A byte for each of a run of counters, which grows with the logarithm of its count."""
    levels = np.zeros(COUNTER_RUN, np.uint8)
    levels[table["counter"].to_numpy() % COUNTER_RUN] = np.minimum(8 * np.log2(1 + table["n"].to_numpy()), 255)
    return pa.table({"run": table["run"][:1], "levels": pa.array([levels.tobytes()])})


def rarest(elements: np.ndarray, texts: np.ndarray, n_texts: int,
           usage: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Elements and texts that decide whether two bags can be alike, rare ones first,
    and the place of each element in the order of its bag.

    Two bags of 0.8 or more share so many elements that, both in the same order, they
    have one in common before either has passed as many as it may lack.
    """
    order = np.lexsort((elements, usage[(elements % np.uint64(COUNTERS)).astype(np.int64)], texts))
    elements, texts = elements[order], texts[order]
    sizes = np.bincount(texts, minlength=n_texts)
    place = np.arange(len(texts)) - (np.cumsum(sizes) - sizes)[texts]
    kept = place <= (sizes - np.ceil(SIMILARITY * sizes - 1e-6))[texts]
    return elements[kept], texts[kept], place[kept]


def _rarest(batches: Iterator[pa.RecordBatch], usage: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in packed.slices(batch, "text", most=SLICE_BYTES):
            elements, texts, place = rarest(*_elements(part.column("text")), part.num_rows, usage)
            at = pa.array(texts)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).take(at) for c in ("id", "root", "shingles")), pa.array(elements.view(np.int64)),
                 pa.array(place)], names=["id", "root", "shingles", "element", "place"])


def _pairs_across(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` of ``members (id, root, shingles)`` with different roots,
    among them all whose texts are alike."""
    id_type = members.schema["id"].dataType.simpleString()
    texts = documents.join(broadcast_if_small(members), "id")
    counted = texts.select("text").mapInArrow(_usage, "counter bigint, n bigint").groupBy("counter").agg(
        F.sum("n").alias("n")).withColumn("run", F.expr(f"counter div {COUNTER_RUN}"))
    usage = np.zeros((COUNTERS // COUNTER_RUN, COUNTER_RUN), np.uint8)
    for row in counted.groupBy("run").applyInArrow(_levels, "run bigint, levels binary").collect():
        usage[row["run"]] = np.frombuffer(row["levels"], np.uint8)
    usage = usage.ravel()
    found = materialize(texts.select("id", "root", "shingles", "text").mapInArrow(
        lambda b: _rarest(b, usage), f"id {id_type}, root {id_type}, shingles bigint, element bigint, place bigint"))
    mixed = found.groupBy("element").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    found = materialize(found.join(mixed.select("element"), "element", "left_semi"))
    # By way of the other roots, so that members of one large group never meet each other, and only
    # of roots with a member that may have enough left to share.
    part = SIMILARITY / (1 + SIMILARITY)
    roots = found.groupBy("element", F.col("root").alias("other")).agg(
        F.max(F.expr(f"{1 - part} * shingles - place")).alias("spare"), F.min("shingles").alias("least"), F.max("shingles").alias("most"))
    smaller = found.where(f"shingles - place >= {2 * part} * shingles - 1e-6").join(roots, "element").where(
        f"root <> other and shingles <= most and spare >= {part} * shingles - 1e-6"
        f" and shingles - place >= {part} * (shingles + greatest(shingles, least)) - 1e-6").select(
        "element", "other", F.col("id").alias("a"), F.col("shingles").alias("size"), F.col("place").alias("passed"))
    larger = found.select("element", F.col("root").alias("other"), F.col("id").alias("b"), "shingles", "place")
    # From their first common element on, both bags must still have what they need to share.
    shared = f"{part} * (size + shingles) - 1e-6"
    return (smaller.join(larger, ["element", "other"])
            .where(f"(size < shingles or size = shingles and a < b) and size - passed >= {shared} and shingles - place >= {shared}")
            .select("a", "b").distinct())


def near_duplicates(documents: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(id_column, group_id, exact_copy)``: one row for every id with the group
    it belongs to, named by the group's smallest id; ``exact_copy`` tells whether
    a document with a smaller id has the very same text.

    Exact copies are joined first, and one of them stands for all.  In each bucket
    the document with the smallest id is compared with the others, so a bucket of
    near copies never turns into all its pairs.  Documents unlike that first one, in
    size or in words, may still be like each other: if a bucket then holds more than one
    group, its documents are compared with those of other groups that can be like them.
    A document without words (null, empty) is its own group.  Repeated rows of an id
    count as one document; rows without an id are left out.
    """
    documents = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(
        "id is not null")
    id_type = documents.schema["id"].dataType.simpleString()
    with small_batches(documents.sparkSession):
        signed = materialize(documents.withColumn("copy", F.md5("text")).mapInArrow(
            _bands, f"id {id_type}, copy string, shingles bigint, bands array<bigint>"))
        first = materialize(signed.where("shingles > 0").groupBy("copy").agg(F.min("id").alias("first")))
        distinct = signed.join(first.select(F.col("first").alias("id"), "copy"), ["id", "copy"], "left_semi")
        pairs = materialize(_with_first(distinct.select("id", "shingles", F.explode("bands").alias("bucket"))))
        near = connected_components(_linked(pairs, documents)).toDF("id", "component")
        rooted = materialize(distinct.join(near, "id", "left").select(
            "id", F.coalesce("component", "id").alias("root"), "shingles", "bands"))
        banded = rooted.select("id", "root", F.explode("bands").alias("bucket"))
        mixed = banded.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
        crowd = banded.join(mixed, "bucket", "left_semi").select("id").distinct()
        members = materialize(rooted.join(crowd, "id", "left_semi").select("id", "root", "shingles").dropDuplicates(["id"]))
        across = materialize(_linked(materialize(_pairs_across(members, documents)), documents))
    for side in "ab":
        across = across.join(members.select(F.col("id").alias(side), F.col("root").alias(f"root_{side}")), side)
    joined = connected_components(across.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))).toDF(
        "root", "component")
    groups = rooted.select("id", "root").distinct().join(joined, "root", "left").select(
        F.col("id").alias("first"), F.coalesce("component", "root").alias("component"))
    copies = signed.join(first, "copy", "left").groupBy("id").agg(
        F.min(F.coalesce("first", "id")).alias("first")).join(groups, "first", "left")
    return copies.select(F.col("id").alias(id_column), F.coalesce("component", "first").alias("group_id"),
                         (F.col("first") < F.col("id")).alias("exact_copy"))


def _with_first(buckets: DataFrame) -> DataFrame:
    """Distinct pairs of the first document of a bucket, ``a``, and another one, ``b``,
    whose bags are near enough in size to be alike."""
    leaders = buckets.groupBy("bucket").agg(
        F.min(F.struct("id", "shingles")).alias("leader"), F.max("id").alias("last")).where("leader.id < last")
    return (buckets.join(leaders, "bucket").where("id > leader.id")
            .where(f"least(shingles, leader.shingles) >= {SIMILARITY} * greatest(shingles, leader.shingles)")
            .select(F.col("leader.id").alias("a"), F.col("id").alias("b")).distinct())
