"""Phrases of two to five words that stand together more often than by chance.

Frequent phrases are mined length by length from relations of occurrences: for every
occurrence of a frequent phrase its place and the phrase's id, sorted by place.  The first
relation, that of the words, is the texts themselves; later ones are stored.  A place
numbers the words of all pieces of text, with a gap between pieces, so a merge of the
relation with itself at adjacent places gives every occurrence one word longer.  These are
counted by group over all texts, and only those of frequent groups are written as the next
relation.

Which groups are frequent reaches the tasks as a map of bits of fixed size.  A group that is
not frequent may share a bit with one that is; its occurrences are then written too, counted
for the next length and left out there, so the map changes how much is written but no result.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gruppetto.llm import packed
from gruppetto.session import materialize

cloudpickle.register_pickle_by_value(packed)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Characters that end a piece of text; no phrase reaches across them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Lengths of phrases, how often the least frequent one occurs, and phrases reported for a language.
LONGEST, LEAST, REPORTED = 5, 100, 2_000
#: A phrase is left out if a longer one around it makes up this percentage of its occurrences.
COVERED_PERCENT = 100
#: Bits of the map of frequent phrases (4 MB).
MAP_BITS = 25
#: Parts of a language's phrases that are ranked on their own first.
PARTS = 64
#: Bytes of text that a task works on at once.
SLICE_BYTES = 1 << 20

_ENDS = np.zeros(256, bool)
_ENDS[list(PIECE_ENDS)] = True
_BLANKED = np.where(_ENDS, 32, np.arange(256)).astype(np.uint8)
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32


def _language_codes(langs: list[str]) -> np.ndarray:
    codes = {x: int.from_bytes(hashlib.md5(x.encode()).digest()[:8], "little") for x in set(langs)}
    return np.array([codes[x] for x in langs], np.uint64)


def _words(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Place and id of every word, index of its text, folded bytes, first byte and end."""
    raw, offsets = packed.text_bytes(part.column("text"))
    data = _FOLDED[raw]
    begins, ends, cuts = packed.word_spans(_BLANKED[raw], offsets)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(cuts))
    places = np.arange(len(begins)) + texts + np.searchsorted(np.flatnonzero(_ENDS[raw]), begins)
    langs = _language_codes(part.column("lang").to_pylist())
    ids = packed.mix(packed.span_hashes(*packed.prefix_sums(data), begins, ends) + langs[texts])
    return places, ids, texts, data, begins, ends


def _spelled(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes between each begin and end as text."""
    sizes = ends - begins
    offsets = np.append(0, np.cumsum(sizes))
    at = np.repeat(begins - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.string(), len(begins), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in packed.slices(batch, "text", most=SLICE_BYTES):
            _, ids, texts, data, begins, ends = _words(part)
            found, first, counts = np.unique(ids, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), part.column("lang").take(pa.array(texts[first])),
                 _spelled(data, begins[first], ends[first]), pa.array(counts)], names=["id", "lang", "word", "n"])


def _marked(ids: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Which ids have their bit in the map."""
    bits = ids >> np.uint64(64 - MAP_BITS)
    return (frequent[(bits >> np.uint64(5)).astype(np.int64)] >> (bits & np.uint64(31)).astype(np.uint32)) & 1 == 1


def _occurrences(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and ids from texts, of their frequent words, or from a stored relation."""
    for batch in batches:
        if "text" in batch.schema.names:
            for part in packed.slices(batch, "text", most=SLICE_BYTES):
                places, ids, *_ = _words(part)
                kept = _marked(ids, frequent)
                yield places[kept], ids[kept]
        else:
            for places, ids in zip(batch.column("places"), batch.column("ids"), strict=True):
                yield np.frombuffer(places.as_buffer(), "<u4"), np.frombuffer(ids.as_buffer(), np.uint64)


def _joined(front: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Id of the phrase that two overlapping ones make."""
    return packed.mix(front * np.uint64(0xD6E8FEB86659FD93) + back)


def _one_longer(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Place, first part, second part and id of every phrase made of two occurrences at
    adjacent places: all words but the last, and all but the first."""
    for places, ids in _occurrences(batches, frequent):
        at = np.flatnonzero(places[1:] == places[:-1] + 1)
        front, back = ids[at], ids[at + 1]
        yield places[at], front, back, _joined(front, back)


def _phrase_counts(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for _, front, back, ids in _one_longer(batches, frequent):
        _, first, counts = np.unique(ids, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x.view(np.int64)) for x in (front[first], back[first], counts)], names=["front", "back", "n"])


def _with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted phrases with their ids, which would only take room while they are counted."""
    for batch in batches:
        front, back = (batch.column(c).to_numpy().view(np.uint64) for c in ("front", "back"))
        yield pa.RecordBatch.from_arrays([pa.array(_joined(front, back).view(np.int64)), *batch.columns],
                                         names=["id", "front", "back", "n"])


def _phrase_occurrences(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, longer: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The relation of the phrases one word longer that ``longer`` marks."""
    for places, _, _, ids in _one_longer(batches, frequent):
        kept = _marked(ids, longer)
        yield pa.RecordBatch.from_arrays(
            [pa.array([places[kept].astype("<u4").tobytes()], pa.binary()), pa.array([ids[kept].tobytes()], pa.binary())],
            names=["places", "ids"])


def _bit_map(phrases: DataFrame) -> np.ndarray:
    """A bit for the leading bits of every id, 32 to a number."""
    bit = F.shiftrightunsigned("id", 64 - MAP_BITS)
    cells = phrases.groupBy(F.shiftright(bit, 5).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - MAP_BITS}) & 31 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (MAP_BITS - 5), np.uint32)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.uint32)
    return out


def _longer_phrases(counts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Phrases one word longer: ``fronts`` holds how often their first one, two, ... words
    occur, ``backs`` the same for their last ones."""
    front = phrases.select(F.col("id").alias("front"), "lang", "phrase", "fronts")
    back = phrases.select(F.col("id").alias("back"), "last_word", "backs")
    return counts.join(front, "front").join(back, "back").select(
        "id", "lang", F.concat_ws(" ", "phrase", "last_word").alias("phrase"), "last_word", "n",
        F.array_append("fronts", F.col("n")).alias("fronts"), F.array_append("backs", F.col("n")).alias("backs"),
        "front", "back")


def _weakest_cut(total: Column) -> Column:
    """``struct<score, words, l, r>`` of the cut that speaks least for a phrase."""
    def exact(c: Column) -> Column:
        return c.cast("decimal(20,0)")

    def cut(words: Column) -> Column:
        first, rest = F.get("fronts", words - 1), F.get("backs", F.size("fronts") - words - 1)
        score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact(F.col("n")) * exact(total),
                                exact(first) * exact(rest))
        return F.struct(score.alias("score"), words.alias("words"), first.alias("l"), rest.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("fronts") - 1), cut))


def collocations(documents: DataFrame, text_column: str = "text", lang_column: str = "lang",
                 least: int = LEAST, reported: int = REPORTED) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``reported`` phrases of each language
    that speak most for a fixed expression, best first.

    A phrase has two to five words of one piece of text and occurs ``a`` times, ``least`` at
    least.  Cut into two parts that occur ``l`` and ``r`` times among all ``n`` words, it scores
    1000 * a * n / (l * r), rounded down, and its weakest cut counts.  A phrase that only ever
    stands within one longer phrase is left out for that one.  Only A to Z are folded.

    A null language is ``und``; null and empty texts add nothing, repeated rows count each
    time, and other columns are ignored.  Words are told apart by 64-bit hashes.
    """
    texts = documents.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"),
                             F.col(text_column).alias("text")).where("text <> ''")
    words = materialize(texts.mapInArrow(_word_counts, "id bigint, lang string, word string, n bigint")
                        .groupBy("id", "lang", "word").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    phrases = materialize(words.where(F.col("n") >= least).select(
        "id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last_word"), "n",
        F.array("n").alias("fronts"), F.array("n").alias("backs")))
    frequent, occurrences, by_length = _bit_map(phrases), texts, []
    for length in range(2, LONGEST + 1):
        counts = occurrences.mapInArrow(
            lambda b, known=frequent: _phrase_counts(b, known), "front bigint, back bigint, n bigint").groupBy(
            "front", "back").agg(F.sum("n").alias("n")).where(F.col("n") >= least).mapInArrow(
            _with_ids, "id bigint, front bigint, back bigint, n bigint")
        phrases = materialize(_longer_phrases(counts, phrases))
        by_length.append(phrases)
        if length < LONGEST:
            longer = _bit_map(phrases)
            occurrences = materialize(occurrences.mapInArrow(
                lambda b, known=frequent, new=longer: _phrase_occurrences(b, known, new), "places binary, ids binary"))
            frequent = longer
    candidates, around = by_length[0], by_length[1]
    for phrases in by_length[1:]:
        candidates = candidates.union(phrases)
    for phrases in by_length[2:]:
        around = around.union(phrases)
    # A phrase within a much longer one also stands within one that has one word more.
    around = around.select(F.explode(F.array("front", "back")).alias("id"), "n").groupBy("id").agg(
        F.max("n").alias("around"))
    kept = (candidates.join(around, "id", "left")
            .where(f"around is null or 100 * around < {COVERED_PERCENT} * n")
            .join(totals, "lang").withColumn("cut", _weakest_cut(F.col("total"))))
    best = [F.col("cut.score").desc(), F.col("n").desc(), F.col("phrase")]
    part = F.pmod(F.col("id"), F.lit(PARTS))
    of_part = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best)))
    ranked = of_part.where(F.col("rank") <= reported).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    return ranked.where(F.col("rank") <= reported).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
        F.col("total").alias("n"), "cut.score")
