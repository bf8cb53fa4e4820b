"""The language of every stretch of a text, learned from labelled texts.

The script of a word's first letter narrows the languages it may belong to.
Character trigrams then score the word for each of them, and the best path
through all words of the text pays a penalty for every change of language, so
that a foreign passage gets its own span and a single odd word does not.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gruppetto.llm import packed
from gruppetto.session import small_batches

cloudpickle.register_pickle_by_value(packed)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
#: Log-likelihood that a change of language costs.
SWITCH_PENALTY = 12.0
#: Labelled texts of each language that the model is learned from, about.
TEXTS_PER_LANGUAGE = 2000
FEATURES = 1 << 16
#: Bytes of text whose characters are looked at at once.
READ_BYTES = 1 << 19
#: Bytes of text whose words are labelled at once.
LABEL_BYTES = 2 << 20

#: First code point of each script's blocks.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other Indic"), (0x0E00, "Thai"),
    (0x0E80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "Latin"), (0x2C80, "other"), (0x3040, "Kana"), (0x3100, "Han"),
    (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "Latin"),
    (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFE00, "other"), (0xFF00, "Latin"), (0xFFF0, "other"),
    (0x20000, "Han"), (0x40000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@dataclass(frozen=True)
class LanguageModel:
    """What is known of each language: log-probabilities of hashed character
    trigrams, and which scripts it is written in (in the order of SCRIPT_NAMES)."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts: first character and end, each text's first
    word, letters, script (-1: no letter), and a feature for each character."""

    begins: np.ndarray
    ends: np.ndarray
    cuts: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray
    features: np.ndarray
    text_starts: np.ndarray


#: A bit for each code point: whether it is a letter.
LETTER_BITS = np.packbits([unicodedata.category(chr(code))[0] == "L" for code in range(0x110000)])


def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: whether it is a letter, and its lower case."""
    letters, lower = np.unpackbits(LETTER_BITS).astype(bool), np.arange(0x110000, dtype=np.uint32)
    for code in np.flatnonzero(letters[:0x3000]).tolist():
        if len(small := chr(code).lower()) == 1:
            lower[code] = ord(small)
    return letters, lower


def read_words(texts: pa.Array, tables: tuple[np.ndarray, np.ndarray]) -> Words:
    letters, lower = tables
    data, offsets = packed.text_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    small = lower[codes]
    # Spaces as bytes, so that words are found in the same way as everywhere.
    begins, ends, cuts = packed.word_spans(np.minimum(codes, 255).astype(np.uint8), starts)
    is_letter = letters[codes]
    so_far = np.append(0, np.cumsum(is_letter))
    n_letters = so_far[ends] - so_far[begins]
    at = np.flatnonzero(is_letter)
    scripts = np.full(len(begins), -1)
    held = n_letters > 0
    first_letter = codes[at[so_far[begins[held]]]]
    block = np.searchsorted([x for x, _ in SCRIPTS], first_letter, side="right") - 1
    scripts[held] = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])[block]
    # Trigrams around each character; what is no letter counts as a word's edge.
    shown = np.where(is_letter, small, np.uint32(32)).astype(np.uint64)
    around = np.concatenate([[np.uint64(32)], shown, [np.uint64(32)]])
    around = packed.mix((around[:-2] << np.uint64(42)) | (around[1:-1] << np.uint64(21)) | around[2:])
    return Words(begins, ends, cuts, n_letters, scripts,
                 np.where(is_letter, (around % np.uint64(FEATURES)).astype(np.int32), -1), starts)


def learn_languages(texts: DataFrame, text_column: str = "text", language_column: str = "lang",
                    texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn a model from labelled texts; rows without text or language are left out.

    About ``texts_per_language`` texts of each language are read, chosen by a hash
    of the text.  What reaches the driver is at most one row for each language and
    hashed trigram or script.
    """
    texts = texts.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where(
        "text is not null and lang is not null")
    share = texts.groupBy("lang").agg((texts_per_language / F.count("*")).alias("share"))
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = texts.join(F.broadcast(share), "lang").where(part < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _character_tables()
        for batch in batches:
            for lang in batch.column("lang").unique():
                of_lang = batch.filter(pa.compute.equal(batch.column("lang"), lang))
                for part in packed.slices(of_lang, "text", most=READ_BYTES):
                    words = read_words(part.column("text"), tables)
                    n = np.append(np.bincount(words.features[words.features >= 0], minlength=FEATURES),
                                  np.bincount(words.scripts[words.scripts >= 0], minlength=len(SCRIPT_NAMES)))
                    at = np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(at), pa.string()), pa.array(at), pa.array(n[at])],
                        names=["lang", "feature", "n"])

    with small_batches(texts.sparkSession):
        found = (sample.mapInArrow(count, "lang string, feature bigint, n bigint")
                 .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), FEATURES + len(SCRIPT_NAMES)))
    counts[np.searchsorted(languages, found["lang"]), found["feature"].astype(int)] = found["n"]
    trigrams, scripts = counts[:, :FEATURES] + 0.1, counts[:, FEATURES:]
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=1, keepdims=True)).T.astype(np.float32),
                         scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1))


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each word in each language, far down for languages that
    are not written in the word's script; 0 for words without letters."""
    sums = np.zeros((len(words.begins), len(model.languages)), np.float32)
    if not len(sums):
        return sums
    at = np.flatnonzero(words.features >= 0)
    inside = np.zeros(len(words.features) + 1, np.int32)
    inside[words.begins] += 1
    of_word = np.cumsum(inside[:-1])[at] - 1
    for k in range(len(model.languages)):
        sums[:, k] = np.bincount(of_word, model.trigrams[words.features[at], k], minlength=len(sums))
    fits = model.scripts.T[words.scripts]
    narrowed = (words.scripts >= 0) & fits.any(axis=1)
    sums[narrowed[:, None] & ~fits] -= 1000
    return sums - sums.max(axis=1, keepdims=True)


def best_paths(scores: np.ndarray, cuts: np.ndarray, penalty: float) -> np.ndarray:
    """The state of each word on its text's best path (Viterbi), all texts in step."""
    lengths = np.diff(cuts)
    order = np.argsort(-lengths, kind="stable")
    starts, longest = cuts[:-1][order], int(lengths.max(initial=0))
    live = len(lengths) - np.searchsorted(lengths[order][::-1], np.arange(longest), side="right")
    total = np.zeros((len(lengths), scores.shape[1]), np.float32)
    came_from = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step in range(longest):
        n = live[step]
        at, now = starts[:n] + step, total[:n]
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - penalty
        came_from[at] = np.where(switched > now, best[:, None], own)
        np.maximum(now, switched, out=now)
        now += scores[at]
    path, state = np.empty(len(scores), np.int16), total.argmax(axis=1).astype(np.int16)
    for step in range(longest - 1, -1, -1):
        n = live[step]
        at = starts[:n] + step
        path[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return path


SPANS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


def _label(texts: pa.Array, model: LanguageModel, tables, penalty: float) -> pa.Array:
    n, k, names = len(texts), len(model.languages), pa.array([*model.languages, UNKNOWN], pa.string())
    found = []
    # Characters take far more memory than words, so they are read in smaller parts.
    for part in packed.slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", most=READ_BYTES):
        words = read_words(part.column("text"), tables)
        base = np.repeat(words.text_starts[:-1], np.diff(words.cuts))
        found.append((np.diff(words.cuts), words.begins - base, words.ends - base, words.letters,
                      word_scores(words, model) if k else None))
    if not k or not sum(len(f[1]) for f in found):
        return pa.StructArray.from_arrays(
            [pa.array([UNKNOWN] * n, pa.string()), pa.array(np.zeros(n)), pa.array([[]] * n, SPANS)],
            names=["lang", "score", "spans"])
    counts, begins, ends, n_letters, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    cuts, of_text = np.append(0, np.cumsum(counts)), np.repeat(np.arange(n), counts)
    path = best_paths(scores, cuts, penalty)
    share = np.bincount(of_text * k + path, n_letters, minlength=n * k).reshape(n, k)
    letters = share.sum(axis=1)
    lang = np.where(letters > 0, share.argmax(axis=1), k)
    first = np.ones(len(path), bool)
    first[1:] = (path[1:] != path[:-1]) | (of_text[1:] != of_text[:-1])
    first &= letters[of_text] > 0
    at = np.flatnonzero(first)
    last = np.minimum(np.append(at[1:], len(path)), cuts[1:][of_text[at]]) - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(begins[at].astype(np.int32)), pa.array(ends[last].astype(np.int32)), names.take(pa.array(path[at]))],
        names=["begin", "end", "lang"])
    return pa.StructArray.from_arrays(
        [names.take(pa.array(lang)), pa.array(share.max(axis=1) / np.maximum(letters, 1)),
         pa.ListArray.from_arrays(pa.array(np.searchsorted(of_text[at], np.arange(n + 1)).astype(np.int32)), spans)],
        names=["lang", "score", "spans"])


def language_of(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """``struct<lang, score, spans>`` of a text column.

    ``spans`` lists the stretches of one language with their first character and
    end; ``lang`` is the language with most letters in them (a tie goes to the
    first name) and ``score`` its share of the letters.  A text without letters
    (null, empty, only numbers or signs) gets ``und``, 0 and no spans; so does
    every text if the model knows no language.
    """

    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = _character_tables()
        for texts in batches:
            parts = packed.slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", most=LABEL_BYTES)
            yield pa.concat_arrays([_label(p.column("text"), model, tables, penalty) for p in parts]
                                   or [_label(texts, model, tables, penalty)])

    kind = "struct<lang: string, score: double, spans: array<struct<begin: int, end: int, lang: string>>>"
    return F.arrow_udf(label, kind).asNondeterministic()(text)
