"""Good and bad texts by the votes of many rough rules.

No rule is right about every text, so none decides alone.  Each votes for good or
bad or abstains; expectation-maximisation over all texts finds how far each can
be trusted, and a text stays if it is then more likely good than bad.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gruppetto.llm import packed
from gruppetto.session import materialize

cloudpickle.register_pickle_by_value(packed)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_letters", "n_capitals", "n_shouts", "n_closed_lines", "n_marked_words"]

#: What makes each rule vote for bad, and what for good; else it abstains.  Most rules
#: know one fault each, so that a text without that fault is no better for it, and
#: each kind of bad text has faults that several rules know.
RULES = {
    "symbols": ("n_symbols >= 0.1 * n_words", "false"),
    "words with symbols": ("n_marked_words >= 0.1 * n_words", "false"),
    "repeated lines": ("n_dup_lines >= 0.3 * n_lines", "false"),
    "repeated phrases": ("n_repeat_words >= 0.3 * n_words", "false"),
    "capitals": ("n_capitals >= 0.3 * n_letters", "false"),
    "exclamation marks": ("n_shouts >= 0.2 * n_words", "false"),
    "word length": ("word_chars < 4 * n_words or word_chars > 9 * n_words", "false"),
    "sentences": ("n_closed_lines < 0.4 * n_lines", "n_closed_lines >= 0.8 * n_lines"),
    "letters": ("n_letters < 0.84 * word_chars", "n_letters >= 0.92 * word_chars"),
}


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


SYMBOLS, CLOSING = _table("#*$%&|<>"), _table(".!?:;\"'")
CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = CAPITALS | _table("abcdefghijklmnopqrstuvwxyz")
LETTERS[0xC3:0xF5] = True  # first bytes of letters beyond ASCII, near enough


def _repeated(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether each hash stands in its text more than once."""
    keys = (texts.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of each text of a batch."""
    data, offsets = packed.text_bytes(texts)
    begins, ends, cuts = packed.word_spans(data, offsets)
    sums, inverse = packed.prefix_sums(data)

    def total(marks: np.ndarray) -> np.ndarray:
        so_far = np.append(0, np.cumsum(marks))
        return so_far[offsets[1:]] - so_far[offsets[:-1]]

    words = packed.span_hashes(sums, inverse, begins, ends)
    of_word = np.repeat(np.arange(len(texts)), np.diff(cuts))
    at = np.flatnonzero(np.arange(len(words)) + 3 <= cuts[1:][of_word])
    joined = packed.mix(words[at] * np.uint64(3) + packed.mix(words[at + 1] * np.uint64(5) + packed.mix(words[at + 2])))
    again, in_repeat = at[_repeated(joined, of_word[at])], np.zeros(len(words), bool)
    for k in range(3):
        in_repeat[again + k] = True

    # Lines end at a line feed or with the text; those without a word don't count.
    breaks = np.flatnonzero(data == 10)
    first, last = np.sort(np.append(offsets[:-1], breaks + 1)), np.sort(np.append(breaks, offsets[1:]))
    of_line = np.repeat(np.arange(len(texts)), 1 + np.diff(np.searchsorted(breaks, offsets)))
    words_before = np.searchsorted(begins, np.stack([first, last]))
    held = words_before[0] < words_before[1]
    first, last, of_line = first[held], last[held], of_line[held]
    keys, copies = packed.counted(packed.span_hashes(sums, inverse, first, last), of_line)
    closed = CLOSING[data[ends[words_before[1][held] - 1] - 1]]

    symbols = SYMBOLS[data]
    so_far = np.append(0, np.cumsum(symbols))
    marked = so_far[ends] > so_far[begins]

    def per_text(of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(of, weights, minlength=len(texts)).astype(np.int64)

    return {
        "n_words": np.diff(cuts), "word_chars": total(~packed.SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": total(symbols),
        "n_dup_lines": per_text((keys >> np.uint64(48)).astype(np.int64), copies - 1),
        "n_repeat_words": per_text(of_word[in_repeat]), "n_lines": per_text(of_line),
        "n_letters": total(LETTERS[data]), "n_capitals": total(CAPITALS[data]), "n_shouts": total(data == ord("!")),
        "n_closed_lines": per_text(of_line[closed]), "n_marked_words": per_text(of_word[marked]),
    }


def text_counts(text: Column) -> Column:
    """A struct of the COUNTS of a text column (null or empty: all 0)."""
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [count_texts(p.column("text")) for p in packed.slices(
                pa.RecordBatch.from_arrays([batch], names=["text"]), "text")]
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([p[c] for p in parts] or [np.zeros(0)]).astype(np.int64)) for c in COUNTS],
                names=COUNTS)

    return F.arrow_udf(count, "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">").asNondeterministic()(text)


def votes() -> Column:
    """The votes of all RULES as text, one character each: + good, - bad, 0 abstains.
    Every rule abstains on a text without words."""
    return F.concat(*[F.expr(f"case when n_words = 0 then '0' when {bad} then '-' when {good} then '+' else '0' end")
                      for bad, good in RULES.values()])


def quality_of_votes(patterns: list[str], counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text with each pattern of votes is good.

    A rule's accuracy is how often it is right when it votes.  Every accuracy starts
    at 0.9; then, in turns, the accuracies give each pattern's probability and the
    probabilities the accuracies.  A pattern without votes gets the share of good texts.
    """
    cast = np.array([["-0+".index(v) - 1 for v in p] for p in patterns]).reshape(len(patterns), -1)
    accuracy, share = np.full(cast.shape[1], 0.9), 0.8
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + cast @ np.log(accuracy / (1 - accuracy))
        good = 1 / (1 + np.exp(-odds))
        right = np.where(cast > 0, good[:, None], 1 - good[:, None]) * (cast != 0)
        # As if each rule had been right nine times in ten before, and so for the share.
        accuracy = (counts @ right + 9) / (counts @ (cast != 0) + 10)
        accuracy = np.clip(accuracy, 0.55, 0.99)
        share = np.clip((counts @ good + 8) / (counts.sum() + 10), 0.5, 0.95)
    return good


def judge_quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` with the COUNTS, ``base_failed``, ``votes``, ``quality`` (the
    probability of being good) and ``kept``, one row for each document.

    A text of under 50 words, or with over half of its words in repeated phrases,
    fails whatever the votes.  The driver sees the number of texts for each pattern
    of votes only, at most 3 to the power of the number of rules.
    """
    counted = materialize(documents.select(F.col(id_column).alias("id"), text_counts(F.col(text_column)).alias("of"))
                          .select("id", "of.*").withColumn("votes", votes()))
    seen = counted.where("n_words > 0").groupBy("votes").count().collect()
    patterns = [row["votes"] for row in seen]
    quality = quality_of_votes(patterns, np.array([row["count"] for row in seen])) if seen else []
    judged = documents.sparkSession.createDataFrame(
        [(p, float(q)) for p, q in zip(patterns, quality, strict=True)], "votes string, quality double")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (counted.join(F.broadcast(judged), "votes", "left").withColumn("quality", F.coalesce("quality", F.lit(0.0)))
            .select(F.col("id").alias(id_column), *COUNTS[:5], failed.alias("base_failed"),
                    (~failed & (F.col("quality") >= 0.5)).alias("kept"), "votes", "quality", *COUNTS[5:]))
