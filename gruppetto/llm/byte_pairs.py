"""Byte-pair encoding with a ready vocabulary, and back.

Reads the JSON file of a byte-level tokenizer.  A text is split at special
tokens and then into pieces (words with the space before them, numbers, signs,
white space).  Each piece starts as bytes, and the adjacent pair of lowest rank
is merged, the leftmost first, until no pair has a rank.

A segment tree over the pairs' ranks finds that pair: its leaves hold rank and
place of the pair that begins at each token, every node the smaller of its two
children, so the root names the next merge, and a merge changes three leaves
and the nodes above them.  Many short pieces go through their merges in step, a long one on its own.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from gruppetto.llm import packed

cloudpickle.register_pickle_by_value(packed)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How byte-level vocabularies split text into pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text split at once, pieces a task remembers with their ids, and tree
#: leaves it works on at once.
PIECE_BYTES, REMEMBERED, LEAVES = 1 << 20, 100_000, 1 << 15
#: Bytes from which a piece is merged on its own.
LONG_PIECE = 1 << 11

#: First and last letters and numbers that came with Unicode 16, the latest version that byte-level
#: tokenizers know.
UNICODE_16 = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D40, 0x10D65),
    (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E),
    (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x116D0, 0x116E3),
    (0x11BC0, 0x11BE0), (0x11BF0, 0x11BF9), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16130, 0x16139),
    (0x16D40, 0x16D6C), (0x16D70, 0x16D79), (0x18CFF, 0x18CFF), (0x1CCF0, 0x1CCF9), (0x1E5D0, 0x1E5ED),
    (0x1E5F0, 0x1E5FA),
]

NO_PAIR = np.int64(1) << np.int64(62)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level vocabulary: the bytes of every token, the id of each single
    byte, the pairs that merge (left id * size + right id, sorted) with their
    ranks, the id that each rank makes, the ids of special tokens, and a pattern for letters and
    numbers that are too new to count as such."""

    token_bytes: list[bytes]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]
    too_new: str


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the file, and the byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _too_new() -> str:
    """Pattern of the characters that only later versions of Unicode call letters or numbers."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    late = [ord(c) for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"]
    late = [c for c in late if not any(first <= c <= last for first, last in UNICODE_16)]
    firsts = [c for c, before in zip(late, [-1, *late]) if c != before + 1]
    lasts = [c for c, after in zip(late, [*late[1:], -1]) if c != after - 1]
    return "[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(firsts, lasts)) + "]" if late else r"(?!)"


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        data = json.load(file)
    model, before = data["model"], data["pre_tokenizer"]
    if model["type"] != "BPE" or before["type"] != "ByteLevel" or before["add_prefix_space"] or data["normalizer"]:
        raise ValueError("only plain byte-level BPE vocabularies are supported")
    letters, ids = _byte_letters(), model["vocab"]
    special = {x["content"]: x["id"] for x in data["added_tokens"]}
    size = max([*ids.values(), *special.values()]) + 1
    token_bytes = [b""] * size
    for token, i in ids.items():
        token_bytes[i] = bytes(letters[c] for c in token)
    for token, i in special.items():
        token_bytes[i] = token.encode()
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    pairs = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    byte_ids = np.zeros(256, np.int64)
    for letter, byte in letters.items():
        byte_ids[byte] = ids[letter]
    return Vocabulary(token_bytes, byte_ids, pairs[order], order, np.array([ids[a + b] for a, b in merges]), special,
                      _too_new())


def _pair_keys(left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int, known: Vocabulary) -> np.ndarray:
    """Rank and place of each pair as one number; NO_PAIR where it never merges
    or there is no token on its right (-1)."""
    pair = left * len(known.token_bytes) + right
    at = np.minimum(np.searchsorted(known.pairs, pair), len(known.pairs) - 1)
    return np.where((known.pairs[at] == pair) & (right >= 0), known.ranks[at] * width + place, NO_PAIR)


def merge_pieces(pieces: list[bytes], known: Vocabulary) -> list[bytes]:
    """Token ids of each piece as little-endian unsigned 32-bit integers."""
    done: list[bytes] = [b""] * len(pieces)
    lengths = np.array([len(p) for p in pieces])
    long = np.flatnonzero(lengths >= LONG_PIECE).tolist()
    if long:
        merges = {pair: (rank, token) for pair, rank, token in zip(
            known.pairs.tolist(), known.ranks.tolist(), known.merged[known.ranks].tolist())}
        for i in long:
            done[i] = np.array(_merge_alone(pieces[i], merges, known), "<u4").tobytes()
    widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
    for width in np.unique(widths).tolist():
        of_width = np.flatnonzero((widths == width) & (lengths < LONG_PIECE))
        for start in range(0, len(of_width), max(1, LEAVES // width)):
            at = of_width[start:start + max(1, LEAVES // width)]
            tokens = _merge_in_step([pieces[i] for i in at], width, known)
            held = tokens >= 0
            ids, ends = tokens[held].astype("<u4").tobytes(), np.cumsum(held.sum(axis=1)) * 4
            for i, first, end in zip(at.tolist(), [0, *ends.tolist()], ends.tolist(), strict=False):
                done[i] = ids[first:end]
    return done


def _merge_alone(piece: bytes, merges: dict[int, tuple[int, int]], known: Vocabulary) -> list[int]:
    """Tokens of one piece.  A node that stays the same leaves all nodes above it as they are."""
    n, size = len(piece), len(known.token_bytes)
    width, none = 1 << (n - 1).bit_length(), (int(NO_PAIR), 0)
    tokens = [*known.byte_ids[np.frombuffer(piece, np.uint8)].tolist(), -1]
    after, before = [*range(1, n + 1), n], [*range(-1, n)]

    def key(left: int) -> int:
        right = tokens[after[left]]
        rank = merges.get(tokens[left] * size + right, none)[0] if right >= 0 else none[0]
        return rank * width + left if rank < none[0] else none[0]

    tree = [none[0]] * width + [key(i) for i in range(n)] + [none[0]] * (width - n)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(leaf: int, value: int) -> None:
        node = leaf + width
        tree[node] = value
        while node > 1:
            smaller = min(value, tree[node ^ 1])
            node >>= 1
            if tree[node] == smaller:
                return
            tree[node] = value = smaller

    while (least := tree[1]) < none[0]:
        left = least % width
        right = after[left]
        tokens[left] = merges[tokens[left] * size + tokens[right]][1]
        tokens[right] = -1
        after[left] = beyond = after[right]
        before[beyond] = left
        put(right, none[0])
        put(left, key(left))
        if left:
            put(before[left], key(before[left]))
    return [t for t in tokens if t >= 0]


def _merge_in_step(pieces: list[bytes], width: int, known: Vocabulary) -> np.ndarray:
    """Tokens of each piece, one row for each; places whose token went into
    another one are -1.  ``width`` is a power of two and no piece is longer."""
    raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
    lengths = np.array([len(p) for p in pieces])
    place = np.arange(width)
    tokens = np.where(place < lengths[:, None], known.byte_ids[raw], -1)
    # One spare column, so that the ends have neighbours, which are never merged.
    tokens = np.hstack([tokens, np.full((len(pieces), 1), -1)])
    after = np.tile(np.minimum(place + 1, width), (len(pieces), 1))
    before = np.tile(np.append(place - 1, width - 1), (len(pieces), 1))
    tree = np.full((len(pieces), 2 * width), NO_PAIR)
    tree[:, width:] = np.where(tokens[:, :-1] >= 0,
                               _pair_keys(tokens[:, :-1], tokens[:, 1:], place, width, known), NO_PAIR)
    level = width
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2
    rows = np.arange(len(pieces))

    def put(rows: np.ndarray, leaf: np.ndarray, key: np.ndarray) -> None:
        node = leaf + width
        tree[rows, node] = key
        while node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    while len(rows := rows[tree[rows, 1] < NO_PAIR]):
        rank, left = np.divmod(tree[rows, 1], width)
        right = after[rows, left]
        beyond = after[rows, right]
        tokens[rows, left] = known.merged[rank]
        tokens[rows, right] = -1
        after[rows, left] = beyond
        before[rows, beyond] = left
        put(rows, right, NO_PAIR)
        put(rows, left, _pair_keys(tokens[rows, left], tokens[rows, beyond], left, width, known))
        inner = left > 0
        at, end = rows[inner], left[inner]
        if len(at):
            start = before[at, end]
            put(at, start, _pair_keys(tokens[at, start], tokens[at, end], start, width, known))
    return tokens[:, :-1]


def _splitter(known: Vocabulary) -> Callable[[str], list[str]]:
    pattern, too_new = regex.compile(PIECES), regex.compile(known.too_new)

    def pieces_of(text: str) -> list[str]:
        if text.isascii() or not too_new.search(text):
            return pattern.findall(text)
        return [text[m.start():m.end()] for m in pattern.finditer(too_new.sub("§", text))]

    return pieces_of


def _encoded(batches: Iterator[pa.Array], known: Vocabulary) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Texts in runs, and their token ids."""
    pieces_of = _splitter(known)
    parts_of = regex.compile("(" + "|".join(map(regex.escape, sorted(known.special, key=len, reverse=True)))
                             + ")").split if known.special else lambda text: [text]
    specials = {token: np.array([i], "<u4").tobytes() for token, i in known.special.items()}
    ids = dict(specials)
    for texts in batches:
        for part in packed.slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", most=PIECE_BYTES):
            split = []
            for text in part.column("text").to_pylist():
                parts = parts_of(text or "")
                pieces = pieces_of(parts[0])
                for token, rest in zip(parts[1::2], parts[2::2], strict=True):
                    pieces.append(token)
                    pieces += pieces_of(rest)
                split.append(pieces)
            if len(ids) > REMEMBERED:
                ids = dict(specials)
            new = list(set().union(*split).difference(ids))
            ids.update(zip(new, merge_pieces([p.encode() for p in new], known), strict=True))
            yield part.column("text"), pa.array([b"".join(map(ids.__getitem__, pieces)) for pieces in split], pa.binary())


def _decoder(known: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    lengths = np.array([len(t) for t in known.token_bytes])
    begins = np.cumsum(lengths) - lengths
    all_bytes = np.frombuffer(b"".join(known.token_bytes), np.uint8)

    def text_of(tokens: bytes) -> str:
        at = np.frombuffer(tokens, "<u4")
        sizes = lengths[at]
        shift = np.repeat(begins[at] - (np.cumsum(sizes) - sizes), sizes)
        return all_bytes[np.arange(len(shift)) + shift].tobytes().decode("utf-8", "replace")

    return lambda ids: pa.array([None if x is None else text_of(x) for x in ids.to_pylist()], pa.string())


def encode(text: Column, known: Vocabulary) -> Column:
    """Token ids of a text column as binary, little-endian unsigned 32-bit integers
    one after the other (null: no ids).  Special tokens that stand in a text
    become their own ids."""
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (ids for _, ids in _encoded(batches, known))

    return F.arrow_udf(encode_batches, "binary").asNondeterministic()(text)


def decode(ids: Column, known: Vocabulary) -> Column:
    """The text of token ids that ``encode`` made (null: null)."""
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_of = _decoder(known)
        for batch in batches:
            for part in packed.slices(pa.RecordBatch.from_arrays([batch], names=["ids"]), "ids"):
                yield text_of(part.column("ids"))

    return F.arrow_udf(decode_batches, "string").asNondeterministic()(ids)


def encode_and_decode(text: Column, known: Vocabulary) -> Column:
    """``struct<ids, decoded>``: what ``encode`` makes of a text and what ``decode`` makes
    of that, in one pass, so that a task needs only one Python worker."""
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_of = _decoder(known)
        for _, ids in _encoded(batches, known):
            yield pa.StructArray.from_arrays([ids, text_of(ids)], names=["ids", "decoded"])

    return F.arrow_udf(both, "struct<ids: binary, decoded: string>").asNondeterministic()(text)


def encode_and_check(text: Column, known: Vocabulary) -> Column:
    """``struct<ids, decodes>``: what ``encode`` makes of a text, and whether it decodes to the very
    text, found without handing the decoded text back."""
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_of = _decoder(known)
        for texts, ids in _encoded(batches, known):
            same = pc.equal(text_of(ids), texts.fill_null("").cast(pa.string()))
            yield pa.StructArray.from_arrays([ids, same], names=["ids", "decodes"])

    return F.arrow_udf(both, "struct<ids: binary, decodes: boolean>").asNondeterministic()(text)
