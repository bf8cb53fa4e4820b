"""Passages that stand in more than one place, removed byte by byte.

Every byte covered by a string of 400 bytes that also begins elsewhere goes.  The
search sorts suffixes and compares neighbours, but only those suffixes that every
such string is sure to contain: in each run of 185 positions the one whose next 16
bytes have the smallest hash, which depends on the string alone and not on what
surrounds it.

Suffixes whose first 216 bytes stand nowhere else are dropped by their hashes.  The
others are sorted where their text is read and sent on as front-coded runs: each
suffix only with what differs from the one before.  A loser tree merges the runs.
It keeps for every waiting suffix how much it shares with the last one taken, so no
byte known to be equal is compared again, and these shared lengths part the merged
order into groups of equal beginnings.  In a group, windows of 400 bytes around the
suffixes that are equal at the same distance are the repeated strings.

A beginning with very many different surroundings, such as a licence text in a third
of all documents, would crowd one task.  The strings around its suffixes are counted
by their hashes instead, which adds up before anything is sent on.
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
from gruppetto.llm.tables import broadcast_if_small
from gruppetto.session import materialize

cloudpickle.register_pickle_by_value(packed)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 400
#: Positions of which one is chosen, and bytes that decide on it.
RUN, SEED = 185, 16
#: What two equal strings surely share from the chosen position on.
SHARED = LENGTH - RUN + 1
#: Bytes searched for suffixes at once, suffixes merged in one task, about, and bytes
#: compared at once; every byte takes some hundred bytes of memory meanwhile.
SEARCHED_BYTES, BUCKET_SUFFIXES, COMPARED_BYTES = 1 << 20, 20_000, 1 << 20
#: Different surroundings of one beginning that are still merged in one task.
MERGED_PLACES = 2_000


def chosen_suffixes(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Text, chosen position, first and last string begin it was chosen for, and the hashes
    of its next SHARED bytes and of all these strings together; positions count from the
    beginning of their text."""
    data, offsets = packed.text_bytes(texts)
    lengths = np.diff(offsets)
    strings = np.maximum(lengths - LENGTH + 1, 0)
    if not strings.any():
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    sums, inverse = packed.prefix_sums(data)
    seeds = np.arange(len(data) - SEED + 1)
    # Smallest hash first, then the leftmost; the low 28 bits hold the position.
    marks = packed.span_hashes(sums, inverse, seeds, seeds + SEED) >> np.uint64(28) << np.uint64(28) | seeds.astype(np.uint64)
    padded = np.full(-(-len(marks) // RUN) * RUN, np.uint64(2**64 - 1))
    padded[:len(marks)] = marks
    blocks = padded.reshape(-1, RUN)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    owner = np.repeat(np.arange(len(texts)), strings)
    begins = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings - offsets[:-1], strings)
    chosen = (np.minimum(onward[begins], up_to[begins + RUN - 1]) & np.uint64((1 << 28) - 1)).astype(np.int64)
    new = np.append(True, (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1]))
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(owner)) - 1
    base = offsets[owner[at]]
    prefix = packed.span_hashes(sums, inverse, chosen[at], chosen[at] + SHARED)
    around = packed.span_hashes(sums, inverse, begins[at], begins[last] + LENGTH)
    around = packed.mix(around + (chosen[at] - begins[at]).astype(np.uint64))
    return (owner[at], chosen[at] - base, begins[at] - base, begins[last] - base, prefix.view(np.int64),
            around.view(np.int64))


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in packed.slices(batch, "text", most=SEARCHED_BYTES):
            owner, *columns = chosen_suffixes(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(owner)), *map(pa.array, columns)],
                                             names=["id", "suffix", "first", "last", "prefix", "around"])


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """What each of the sorted ``suffixes`` shares with the one before, and its rest."""
    shared = [0, *(common_length(a, b, 0) for a, b in zip(suffixes, suffixes[1:], strict=False))][:len(suffixes)]
    return shared, [s[n:] for s, n in zip(suffixes, shared, strict=True)]


def common_length(a: bytes, b: bytes, known: int) -> int:
    """Length of the common beginning of ``a`` and ``b``, of which ``known`` bytes are known."""
    end, step = min(len(a), len(b)), 32
    while known < end:
        stop = min(known + step, end)
        if a[known:stop] != b[known:stop]:
            differ = int.from_bytes(a[known:stop]) ^ int.from_bytes(b[known:stop])
            return stop - (differ.bit_length() + 7) // 8
        known, step = stop, 2 * step
    return end


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded sorted runs: yields run, index in it, and what the suffix shares
    with the one yielded before.

    Each player is the next suffix of a run, with what it shares with the last winner.
    Of two, the one that shares more comes first; only if both share equally much are
    bytes compared, from there on, and the loser remembers what it shares with the winner.
    """
    size = 1
    while size < len(runs):
        size *= 2
    text: list[bytes | None] = [r[1][0] if r[1] else None for r in runs] + [None] * (size - len(runs))
    shared, index = [0] * size, [0] * size

    def first_of(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser; used-up runs lose."""
        if text[a] is None or text[b] is None:
            return (b, a) if text[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = common_length(text[a], text[b], shared[a])
        if text[a][n:n + 1] > text[b][n:n + 1]:
            a, b = b, a
        shared[b] = n
        return a, b

    losers, winners = [0] * size, [*[0] * size, *range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = first_of(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while text[best] is not None:
        yield best, index[best], shared[best]
        index[best] += 1
        known, rests = runs[best]
        if index[best] < len(rests):
            shared[best] = known[index[best]]
            text[best] = text[best][:shared[best]] + rests[index[best]]
        else:
            text[best] = None
        node = (best + size) // 2
        while node:
            best, losers[node] = first_of(best, losers[node])
            node //= 2


RUN_SCHEMA = "bucket bigint, ids array<{0}>, firsts array<int>, before binary, befores array<int>, " \
             "shared array<int>, rest binary, rests array<int>"


def _sorted_runs(batches: Iterator[pa.RecordBatch], buckets: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A front-coded run for each bucket from each slice of texts, with the bytes that
    precede every suffix."""
    for batch in batches:
        for part in packed.slices(batch, "text"):
            dealt: dict[int, list] = {}
            for name, text, found in zip(*(part.column(c).to_pylist() for c in ("id", "text", "suffixes")), strict=True):
                text = text.encode()
                for s in found:
                    dealt.setdefault(s["prefix"] % buckets, []).append(
                        (text[s["suffix"]:s["last"] + LENGTH], text[s["first"]:s["suffix"]], name, s["first"]))
            rows = []
            for bucket, run in dealt.items():
                run.sort(key=lambda x: x[0])
                shared, rests = front_code([x[0] for x in run])
                rows.append({"bucket": bucket, "ids": [x[2] for x in run], "firsts": [x[3] for x in run],
                             "before": b"".join(x[1] for x in run), "befores": [len(x[1]) for x in run],
                             "shared": shared, "rest": b"".join(rests), "rests": [len(x) for x in rests]})
            yield pa.RecordBatch.from_pylist(rows, schema)


def _cut(data: bytes, lengths: list[int]) -> list[bytes]:
    ends = np.cumsum(lengths).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _repeated_in(group_of: list[int], before: list[bytes], suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """First and last repeated string of each member, counted from its first byte (-1: none)."""
    data = np.frombuffer(b"".join(x for pair in zip(before, suffixes, strict=True) for x in pair), np.uint8)
    ahead = np.array([len(x) for x in before])
    lengths = ahead + np.array([len(x) for x in suffixes])
    strings = lengths - LENGTH + 1
    member = np.repeat(np.arange(len(lengths)), strings)
    place = np.arange(len(member)) - np.repeat(np.cumsum(strings) - strings, strings)
    begins = place + np.repeat(np.cumsum(lengths) - lengths, strings)
    sums, inverse = packed.prefix_sums(data)
    keys = packed.span_hashes(sums, inverse, begins, begins + LENGTH)
    where = np.array(group_of, np.uint64)[member] * np.uint64(1024) + (ahead[member] - place).astype(np.uint64)
    keys = packed.mix(keys + packed.mix(where))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    first, last = np.full(len(lengths), LENGTH), np.full(len(lengths), -1)
    np.minimum.at(first, member[again], place[again])
    np.maximum.at(last, member[again], place[again])
    return first, last


def _merge_bucket(table: pa.Table) -> pa.Table:
    """Repeated stretches of the texts, from all runs of a bucket."""
    columns = {c: table[c].to_pylist() for c in table.column_names}
    runs = [(s, _cut(r, n)) for s, r, n in zip(columns["shared"], columns["rest"], columns["rests"], strict=True)]
    befores = [_cut(b, n) for b, n in zip(columns["before"], columns["befores"], strict=True)]
    ids, begins, ends = [], [], []
    group, waiting, size, current = 0, [], 0, [b""] * len(runs)

    def compare() -> None:
        first, last = _repeated_in([w[0] for w in waiting], [w[1] for w in waiting], [w[2] for w in waiting])
        for k in np.flatnonzero(last >= 0).tolist():
            _, _, _, run, i = waiting[k]
            ids.append(columns["ids"][run][i])
            begins.append(columns["firsts"][run][i] + int(first[k]))
            ends.append(columns["firsts"][run][i] + int(last[k]) + LENGTH)

    for run, i, shared in merge_runs(runs):
        if shared < SHARED:
            group += 1
            if size > COMPARED_BYTES:
                compare()
                waiting, size = [], 0
        current[run] = current[run][:runs[run][0][i]] + runs[run][1][i]
        waiting.append((group, befores[run][i], current[run], run, i))
        size += len(befores[run][i]) + len(current[run])
    if waiting:
        compare()
    return pa.table({"id": pa.array(ids, table.schema.field("ids").type.value_type),
                     "begin": pa.array(begins, pa.int32()), "end": pa.array(ends, pa.int32())})


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each suffix, the hashes of all strings it was chosen for, from ``first`` on."""
    for batch in batches:
        for part in packed.slices(batch, "text", most=SEARCHED_BYTES):
            data, offsets = packed.text_bytes(part.column("text"))
            found = part.column("suffixes")
            owner = np.repeat(np.arange(part.num_rows), pa.compute.list_value_length(found).to_numpy())
            first, last = (pa.compute.struct_field(found.flatten(), c).to_numpy() for c in ("first", "last"))
            ends = np.cumsum(last - first + 1)
            begins = np.arange(ends[-1]) + np.repeat(offsets[owner] + last + 1 - ends, last - first + 1)
            hashes = packed.span_hashes(*packed.prefix_sums(data), begins, begins + LENGTH)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(owner)), pa.array(first), pa.ListArray.from_arrays(
                    pa.array(np.append(0, ends).astype(np.int32)), pa.array(hashes.view(np.int64)))],
                names=["id", "first", "strings"])


def _counted_stretches(texts: DataFrame, places: DataFrame) -> DataFrame:
    """``(id, begin, end)`` around those ``places`` where strings stand elsewhere too."""
    id_type = texts.schema["id"].dataType.simpleString()
    held = materialize(_by_text(places))
    strings = materialize(texts.join(broadcast_if_small(held.select("id")), "id", "left_semi").join(held, "id").mapInArrow(
        _strings, f"id {id_type}, first bigint, strings array<bigint>"))
    again = materialize(strings.select(F.explode("strings").alias("string")).groupBy("string").count()
                        .where("count > 1").select("string"))
    # All strings of a place share its suffix's beginning, so they leave no gap.
    return (strings.select("id", "first", F.posexplode("strings").alias("at", "string"))
            .join(broadcast_if_small(again), "string", "left_semi")
            .groupBy("id", "first").agg(F.min("at").alias("least"), F.max("at").alias("most"))
            .select("id", F.expr("int(first + least)").alias("begin"), F.expr(f"int(first + most + {LENGTH})").alias("end")))


def _by_text(places: DataFrame) -> DataFrame:
    return places.select("one.*", "prefix").groupBy("id").agg(
        F.collect_list(F.struct("suffix", "first", "last", "prefix")).alias("suffixes"))


def merged_and_counted(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places whose beginning stands in few different surroundings, and in very many;
    those whose beginning has no other surroundings are in neither."""
    often = materialize(places.groupBy("prefix").count().where("count > 1"))
    crowded = broadcast_if_small(often.where(F.col("count") > MERGED_PLACES).select("prefix"))
    few = often.where(F.col("count") <= MERGED_PLACES)
    return (places.join(crowded, "prefix", "left_anti").join(few, "prefix", "left_semi"),
            places.join(crowded, "prefix", "left_semi"))


def _found_again(suffixes: DataFrame, places: DataFrame) -> DataFrame:
    """The ``suffixes`` that stand at one of ``places``.  Those of a passage that very many
    documents share are found where they lie, so that no task gets them all."""
    keys = ["prefix", "around"]
    hot = broadcast_if_small(places.where(F.col("n") > MERGED_PLACES).select(keys))
    rest = places.where(F.col("n") <= MERGED_PLACES).select(keys)
    return suffixes.join(hot, keys, "left_semi").union(
        suffixes.join(hot, keys, "left_anti").join(rest, keys, "left_semi"))


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """``(id, begin, end)``: stretches of ``texts (id, text)`` covered by repeated strings.

    Ids and texts must be distinct.  Stretches of one text may overlap.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    suffixes = materialize(texts.where(F.octet_length("text") >= LENGTH).mapInArrow(
        _suffixes, f"id {id_type}, suffix bigint, first bigint, last bigint, prefix bigint, around bigint"))
    # Where all strings around a suffix stand elsewhere in the same way, all are repeated;
    # one of these places stands for the others when suffixes are compared.
    places = materialize(suffixes.groupBy("prefix", "around").agg(
        F.min(F.struct("id", "first", "last", "suffix")).alias("one"), F.count("*").alias("n")))
    whole = _found_again(suffixes, places.where("n > 1")).select(
        "id", F.col("first").cast("int").alias("begin"), (F.col("last") + LENGTH).cast("int").alias("end"))
    merged, counted = merged_and_counted(places)
    held = materialize(_by_text(merged))
    total = held.agg(F.sum(F.size("suffixes"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_SUFFIXES))
    ids = broadcast_if_small(held.select("id"))
    kind = RUN_SCHEMA.format(id_type)
    schema = texts.sparkSession.createDataFrame([], kind).toArrow().schema
    return (texts.join(ids, "id", "left_semi").join(held, "id")
            .mapInArrow(lambda b: _sorted_runs(b, buckets, schema), kind)
            .groupBy("bucket").applyInArrow(_merge_bucket, f"id {id_type}, begin int, end int")
            .union(_counted_stretches(texts, counted)).union(whole))


def _without(text: Column, stretches: Column) -> Column:
    """``struct<n_bytes, n_removed, n_spans, kept>`` of a text and its repeated stretches."""
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            rows = []
            for text, spans in zip(texts.to_pylist(), found.to_pylist(), strict=True):
                text = (text or "").encode()
                kept, end, n_spans = [], 0, 0
                for span in sorted(spans or [], key=lambda s: s["begin"]):
                    stop = len(text) if span["end"] is None else span["end"]
                    if span["begin"] > end or not n_spans:
                        kept.append(text[end:span["begin"]])
                        n_spans += 1
                    end = max(end, stop)
                kept = b"".join([*kept, text[end:]])
                rows.append((len(text), len(text) - len(kept), n_spans, kept))
            n_bytes, n_removed, n_spans, kept = zip(*rows, strict=True) if rows else ([],) * 4
            yield pa.StructArray.from_arrays(
                [pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()),
                 pa.array(kept, pa.binary())], names=["n_bytes", "n_removed", "n_spans", "kept"])

    kind = "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>"
    return F.arrow_udf(cut, kind).asNondeterministic()(text, stretches)


def remove_repeated(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, n_bytes, n_removed, n_spans, kept)`` of every document.

    ``kept`` are the UTF-8 bytes left after every string of 400 bytes that begins
    anywhere else too is taken out, and ``n_spans`` the number of stretches taken.  Texts that
    stand in several rows go as a whole if they have 400 bytes; one of them stands for
    all in the search.  Null texts are empty.  Ids must be distinct and not null.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    digests = materialize(texts.where(F.octet_length("text") >= LENGTH).select("id", F.md5("text").alias("digest")))
    copies = digests.groupBy("digest").agg(F.min("id").alias("one"), F.count("*").alias("n")).where("n > 1")
    copied = materialize(digests.join(copies, "digest").select("id", "one"))
    others = broadcast_if_small(materialize(copied.where("id <> one").select("id")))
    found = repeated_stretches(texts.join(others, "id", "left_anti"))
    whole = copied.select("id", F.lit(0).alias("begin"), F.lit(None).cast("int").alias("end"))
    spans = materialize(found.union(whole).groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    # The spans grow with the corpus, so they are never sent to every executor.
    return (texts.join(spans.hint("shuffle_hash"), "id", "left")
            .select(F.col("id").alias(id_column), _without(F.col("text"), F.col("spans")).alias("of"))
            .select(id_column, "of.*"))
