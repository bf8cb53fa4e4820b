"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Codebooks are learned by repeated assignment.  Between assignments every part keeps its few
closest entries with a lower bound on the distance to each, in order, and one outer bound that
holds for all other entries.  When the entries move, the bounds shrink by how far they moved.  An
entry whose bound still exceeds the distance to the closest one can't be nearer; only the others
are measured again, in whole numbers, so bounds save work but never decide a result.  Every
block of vectors keeps as many entries as nearly all of its parts last had to look at.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gruppetto.llm.tables import broadcast_if_small
from gruppetto.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: A component becomes this many times its value, rounded down, and must stay below LARGEST.
SCALE, LARGEST = 256, 1 << 26
#: Vectors worked on at once, entries with bounds of their own after the first assignment,
#: and the share of parts that the kept entries should suffice for later.
BLOCK_ROWS, CLOSEST, SUFFICES = 8_192, 6, 0.99
#: Roots are rounded by more than their error.
DOWN, UP = 1 - 1e-9, 1 + 1e-9


def short_bounds(lower: np.ndarray) -> np.ndarray:
    """Bounds in two bytes each, never above the given ones."""
    lower = np.clip(lower, 0, 60_000)
    short = lower.astype(np.float16)
    return np.where(short > lower, np.nextafter(short, np.float16(-1)), short)


def all_measured(points: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` closest entries of each point in order, of equally close ones the first in the
    codebook first; lower bounds on their distances, with the outer bound at the end; and the exact
    squared distance to the closest."""
    squared = sum((points[:, k, None] - entries[:, k]) ** 2 for k in range(points.shape[1]))
    ranked = squared * len(entries) + np.arange(len(entries))
    if keep + 1 < len(entries):
        ranked = np.partition(ranked, keep, axis=1)[:, :keep + 1]
    squared, closest = np.divmod(np.sort(ranked, axis=1), len(entries))
    lower = np.full((len(points), keep + 1), np.inf)  # nothing lies beyond a codebook that is kept whole
    lower[:, :squared.shape[1]] = np.sqrt(squared) * DOWN
    return closest[:, :keep].astype(np.uint8), short_bounds(lower), squared[:, 0]


def uncertain_measured(points: np.ndarray, entries: np.ndarray, moves: np.ndarray, closest: np.ndarray,
                       bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What ``all_measured`` gives, after the entries moved by ``moves``, from what was known
    before; and how many of its closest entries each point had to look at."""
    keep = closest.shape[1]
    lower = bounds.astype(float)
    lower[:, :keep] -= moves[closest]
    lower[:, keep] -= moves.max()
    best = np.full(len(points), np.iinfo(np.int64).max)
    nearest, looked_at = np.zeros(len(points), np.int64), np.ones(len(points), np.int64)
    for k in range(keep):
        at = np.flatnonzero(lower[:, k] <= np.sqrt(best) * UP)
        entry = closest[at, k].astype(np.int64)
        exact = ((points[at] - entries[entry]) ** 2).sum(1)
        lower[at, k], looked_at[at] = np.sqrt(exact) * DOWN, k + 1
        nearer = (exact < best[at]) | ((exact == best[at]) & (entry < nearest[at]))
        best[at[nearer]], nearest[at[nearer]] = exact[nearer], entry[nearer]
    order = np.where(closest == nearest[:, None], -np.inf, lower[:, :keep]).argsort(1)
    closest = np.take_along_axis(closest, order, 1)
    lower[:, :keep] = np.take_along_axis(lower[:, :keep], order, 1)
    bounds = short_bounds(lower)
    beyond = np.flatnonzero(lower[:, keep] <= np.sqrt(best) * UP)
    closest[beyond], bounds[beyond], best[beyond] = all_measured(points[beyond], entries, keep)
    looked_at[beyond] = keep + 1
    return closest, bounds, best, looked_at


def _block(ids: pa.Array, labels: pa.Array, vectors: np.ndarray, closest: np.ndarray,
           bounds: np.ndarray) -> pa.RecordBatch:
    ends = pa.array([0, len(ids)], pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(ends, ids), pa.ListArray.from_arrays(ends, labels),
         *(pa.array([x.tobytes()], pa.binary()) for x in (vectors, closest, bounds))],
        names=["ids", "labels", "vectors", "closest", "bounds"])


def _points(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers by part, vector and place within the part."""
    return vectors.reshape(len(vectors), PARTS, -1).transpose(1, 0, 2).astype(np.int64)


def whole_numbers(column: pa.Array) -> np.ndarray:
    """Components of equally long vectors, scaled and rounded down."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    if np.abs(values).max(initial=0) >= LARGEST:
        raise ValueError(f"a component of {LARGEST // SCALE} or more in size is too large for exact distances")
    kind = np.int16 if np.abs(values).max(initial=0) < 1 << 15 else np.int32
    return values.astype(kind).reshape(len(column), -1)


def _first_assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    keep = min(CLOSEST, books.shape[1])
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            vectors = whole_numbers(part.column("vector"))
            found = [all_measured(p, book, keep) for p, book in zip(_points(vectors), books, strict=True)]
            closest, bounds, _ = map(np.stack, zip(*found, strict=True))
            yield _block(part.column("id"), part.column("label"), vectors, closest, bounds)


def _read(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Ids, labels, whole numbers, closest entries and bounds of each stored block."""
    for k in range(batch.num_rows):
        ids, labels = (batch.column(c)[k].values for c in ("ids", "labels"))
        vectors, closest, bounds = (batch.column(c)[k].as_buffer() for c in ("vectors", "closest", "bounds"))
        closest = np.frombuffer(closest, np.uint8).reshape(PARTS, len(ids), -1)
        bounds = np.frombuffer(bounds, np.float16).reshape(PARTS, len(ids), closest.shape[2] + 1)
        yield ids, labels, vectors, closest, bounds


def _vectors(buffer: pa.Buffer, rows: int, length: int) -> np.ndarray:
    return np.frombuffer(buffer, f"<i{buffer.size // (rows * length)}").reshape(rows, length)


def _reassigned(batches: Iterator[pa.RecordBatch], books: np.ndarray, moves: np.ndarray, last: bool) -> Iterator[pa.RecordBatch]:
    """The next state of every block, or, after the last move, ``id, label, code, error``."""
    length = PARTS * books.shape[2]
    for batch in batches:
        for ids, labels, buffer, closest, bounds in _read(batch):
            vectors = _vectors(buffer, len(ids), length)
            found = [uncertain_measured(*x) for x in zip(_points(vectors), books, moves, closest, bounds, strict=True)]
            closest, bounds, squared, looked_at = map(np.stack, zip(*found, strict=True))
            if last:
                codes = np.ascontiguousarray(closest[:, :, 0].T)
                ends = np.arange(len(ids) + 1, dtype=np.int32) * PARTS
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(codes)]),
                     pa.array(squared.sum(0))], names=["id", "label", "code", "error"])
            else:
                keep = min(closest.shape[2], int(np.quantile(looked_at, SUFFICES, method="higher")))
                outer = bounds[:, :, keep:].min(axis=2, keepdims=True)
                yield _block(ids, labels, vectors, np.ascontiguousarray(closest[:, :, :keep]),
                             np.concatenate([bounds[:, :, :keep], outer], axis=2))


def _sums(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    """For every entry, how many parts it is closest to and the sums of their components."""
    parts, entries, width = shape
    sums = np.zeros((width + 1, parts * entries), np.int64)
    for batch in batches:
        for ids, _, buffer, closest, _ in _read(batch):
            points = _points(_vectors(buffer, len(ids), parts * width)).reshape(-1, width)
            at = (closest[:, :, 0] + entries * np.arange(parts)[:, None]).ravel()
            sums[width] += np.bincount(at, minlength=parts * entries)
            for k in range(width):
                sums[k] += np.bincount(at, points[:, k], minlength=parts * entries).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["at", "total"])


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of the parts that it is closest to, rounded down."""
    shape, sums = books.shape, np.zeros((books.shape[2] + 1) * books.shape[0] * books.shape[1], np.int64)
    for row in state.mapInArrow(lambda b: _sums(b, shape), "at bigint, total bigint").groupBy("at").agg(
            F.sum("total").alias("total")).collect():
        sums[row["at"]] = row["total"]
    *totals, counts = sums.reshape(-1, *shape[:2])
    return np.where(counts[..., None] > 0, np.stack(totals, -1) // np.maximum(counts, 1)[..., None], books)


def vector_codes(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``(id_column, label_column, code, error, label_error)`` for every vector, and the codebooks
    by part, entry and place.

    ``code`` has a byte for each of the 16 parts of a vector, ``error`` is the squared distance
    between the vector and what its code stands for, in whole numbers, and ``label_error`` its sum
    over all vectors of that label (nulls together).  Codebooks start as the parts of the 64
    vectors with the smallest ids and are replaced by the means of their parts twice.

    Vectors that are null, or hold a component that is null or not finite, are left out, as are
    those of another length than the one with the smallest id; that length must be a multiple of
    16.  Repeated rows count each time, other columns are ignored, and an empty table gives no rows.
    """
    kept = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("vector") > 0))
    first = kept.orderBy("id", "vector").limit(ENTRIES).select("vector").collect()
    length = len(first[0]["vector"]) if first else PARTS
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    kept = kept.where(F.size("vector") == length)
    first = [x["vector"] for x in first if len(x["vector"]) == length]
    books = _points(whole_numbers(pa.array(first, pa.list_(pa.float64())))) if first else np.zeros((PARTS, 0, 1), np.int64)
    id_type, label_type = (kept.schema[c].dataType.simpleString() for c in ("id", "label"))
    coded = f"id {id_type}, label {label_type}, code binary, error bigint"
    if not first:
        return _with_label_errors(vectors.sparkSession.createDataFrame([], coded)).toDF(
            id_column, label_column, "code", "error", "label_error"), books
    blocks = f"ids array<{id_type}>, labels array<{label_type}>, vectors binary, closest binary, bounds binary"
    state = materialize(kept.mapInArrow(lambda b, known=books: _first_assigned(b, known), blocks))
    for left in range(ROUNDS - 1, -1, -1):
        moved = _means(state, books)
        moves, books = np.sqrt(((moved - books) ** 2).sum(-1)) * UP, moved
        state = materialize(state.mapInArrow(
            lambda b, known=books, by=moves, last=not left: _reassigned(b, known, by, last), blocks if left else coded))
    return _with_label_errors(state).toDF(id_column, label_column, "code", "error", "label_error"), books


def _with_label_errors(coded: DataFrame) -> DataFrame:
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(sums), F.col("label").eqNullSafe(F.col("of"))).drop("of")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, comma-separated."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
