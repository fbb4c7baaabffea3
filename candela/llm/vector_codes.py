"""Vectors compressed to one small code per part, by codebooks fitted to all vectors.

Components become integers, so every distance is exact and a fit doesn't
depend on how the rows are dealt. Each part of a vector is assigned to the
nearest entry of its position's codebook. The distances between the parts and
a few fixed pivots are computed once and stored. In each round the distances
between pivots and entries then bound the distance to every entry from below
(the triangle inequality). Entries are tried in the order of these bounds, and
those whose bound exceeds the best distance so far are never evaluated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.texts import stored
from candela.sources.tables import read_table

SCALE = 4096
# Components beyond this would overflow 64-bit squared distances.
LARGEST = 1 << 14
# Relative error allowed for stored distances, above that of 32-bit numbers.
SLACK = 1e-6


@dataclass(frozen=True)
class Settings:
    parts: int = 8
    entries: int = 16
    rounds: int = 6
    pivots: int = 4


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, label, cells) whose vector has only finite components, as integers."""
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.where(F.col("embedding").isNotNull() & fits).select("vec_id", "label", cells.alias("cells"))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the parts a[n, part, width] and b[part, k, width]."""
    return np.sqrt(np.stack([((a - b[None, :, k]) ** 2).sum(2) for k in range(b.shape[1])], 2).astype(np.float64))


def spread(entries: np.ndarray, count: int) -> np.ndarray:
    """Pivots for each position: entries chosen one by one, each farthest from those before."""
    out = []
    for own in entries:
        chosen, far = [0], ((own - own[0]) ** 2).sum(1)
        while len(chosen) < min(count, len(own)):
            chosen.append(int(far.argmax()))
            far = np.minimum(far, ((own - own[chosen[-1]]) ** 2).sum(1))
        out.append(own[chosen])
    return np.stack(out)


def assign(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, from_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of one position's codebook for each part, the lower index on ties, and its squared distance."""
    gap = np.abs(to_pivots[:, None] - from_pivots[None]) - SLACK * (to_pivots[:, None] + from_pivots[None])
    bound = np.maximum(gap.max(2), 0) ** 2
    order = bound.argsort(1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    nearest = np.zeros(len(parts), np.int64)
    open_rows = np.arange(len(parts))
    for rank in range(len(entries)):
        entry = order[open_rows, rank]
        # Bounds grow along the order, so a part that fails here is settled.
        left = bound[open_rows, entry] <= best[open_rows]
        open_rows, entry = open_rows[left], entry[left]
        if not len(open_rows):
            break
        exact = ((parts[open_rows] - entries[entry]) ** 2).sum(1)
        held = best[open_rows]
        closer = (exact < held) | ((exact == held) & (entry < nearest[open_rows]))
        best[open_rows[closer]], nearest[open_rows[closer]] = exact[closer], entry[closer]
    return nearest, best


def _cells(column: pa.Array, settings: Settings, width: int) -> np.ndarray:
    """Integer components as [row, part, place]; shorter vectors are filled up with zeros."""
    lengths = np.asarray(column.value_lengths())
    out = np.zeros((len(column), settings.parts * width), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.asarray(column.flatten())
    return out.reshape(len(column), settings.parts, width)


def compressed(vectors: DataFrame, settings: Settings = Settings()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as integers [part, entry, place].

    The codes have a row for each row of vectors whose embedding is not null
    and holds only finite components below LARGEST in size: vec_id, label,
    code (an entry index for each part) and error (squared distance between
    vector and entries). Codebooks start from the rows with the smallest
    vec_ids; fewer rows make smaller codebooks. Vectors count as filled up
    with zeros to the next length that all parts share. Without usable
    vectors, the codes are empty and so are the codebooks.
    """
    kept = usable(vectors)
    length = kept.agg(F.max(F.size("cells"))).first()[0] or 0
    width = -(-length // settings.parts)
    first = [r.cells for r in kept.orderBy("vec_id", "cells").limit(settings.entries).collect()]
    books = _cells(pa.array(first, pa.list_(pa.int32())), settings, width).transpose(1, 0, 2)
    if not first:
        return kept.select("vec_id", "label", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), books
    pivots = spread(books, settings.pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = distances(_cells(batch.column("cells"), settings, width), pivots).astype(np.float32)
            yield batch.append_column("far", _lists(far.reshape(len(batch), -1)))

    names = ", ".join(f"{c} {kept.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    table = stored(kept.mapInArrow(measure, f"{names}, cells array<int>, far array<float>"))

    def assigned(books: np.ndarray, result: Callable, schema: str, columns: list[str]) -> DataFrame:
        between = distances(pivots.transpose(1, 0, 2), books)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = _cells(batch.column("cells"), settings, width)
                far = np.asarray(batch.column("far").flatten()).reshape(len(batch), settings.parts, -1).astype(np.float64)
                found = [assign(cells[:, p], far[:, p], books[p], between[:, p].T) for p in range(settings.parts)]
                yield result(batch, cells, np.stack([f[0] for f in found], 1), sum(f[1] for f in found))

        return table.select(*columns, "cells", "far").mapInArrow(run, schema)

    for _ in range(settings.rounds):
        books = _moved(books, assigned(books, _sums(books.shape), "place int, total long, members long", []))
    return assigned(books, _codes, f"{names}, code array<int>, error long", ["vec_id", "label"]), books


def _lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.array(values.ravel()))


def _codes(batch: pa.RecordBatch, cells: np.ndarray, nearest: np.ndarray, error: np.ndarray) -> pa.RecordBatch:
    columns = [batch.column("vec_id"), batch.column("label"), _lists(nearest.astype(np.int32)), pa.array(error)]
    return pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])


def _sums(shape: tuple[int, int, int]) -> Callable:
    """For a batch: the sum of each place of each entry over the parts assigned to it, and their number."""
    parts, entries, width = shape

    def result(batch: pa.RecordBatch, cells: np.ndarray, nearest: np.ndarray, error: np.ndarray) -> pa.RecordBatch:
        entry = (np.arange(parts) * entries + nearest)[:, :, None]
        place = (entry * width + np.arange(width)).ravel()
        # Sums of a batch stay far below 2**53, so doubles hold them exactly.
        total = np.bincount(place, cells.ravel(), parts * entries * width).astype(np.int64)
        members = np.bincount(place, minlength=len(total))
        used = np.flatnonzero(members)
        columns = [pa.array(used.astype(np.int32)), pa.array(total[used]), pa.array(members[used])]
        return pa.RecordBatch.from_arrays(columns, ["place", "total", "members"])

    return result


def _moved(books: np.ndarray, sums: DataFrame) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    out = books.copy().ravel()
    for row in sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
        out[row.place] = row.total // row.members
    return out.reshape(books.shape)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The compressed embeddings with their errors, the errors of equal labels, and a digest of the codebooks."""
    codes, books = compressed(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = stored(codes)
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    text = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
