"""Vectors compressed to one byte per part, with codebooks learned in whole numbers.

Each component becomes a whole number, each vector is cut into equal parts, and a
codebook per part is moved to the means of the parts nearest to its entries, a fixed
number of times. Sums, means and distances are exact, so every run and every
partitioning gives the same codes.

Distances are compared after a Walsh-Hadamard transform of the parts and entries,
padded with zeros to a power of two. It multiplies squared distances by that power and
gathers most of them in the first coefficients by sequency (number of sign changes).
Squared differences are added up in that order, and an entry is out as soon as its
sum exceeds the whole distance of another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from gantry.llm.common import stage, to_arrow

SCALE = 4096  # steps per unit
PARTS = 8
ENTRIES = 16
ROUNDS = 6
FIRST = 2  # coefficients after which the most promising entry is measured in full


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of rows whose length is a power of two, coefficients in sequency order."""
    def transformed(rows: np.ndarray) -> np.ndarray:
        width, half = rows.shape[1], 1
        while half < width:
            pairs = rows.reshape(len(rows), -1, 2, half)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), width)
            half *= 2
        return rows

    changes = np.count_nonzero(np.diff(transformed(np.eye(vectors.shape[1], dtype=np.int64)), axis=1), axis=1)
    return transformed(vectors)[:, np.argsort(changes)]


def padded(parts: np.ndarray) -> np.ndarray:
    """Rows filled up with zeros to the next power of two."""
    width = 1 << max(0, parts.shape[1] - 1).bit_length()
    return np.hstack([parts, np.zeros((len(parts), width - parts.shape[1]), parts.dtype)])


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The position of the nearest entry for each part, the lower one of ties, and the squared distance."""
    if parts.dtype != entries.dtype:
        parts, entries = parts.astype(object), entries.astype(object)
    parts, entries = hadamard(padded(parts)), hadamard(padded(entries))
    width, rows = parts.shape[1], np.arange(len(parts))
    first = min(FIRST, width)
    sums = sum((parts[:, None, k] - entries[None, :, k]) ** 2 for k in range(first))
    promising = sums.argmin(axis=1)
    bound = sums[rows, promising] + ((parts[:, first:] - entries[promising, first:]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    left = sums[row, entry]
    for k in range(first, width):
        left = left + (parts[row, k] - entries[entry, k]) ** 2
        open_ = left <= bound[row]
        row, entry, left = row[open_], entry[open_], left[open_]
    # What is left lies no further than the promising entry; rows and entries are still in order.
    order = np.lexsort((entry, left, row))
    best = order[np.unique(row[order], return_index=True)[1]]
    return entry[best], left[best] // width


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of whole steps per vector, all below."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    steps = np.floor(values.astype(np.float64) * SCALE)
    if np.abs(steps).max(initial=0) < 2**30 / width:
        return steps.astype(np.int64)
    # Squared differences could leave 64 bits: Python's whole numbers have no bound.
    return np.array([[int(x) for x in row] for row in steps], object)


def encode(vectors: np.ndarray, books: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers (one column per part) and the squared distances summed over the parts."""
    found = [nearest(part, book) for part, book in zip(np.split(vectors, len(books), axis=1), books)]
    return np.stack([entry for entry, _ in found], axis=1), sum(distance for _, distance in found)


def moved(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks with each entry at the mean, rounded down, of its parts; entries without parts stay.

    Tasks send one row of sums for each entry that they use.
    """
    width = sum(book.shape[1] for book in books)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = width // len(books)
        sums = [[[0] * size + [0] for _ in book] for book in books]
        for batch in batches:
            rows = whole_numbers(batch.column(0), width)
            codes, _ = encode(rows, books)
            for p, part in enumerate(np.split(rows, len(books), axis=1)):
                for e in np.unique(codes[:, p]):
                    mine = part[codes[:, p] == e]
                    sums[p][e] = [a + int(b) for a, b in zip(sums[p][e], [*mine.sum(axis=0), len(mine)])]
        used = [(p, e, i, x) for p, part in enumerate(sums) for e, entry in enumerate(part) if entry[-1] for i, x in enumerate(entry)]
        if used:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*used)], ["part", "entry", "at", "total"])

    totals = vectors.select("embedding").mapInArrow(add_up, "part long, entry long, at long, total long")
    books, found = [book.copy() for book in books], {}
    for part, entry, at, total in totals.groupBy("part", "entry", "at").agg(F.sum("total")).collect():
        found.setdefault((part, entry), {})[at] = total
    for (part, entry), total in found.items():
        books[part][entry] = [total[i] // total[len(total) - 1] for i in range(len(total) - 1)]
    return books


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in order, as decimal text with commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for every vector without missing or infinite components.

    ``vectors`` has ``vec_id, embedding, label``. The codebooks start as the parts of
    the vectors with the smallest ids. ``code`` has two hex digits per part,
    ``error`` is the squared distance to the coded vector in steps of 1/4096, and
    ``label_error`` its sum over all vectors with the same label, null labels
    together. Repeated rows count as often as they occur; without vectors there are no
    rows. All vectors must have the same number of components, a multiple of ``parts``.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = vectors.where(F.col("embedding").isNotNull() & ~F.exists("embedding", odd))
    kept = stage(whole.select("vec_id", "label", "embedding"), "vectors")
    starts = [r.embedding for r in kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()]
    width = len(starts[0]) if starts else parts
    lengths = {width} | {r[0] for r in kept.select(F.size("embedding")).distinct().limit(2).collect()}
    if len(lengths) > 1 or not width or width % parts:
        raise ValueError(f"vectors need one length, a multiple of {parts}; found {sorted(lengths)}")
    books = np.split(whole_numbers(pa.array(starts, pa.list_(pa.float64())), width), parts, axis=1)
    for _ in range(rounds if starts else 0):
        books = moved(kept, books)

    id_type, label_type = (to_arrow(kept.schema[c].dataType) for c in ("vec_id", "label"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = encode(whole_numbers(batch.column(2), width), books)
            text = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(id_type), batch.column(1).cast(label_type), pa.array(text), pa.array(errors.tolist(), pa.int64())],
                ["vec_id", "label", "code", "error"],
            )

    schema = StructType([kept.schema["vec_id"], kept.schema["label"]]).add("code", StringType()).add("error", LongType())
    found = stage(kept.select("vec_id", "label", "embedding").mapInArrow(coded, schema), "codes")
    labels = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return found.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")
    )
