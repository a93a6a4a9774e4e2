"""Compress vectors to one byte for each part, with codebooks refined on the data.

A vector becomes integers and is cut into ``PARTS`` equal parts.  Every part position has a
codebook of up to ``ENTRIES`` entries, and a part is stored as the index of the nearest one.

Distances use value dictionaries.  The integers of one dimension repeat a lot, so a batch
lists each distinct one once and tabulates its squared difference to that dimension of all
entries.  The distance of a part to every entry is then the sum of one table row for each
of its dimensions, gathered by the dictionary codes of its integers.

Tasks send one sum for each number in the codebooks, so neither the driver nor a task ever
holds more of the table than a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .joins import broadcast_if_small

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Integers are held within these bounds, so that sums of squares fit 64 bits.
LARGEST = 1 << 25
# Numbers that a task takes from a batch at a time.
SLICE_NUMBERS = 1 << 20


@dataclass
class Codebooks:
    """``entries[part, entry, dimension]`` as integers; ``width`` is the length of a vector.

    A width that ``PARTS`` does not divide is filled up with zeros.
    """

    entries: np.ndarray
    width: int

    def sha256(self) -> str:
        """Checksum of all entries' numbers in order, as comma-separated text."""
        text = ",".join(map(str, self.entries.ravel().tolist()))
        return hashlib.sha256(text.encode()).hexdigest()


def usable(vector: Column) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def _slices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of a bounded number of components."""
    step = max(1, SLICE_NUMBERS // width)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def integers(column: pa.Array, width: int, parts: int = PARTS) -> np.ndarray:
    """Vectors of one length as rows of integers, filled up with zeros to equal parts."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(column), -(-width // parts) * parts), np.int64)
    rows[:, :width] = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).reshape(-1, width)
    return rows


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of every part, and its squared distance."""
    parts, count, size = entries.shape
    code = np.zeros((len(rows), parts), np.int64)
    error = np.zeros((len(rows), parts), np.int64)
    for part in range(parts):
        distance = np.zeros((len(rows), count), np.int64)
        for dimension in range(size):
            values, at = np.unique(rows[:, part * size + dimension], return_inverse=True)
            table = (values[:, None] - entries[part, :, dimension]) ** 2
            distance += table[at]
        code[:, part] = distance.argmin(axis=1)
        error[:, part] = np.take_along_axis(distance, code[:, part, None], axis=1)[:, 0]
    return code, error


def first_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> Codebooks:
    """Codebooks made of the vectors with the smallest ids."""
    rows = (vectors.orderBy(F.col("vec_id").isNull(), "vec_id", "vector")
            .limit(entries).select("vector").toArrow().column("vector").combine_chunks())
    width = len(rows[0]) if len(rows) else 0
    if not width:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), 0)
    same = rows.filter(pa.array([len(r) == width for r in rows]))
    numbers = integers(same, width, parts)
    return Codebooks(numbers.reshape(len(numbers), parts, -1).transpose(1, 0, 2).copy(), width)


def refine(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Replace every entry by the mean of the parts nearest to it, rounded down.

    Entries that are nearest to no part stay.
    """
    parts, count, size = books.entries.shape
    slots = parts * count

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, totals = np.zeros(slots, np.int64), np.zeros((slots, size), np.int64)
        for batch in _slices(batches, books.width):
            rows = integers(batch.column("vector"), books.width, parts)
            code, _ = nearest_entries(rows, books.entries)
            slot = (code + np.arange(parts) * count).ravel()
            order = np.argsort(slot, kind="stable")
            used, first = np.unique(slot[order], return_index=True)
            if len(used):
                members[used] += np.diff(np.append(first, len(slot)))
                totals[used] += np.add.reduceat(rows.reshape(-1, size)[order], first)
        used = np.flatnonzero(members)
        numbers = np.column_stack([members, totals])[used]
        place = used[:, None] * (size + 1) + np.arange(size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(place.ravel()), pa.array(numbers.ravel())],
                                         names=["place", "total"])

    sums = (vectors.select("vector").mapInArrow(partial_sums, "place long, total long")
            .groupBy("place").agg(F.sum("total").alias("total")).toArrow())
    numbers = np.zeros(slots * (size + 1), np.int64)
    numbers[sums.column("place").to_numpy()] = sums.column("total").to_numpy()
    members, totals = np.split(numbers.reshape(slots, size + 1), [1], axis=1)
    means = totals // np.maximum(members, 1)
    entries = np.where(members > 0, means, books.entries.reshape(slots, size))
    return Codebooks(entries.reshape(books.entries.shape), books.width)


def train(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
          rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Codebooks for ``(vec_id, vector)`` rows, and the rows that they can encode.

    Rows whose vector is null, empty, or holds a null or a number that is not finite are
    left out, and so are those of another length than the vector with the smallest id.
    Components count up to an absolute value of 2 ** 17.
    """
    whole = vectors.where(usable(F.col("vector")) & (F.size("vector") > 0))
    books = first_codebooks(whole, parts, entries)
    whole = whole.where(F.size("vector") == books.width)
    for _ in range(rounds if books.width else 0):
        books = refine(whole, books)
    return whole, books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Usable vectors with ``code`` (one byte for each part) and ``error``, their own columns kept.

    ``error`` is the squared distance between the vector and what its code stands for.
    """
    kept = [f for f in vectors.schema if f.name != "vector"]
    parts = books.entries.shape[0]
    schema = T.StructType(kept + [T.StructField("code", T.BinaryType()),
                                  T.StructField("error", T.LongType())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, books.width):
            code, error = nearest_entries(
                integers(batch.column("vector"), books.width, parts), books.entries)
            codes = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(parts), len(code), [None, pa.py_buffer(code.astype(np.uint8).tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept]
                + [codes.cast(pa.binary()), pa.array(error.sum(axis=1))], names=schema.names)

    return vectors.mapInArrow(rows, schema)


def compress_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     group_column: str = "label") -> tuple[DataFrame, Codebooks]:
    """``(vec_id, label, code, error, label_error)`` for all usable vectors, and the codebooks.

    ``label_error`` sums the errors of all rows with the same label, null being a label of
    its own; it is null if it exceeds 64 bits.  Repeated rows stay, and other columns don't
    matter.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(table.sparkSession)
    vectors, books = train(table.select(
        F.col(f"`{id_column}`").alias("vec_id"), F.col(f"`{group_column}`").alias("label"),
        F.col(f"`{vector_column}`").alias("vector")))
    coded = encode(vectors, books).checkpoint()
    sums = broadcast_if_small(coded.groupBy(F.col("label").alias("_label")).agg(
        F.try_sum("error").alias("label_error")).checkpoint())
    return (coded.join(sums, coded["label"].eqNullSafe(sums["_label"])).drop("_label"), books)


def run_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its code in hex, its error, its label's error and the codebooks' checksum."""
    coded, books = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                        F.lit(books.sha256()).alias("codebooks_sha256"))
