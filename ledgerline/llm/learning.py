"""Labelled samples and hashed feature rows for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import bound_arrow_batches
from .textarrays import Slice, slices

HELD_OUT_FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one id in five, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0, F.lit(True))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, label)`` of every id to learn from: those outside the held-out fold.

    Null ids and labels, and ids with labels that contradict each other, are left out.
    """
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()
                         & ~held_out(F.col("doc_id")))
            .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_other"))
            .where("label = _other").select("doc_id", "label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` of ``(doc_id, label, text)`` to train on.

    Of the known labels those with the lowest hashes of ``doc_id`` are taken, so a rerun
    trains on the same ones.  Of several texts under one id the lowest counts.
    """
    chosen = known_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "label").agg(F.coalesce(F.min("text"), F.lit("")).alias("text")))


def feature_rows(sample: DataFrame, features: Callable[[Slice], tuple[np.ndarray, ...]],
                 valued: bool = True) -> tuple[np.ndarray, ...]:
    """Feature rows of a bounded sample: ``(labels, first, index, value)``.

    ``features`` gives the document, index and value of every feature of a slice, in order
    of documents.  Row r owns the features ``first[r]:first[r + 1]``.  Where features only
    occur or don't, ``valued`` is false, and ``features`` and the result have no values.
    """
    lists = {"index": np.int32, "value": np.float32} if valued else {"index": np.int32}

    def rows(batches):
        for batch in batches:
            for part in slices(batch.column("text")):
                doc, *found = features(part)
                cut = np.searchsorted(doc, np.arange(part.n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(part.rows.start, part.n),
                    batch.column("label").slice(part.rows.start, part.n).cast(pa.int32()),
                    *[pa.ListArray.from_arrays(cut, x.astype(kind))
                      for x, kind in zip(found, lists.values())]], names=["doc_id", "label", *lists])

    bound_arrow_batches(sample.sparkSession)
    key = sample.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, label int, index array<int>" + ", value array<float>" * valued
    table = sample.mapInArrow(rows, schema).toArrow()
    table = table.sort_by("doc_id").combine_chunks()
    if not table.num_rows:
        return np.zeros(0), np.zeros(1, np.int64), *[np.zeros(0, kind) for kind in lists.values()]
    columns = [table.column(c).combine_chunks() for c in lists]
    columns = [x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in columns]
    first = np.concatenate([[0], np.cumsum(columns[0].value_lengths().to_numpy())])
    index, *value = (x.flatten().to_numpy() for x in columns)
    return (table.column("label").to_numpy().astype(float), first, index, *[v.astype(float) for v in value])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def unique_features(doc: np.ndarray, index: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of each document, in order, and how often each occurs."""
    both, counts = np.unique(doc.astype(np.int64) << bits | index.astype(np.int64),
                             return_counts=True)
    return both >> bits, both & ((1 << bits) - 1), counts
