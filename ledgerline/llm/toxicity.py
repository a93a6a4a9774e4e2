"""Toxicity classifier: FTRL-proximal logistic regression over hashed word features.

Features are the words of a text, its word pairs, and its skip-grams (a word and the next
but one), each hashed to one of ``2 ** BITS`` weights and counted once per document.  The
model learns one document at a time.  Every weight has a learning rate of its own that
falls as its feature is seen, and weights with too little evidence stay exactly zero.  So
what the tasks receive is a short list of weights, at most one for each hash value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .joins import set_aside
from .learning import feature_rows, held_out, labelled_sample, sigmoid, unique_features
from .textarrays import NOT_ALPHANUMERIC, Slice, gram_codes, map_batches, mix, slices, split_words

BITS = 20
TRAINING_ROWS = 10_000
THRESHOLD = 0.5


def word_features(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Document and hashed index of every word, word pair and skip-gram of a slice."""
    words = split_words(part, NOT_ALPHANUMERIC)
    doc = words.doc
    pair, at = gram_codes(words, 2)
    skip = np.flatnonzero(doc[2:] == doc[:-2])
    skip_code = mix(words.code[skip] * np.uint64(3) + words.code[skip + 2] * np.uint64(7))
    codes = np.concatenate([words.code, pair, skip_code])
    return np.concatenate([doc, doc[at], doc[skip]]), (codes >> np.uint64(64 - BITS)).astype(np.int64)


def _distinct_features(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    return unique_features(*word_features(part), BITS)[:2]


@dataclass
class ToxicityModel:
    """Non-zero weights by feature index, and the score of a text without features."""

    index: np.ndarray
    weight: np.ndarray
    bias: float


def fit(y: np.ndarray, first: np.ndarray, index: np.ndarray, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 6.0, l2: float = 0.1, passes: int = 4,
        toxic_weight: float = 3.0) -> ToxicityModel:
    """FTRL-proximal over feature rows: row r owns ``index[first[r]:first[r + 1]]``.

    Toxic rows are few, so each counts ``toxic_weight`` times.  Features of a single row
    could never outweigh ``l1`` and are skipped.
    """
    seen = np.zeros(1 << BITS, np.int32)
    for start in range(0, len(index), 1 << BITS):
        seen += np.bincount(index[start:start + (1 << BITS)], minlength=1 << BITS).astype(np.int32)
    shared = (seen > 1)[index]
    first = np.concatenate([[0], np.cumsum(shared)])[first]
    index = index[shared]
    bias_at = 1 << BITS
    z, n = np.zeros(bias_at + 1), np.zeros(bias_at + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        evidence = np.abs(z[at]) - np.where(at == bias_at, 0.0, l1)
        return np.where(evidence > 0, -np.sign(z[at]) * evidence
                        / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for row in order.permutation(len(y)):
            at = np.append(index[first[row]:first[row + 1]], bias_at)
            w = weights(at)
            gradient = (sigmoid(w.sum()) - y[row]) * (toxic_weight if y[row] else 1.0)
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient ** 2
    w = weights(np.arange(bias_at + 1))
    used = np.flatnonzero(w[:-1])
    return ToxicityModel(used, w[used].astype(np.float32), float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold.

    Without labelled rows nothing is known to be toxic, and every document scores about 0.
    """
    y, first, index = feature_rows(labelled_sample(docs, labels, "toxic", max_rows),
                                   _distinct_features, valued=False)
    if not len(y):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -35.0)
    model = fit(y, first, index)
    # The driver needs the memory for what comes next.
    del y, first, index
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Documents with ``toxicity``, the probability from 0 to 1 that the text is toxic.

    ``columns`` names the document columns to keep (default all; one called ``toxicity``
    is replaced).  Every word of the text counts.  Null, empty and wordless texts get the
    model's base rate.
    """
    dense: list[np.ndarray] = []

    def score(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if not dense:
            dense.append(np.zeros(1 << BITS, np.float32))
            dense[0][model.index] = model.weight
        known, out = dense[0], []
        for part in slices(batch.column("text")):
            doc, index = word_features(part)
            used = np.flatnonzero(known[index])
            doc, index, _ = unique_features(doc[used], index[used], BITS)
            out.append(sigmoid(model.bias + np.bincount(doc, known[index], part.n)))
        return {"toxicity": pa.array(np.concatenate(out))}

    return map_batches(docs, score, docs.columns if columns is None else columns, "toxicity double")


def clean_documents(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents scored below ``threshold``, with their own columns."""
    docs, own = set_aside(docs, "toxicity")
    return score_toxicity(docs, model).where(F.col("toxicity") < threshold).select(*own)


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its toxicity score and verdict, and whether it was kept from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
