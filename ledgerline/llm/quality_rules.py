"""Quality rules: fixed rules on text counts, then a calibrated n-gram classifier.

The rules refuse texts of too few words and texts that mostly repeat themselves.  What
passes is scored by a logistic regression over hashed word and character n-grams.  It is
trained on labelled rows, each n-gram weighing as much as its share of the text.  A part of
those rows is kept back from training to map raw scores to probabilities (Platt scaling).
Documents are scored in Arrow batches against the fixed thresholds below.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from .learning import feature_rows, labelled_sample, sigmoid, unique_features
from .textarrays import WHITE_SPACE, Slice, gram_codes, map_batches, mix, slices, split_words
from .textstats import statistics

BITS = 18
TRAINING_ROWS = 8_000
MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.2
MIN_PROBABILITY = 0.5

_SCALE = 20.0
_CHARACTERS = 3


def ngram_features(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hashed index and weight of every word, word pair and character triple.

    The weights of a document's words add up to a fixed sum, as do those of its word pairs
    and its character triples, so the length of a text does not matter.
    """
    words = split_words(part, WHITE_SPACE, lower=False)
    pairs, at = gram_codes(words, 2)
    data = part.data.astype(np.uint64)
    triples = np.zeros(max(0, len(data) - _CHARACTERS + 1), np.uint64)
    for i in range(_CHARACTERS):
        triples = triples << np.uint64(8) | data[i:i + len(triples)]
    text = np.repeat(np.arange(part.n), np.diff(part.offsets))
    within = np.flatnonzero(text[_CHARACTERS - 1:] == text[:len(triples)])
    docs, indexes, weights = [], [], []
    for doc, code in ((words.doc, words.code), (words.doc[at], pairs),
                      (text[within], mix(triples[within] + np.uint64(1)))):
        total = np.bincount(doc, minlength=part.n)
        docs.append(doc)
        indexes.append((code >> np.uint64(64 - BITS)).astype(np.int64))
        weights.append((_SCALE / np.maximum(total, 1))[doc])
    return np.concatenate(docs), np.concatenate(indexes), np.concatenate(weights)


def _summed_features(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc, index, weight = ngram_features(part)
    key = doc << BITS | index
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(key[order]) > 0)) if len(key) else order
    both = key[order][first]
    total = np.add.reduceat(weight[order], first) if len(key) else weight
    return both >> BITS, both & ((1 << BITS) - 1), total


@dataclass
class QualityModel:
    """Weights by feature index; ``slope`` and ``shift`` turn raw scores into log-odds."""

    weight: np.ndarray
    bias: float
    slope: float
    shift: float


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS,
          passes: int = 5, rate: float = 0.1, l2: float = 1e-5) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents; a quarter of them calibrates.

    Without labelled rows of both kinds every document counts as good.
    """
    y, first, index, value = feature_rows(labelled_sample(docs, labels, "quality", max_rows),
                                          _summed_features)
    weight, squares = np.zeros(1 << BITS), np.full(1 << BITS, 1e-6)
    if len(np.unique(y)) < 2:
        return QualityModel(weight.astype(np.float32), 0.0, 0.0, 10.0)
    bias, bias_squares = 0.0, 1e-6
    order = np.random.default_rng(7)
    kept_back = order.permutation(len(y)) % 4 == 0

    def raw(row: int) -> tuple[np.ndarray, np.ndarray, float]:
        at, x = index[first[row]:first[row + 1]], value[first[row]:first[row + 1]]
        return at, x, float(weight[at] @ x) + bias

    for _ in range(passes):
        for row in order.permutation(np.flatnonzero(~kept_back)):
            at, x, z = raw(row)
            error = float(sigmoid(np.array(z))) - y[row]
            gradient = error * x + l2 * weight[at]
            squares[at] += gradient ** 2
            weight[at] -= rate * gradient / np.sqrt(squares[at])
            bias_squares += error ** 2
            bias -= rate * error / bias_squares ** 0.5
    rows = np.flatnonzero(kept_back)
    slope, shift = calibrate(np.array([raw(r)[2] for r in rows]), y[rows])
    return QualityModel(weight.astype(np.float32), bias, slope, shift)


def calibrate(raw: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that make ``sigmoid(slope * raw + shift)`` a probability (Newton).

    Labels are pulled in by one imagined row of each kind, so perfectly split rows still
    give finite figures.
    """
    good = y.sum()
    target = np.where(y > 0, (good + 1) / (good + 2), 1 / (len(y) - good + 2))
    x = np.stack([raw, np.ones(len(raw))], 1)
    fit = np.array([0.0, np.log((good + 1) / (len(y) - good + 1))])
    for _ in range(steps):
        p = sigmoid(x @ fit)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - target))
        fit -= step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
    return float(fit[0]), float(fit[1])


def judge_quality(docs: DataFrame, model: QualityModel,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Documents with their counts, ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the probability that a reader would call the text good.  ``kept`` is
    false if a base rule failed or ``quality`` is under ``MIN_PROBABILITY``.  ``columns``
    names the document columns to keep (default all; ones named like a result are
    replaced).  Whole texts are read.  Null and empty texts have counts of 0 and fail.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        out: dict[str, list[np.ndarray]] = {c: [] for c in (*counts, "quality")}
        for part in slices(batch.column("text")):
            known = statistics(part)
            for name in counts:
                out[name].append(known[name])
            doc, index, value = ngram_features(part)
            raw = np.bincount(doc, model.weight[index] * value, part.n) + model.bias
            out["quality"].append(sigmoid(model.slope * raw + model.shift))
        done = {name: np.concatenate(values) for name, values in out.items()}
        failed = ((done["n_words"] < MIN_WORDS)
                  | (done["n_repeat_words"] > MAX_REPEATED_SHARE * done["n_words"]))
        done |= {"base_failed": failed, "kept": ~failed & (done["quality"] >= MIN_PROBABILITY)}
        return {name: pa.array(values) for name, values in done.items()}

    schema = ", ".join(f"{c} long" for c in counts)
    return map_batches(docs, judge, docs.columns if columns is None else columns,
                       f"{schema}, quality double, base_failed boolean, kept boolean")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the counts that the rules use, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return judge_quality(docs, model, ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")
