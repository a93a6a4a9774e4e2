"""Quality classifier by pairwise ranking (Bradley-Terry).

The model learns which of two documents a reader prefers: for a pair, the chance that the
first one wins is the logistic function of the difference of their scores, and a score is
a weighted sum of text features.  Pairs join a good with a bad labelled document, and every
labelled document is in some.

A pairwise model fixes only the order of documents.  The cut between good and bad is a
quantile of the training scores: the share of bad labels.  Scores are passed through a
logistic curve that puts this cut at ``THRESHOLD``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .learning import held_out, known_labels, sigmoid
from .textarrays import Slice, map_batches, slices
from .textstats import statistics

PAIRS_PER_ROW = 4
ORDERED_ROWS = 50_000
QUANTILE_ACCURACY = 100_000
THRESHOLD = 0.3


def surface_features(part: Slice) -> np.ndarray:
    """One row of shape figures for each document, all between 0 and about 1.

    Each ratio appears as it is and as a curve that rises early, so that a small but
    unusual share of symbols, capitals or repeats can count as much as a large one.
    """
    n = statistics(part)
    words, chars = np.maximum(n["n_words"], 1), np.maximum(np.diff(part.offsets), 1)
    ratios = np.stack([
        n["n_symbols"] / chars, n["n_upper"] / chars, n["n_digits"] / chars,
        n["n_exclamations"] / words, n["n_bars"] / words, n["n_echo_words"] / words,
        n["n_repeat_words"] / words, n["n_dup_lines"] / np.maximum(n["n_lines"], 1),
        np.minimum(n["word_chars"] / words / 20, 1)], 1)
    few = np.exp(-n["n_words"] / 5.0)[:, None]
    return np.concatenate([ratios, ratios / (ratios + 0.05), few], 1)


@dataclass
class RankingModel:
    """Feature weights, the score at the cut, and the spread of training scores."""

    weight: np.ndarray
    cut: float
    spread: float


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, label, features)`` of every labelled document outside the held-out fold.

    Only features are shuffled, never texts.  Of several texts under one id, the one with
    the lowest features counts.
    """
    def features(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        x = np.concatenate([surface_features(p) for p in slices(batch.column("text"))])
        first = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
        return {"features": pa.ListArray.from_arrays(first, x.ravel().astype(np.float32))}

    known = known_labels(labels, "quality").where("label IN (0, 1)")
    texts = docs.select("doc_id", "text").where(~held_out(F.col("doc_id")))
    return (map_batches(texts, features, ["doc_id"], "features array<float>")
            .join(known, "doc_id").groupBy("doc_id", "label").agg(F.min("features").alias("features")))


def preference_pairs(rows: DataFrame, sides: Mapping[int, Row],
                     per_row: int = PAIRS_PER_ROW) -> DataFrame:
    """Every row against ``per_row`` rows of the other label: ``(label, difference)``.

    The rows are put into ``per_row`` random orders, and each meets the last row of the other
    label before it.  An order is cut into pieces of about ``ORDERED_ROWS`` rows.  What comes
    first in a piece meets ``sides[label].features`` of the other label instead.
    """
    pieces = sum(side.n for side in sides.values()) // ORDERED_ROWS + 1

    def last(label: int, order: WindowSpec) -> Column:
        known = F.last(F.when(F.col("label") == label, F.col("features")), ignorenulls=True)
        return F.coalesce(known.over(order), F.lit(sides[label].features).cast("array<float>"))

    turns = rows.withColumn("turn", F.explode(F.lit(list(range(per_row)))))
    place = F.xxhash64("doc_id", "turn")
    order = (Window.partitionBy("turn", F.pmod(place, F.lit(pieces))).orderBy(place, "doc_id")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    other = F.when(F.col("label") == 1, last(0, order)).otherwise(last(1, order))
    return turns.select(F.col("label").cast("double").alias("label"), array_to_vector(
        F.zip_with("features", other, lambda own, met: (own - met).cast("double"))).alias("difference"))


def train(docs: DataFrame, labels: DataFrame, steps: int = 300, l2: float = 1e-4) -> RankingModel:
    """Fit on pairs of all labelled documents outside the held-out fold.

    Without labelled rows of both kinds every document scores the same, above the cut.
    """
    rows = labelled_features(docs, labels).persist()
    try:
        sides = {side.label: side for side in rows.groupBy("label").agg(
            F.count("*").alias("n"), F.min_by("features", F.xxhash64("doc_id")).alias("features")).collect()}
        if len(sides) < 2:
            return RankingModel(np.zeros(1), -1.0, 1.0)
        # A row of label 1 wins against all that it meets, one of label 0 loses.
        winner = LogisticRegression(featuresCol="difference", labelCol="label", fitIntercept=False,
                                    standardization=False, maxIter=steps, regParam=l2)
        # Sums over tasks differ in their last digits between runs; rounding drops those.
        weight = winner.fit(preference_pairs(rows, sides)).coefficients.toArray().round(6)
        score = sum((F.col("features")[i] * float(w) for i, w in enumerate(weight)), F.lit(0.0))
        share = sides[0].n / (sides[0].n + sides[1].n)
        (below, above), deviation = rows.select(score.alias("score")).agg(
            F.percentile_approx("score", [share * 0.98, min(1.0, share * 1.02)], QUANTILE_ACCURACY),
            F.stddev_pop("score")).first()
    finally:
        rows.unpersist()
    return RankingModel(weight, (below + above) / 2, deviation / 4 or 1.0)


def rank_quality(docs: DataFrame, model: RankingModel,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Documents with ``quality`` from 0 to 1, where ``THRESHOLD`` separates bad from good.

    ``columns`` names the document columns to keep (default all; one called ``quality`` is
    replaced).  Whole texts are read.  Null, empty and wordless texts all get one score.
    """
    base = np.log(THRESHOLD / (1 - THRESHOLD))

    def score(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        raw = np.concatenate([surface_features(p) @ model.weight if len(model.weight) > 1
                              else np.zeros(p.n) for p in slices(batch.column("text"))])
        return {"quality": pa.array(sigmoid((raw - model.cut) / model.spread + base))}

    return map_batches(docs, score, docs.columns if columns is None else columns, "quality double")


def run_quality_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its quality score and verdict, and whether it was kept from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return rank_quality(docs, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))
