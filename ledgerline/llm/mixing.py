"""Mix sources to target weights by hash thresholds.

Every source has a target in words.  A target above the source's size means whole
repeats of the source plus a remainder; the remainder is a share of the documents,
chosen by a hash of each document:

1. A document's hash is read as digits of ``DIGIT_BITS`` bits.  The words of each source
   are summed by the first digit, which gives a histogram with a bounded number of bars.
2. Bars are taken from the lowest up while they fit the budget.  The first one that does
   not fit is the boundary bucket; only its documents are summed again, by the next digit.
3. After the last digit each source has one 64-bit threshold.  Documents below it are in.

Thresholds are nested: a larger budget keeps every document of a smaller one.  No step
sorts documents, and the choice depends only on their contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .joins import broadcast_if_small, set_aside

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
DIGIT_BITS = 16
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)`` rows.

    Sources in code point order (null last) take ``weights`` in turn and share the sum of
    all sizes.  No target exceeds ``max_repeats`` times its source; what is cut off goes
    to the others by weight.  Equivalently every target is ``min(cap, level * weight)``
    for one common level.  Sources are taken in the order in which a rising level reaches
    their caps, so the level follows from running sums over one row per source.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(
        Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    ranked = (sizes.withColumn("weight", weight).withColumn("cap", cap)
              .withColumn("total", F.sum("source_size").over(everything)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    # The first source whose cap lies above its level sets the level of all after it.
    levels = ranked.withColumn("level", F.struct(
        F.row_number().over(by_cap).alias("place"), level.alias("value")))
    is_open = F.col("level.value") * F.col("weight") < F.col("cap")
    common = F.min(F.when(is_open, F.col("level"))).over(everything)["value"]
    return levels.select("source", "source_size", F.least(
        "cap", F.coalesce(common * F.col("weight"), F.col("cap"))).alias("target"))


def _digit(key: Column, level: int) -> Column:
    """Digit number ``level`` of a 64-bit hash, from the highest bits down."""
    shifted = F.shiftrightunsigned(key, 64 - DIGIT_BITS * (level + 1))
    return shifted.bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")


def remainder_thresholds(keyed: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(source, digits)``: the hash digits below which a source's documents are taken.

    ``keyed`` has ``(source, size, key)`` and ``budgets`` ``(source, budget)``.  The last
    digit's boundary bucket is taken whole if that comes nearer to the budget.
    """
    spark = keyed.sparkSession
    ensure_checkpoint_dir(spark)
    open_budgets = budgets.where("budget > 0").withColumn(
        "digits", F.array().cast("array<int>"))
    levels = 64 // DIGIT_BITS
    for level in range(levels):
        bounds = broadcast_if_small(
            open_budgets.select(F.col("source").alias("_source"), "budget", "digits"))
        inside = keyed.join(bounds, keyed["source"].eqNullSafe(bounds["_source"]))
        for i in range(level):
            inside = inside.where(_digit(F.col("key"), i) == F.col("digits")[i])
        bars = (inside.groupBy("source", "budget", "digits", _digit(F.col("key"), level).alias("bar"))
                .agg(F.sum("size").alias("words")))
        running = F.sum("words").over(
            Window.partitionBy("source").orderBy("bar").rowsBetween(Window.unboundedPreceding, 0))
        over = F.col("until") > F.col("budget")
        if level == levels - 1:
            over = F.col("until") - F.col("words") / 2 > F.col("budget")
        full = (1 << DIGIT_BITS)
        open_budgets = (
            bars.withColumn("until", running)
            .groupBy("source", "budget", "digits")
            .agg(F.coalesce(F.min(F.when(over, F.struct(
                "bar", (F.col("until") - F.col("words")).alias("below")))),
                F.struct(F.lit(full).alias("bar"), F.lit(0).cast("long").alias("below"))).alias("at"))
            .select("source", (F.col("budget") - F.col("at.below")).alias("budget"),
                    F.concat("digits", F.array("at.bar")).alias("digits"))
            .checkpoint())
    return open_budgets.select("source", "digits")


def below_threshold(key: Column, digits: Column) -> Column:
    """Whether a hash is smaller than a threshold given by its digits; null means no."""
    own = F.array(*[_digit(key, i) for i in range(64 // DIGIT_BITS)])
    return F.coalesce(own < digits, F.lit(False))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, columns: Sequence[str] | None = None) -> DataFrame:
    """Documents with ``mix``: ``size``, ``source_size``, ``target`` and ``repeats``.

    ``repeats`` says how often the mix takes the whole document, from 0 to
    ``max_repeats``.  The repeats of a source's documents add up to its target, give or
    take half of the document at its threshold and of those that equal it in id and text.  ``docs`` needs ``doc_id``, ``source`` and
    ``text``; ``columns`` names the ones to keep (default all).

    Documents without words have size 0 and change no sum.  A null source is a source of
    its own.  Rows with the same id and text share a hash, so they are taken alike.  An
    empty table gives an empty result.
    """
    wanted = [c for c in (docs.columns if columns is None else columns) if c.lower() != "mix"]
    names = docs.columns
    docs, own = set_aside(docs, "_source", "source_size", "target", "whole", "digits")
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select("source", word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", "text").alias("key")).checkpoint()
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
        .otherwise(F.lit(0)).cast("int")).checkpoint()
    budgets = targets.select("source", (
        F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    digits = remainder_thresholds(keyed, budgets)
    plan = (targets.join(digits.withColumnRenamed("source", "_s"),
                         F.col("source").eqNullSafe(F.col("_s")), "left")
            .select(F.col("source").alias("_source"), "source_size", "target", "whole", "digits")
            .checkpoint())
    key = F.xxhash64("doc_id", "text")
    return (docs.join(broadcast_if_small(plan), docs["source"].eqNullSafe(plan["_source"]), "left")
            .select(*[own[names.index(c)] for c in wanted], F.struct(
                word_count(docs["text"]).alias("size"), "source_size", "target",
                (F.col("whole") + below_threshold(key, F.col("digits")).cast("int"))
                .alias("repeats")).alias("mix")))


def repeat_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                     max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with its own columns."""
    docs, own = set_aside(docs, "mix")
    return (mix_sources(docs, weights, max_repeats).where("mix.repeats > 0")
            .withColumn("mix", F.explode(F.array_repeat(F.lit(1), F.col("mix.repeats"))))
            .select(*own))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words taken."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), columns=["doc_id"])
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.repeats")).cast("long").alias("taken"))
