"""How far the sources of each language differ in the words they use.

Every source of a language is a sparse vector: how often each of the language's terms
occurs in it.  With a share for every term, absent ones included, the divergence of source
p from source q is the sum of ``(p - q) ** 2 / q`` over all terms.

Sources are compared in pairs.  The terms of a language have ids, and are cut into blocks of
neighbouring ids.  For each pair and block, two arrays of term ids and counts, sorted by id,
meet in one row.  The shorter one is searched in the longer one, which finds the terms of both.
These, the terms of one side and the absent terms each have a price of their own, in both
directions.  The sums over blocks are exact, since all shares are whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .joins import broadcast_if_small

# What lies between terms: all of ASCII but letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
REPORTED_TERMS = 200
SHARES = 10 ** 9
BLOCK_BITS = 9
# Text of one source that a task counts at a time.
TEXT_BYTES = 4 << 20


def term_counts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms of some texts: how often each occurs, and in how many texts."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_TERMS)
    terms = pieces.flatten().dictionary_encode()
    code = terms.indices.to_numpy()
    text = pc.list_parent_indices(pieces).to_numpy()
    in_texts = np.unique(text * len(terms.dictionary) + code) % max(len(terms.dictionary), 1)
    return (terms.dictionary, np.bincount(code, minlength=len(terms.dictionary)),
            np.bincount(in_texts, minlength=len(terms.dictionary)))


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, count, documents)`` of ``(lang, source, text)`` rows."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.binary_length(batch.column("text")).to_numpy()
            groups = pa.table([batch.column("lang"), batch.column("source"), np.arange(len(size))],
                              names=["lang", "source", "row"])
            groups = groups.group_by(["lang", "source"]).aggregate([("row", "list")])
            for group in groups.to_pylist():
                row = np.array(group["row_list"])
                part = np.cumsum(size[row]) // TEXT_BYTES
                for some in np.split(row, np.flatnonzero(np.diff(part)) + 1):
                    terms, count, documents = term_counts(batch.column("text").take(pa.array(some)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([group["lang"]] * len(terms), pa.string()),
                        pa.array([group["source"]] * len(terms), pa.string()),
                        terms.cast(pa.string()), pa.array(count), pa.array(documents)],
                        names=["lang", "source", "term", "count", "documents"])

    found = docs.mapInArrow(
        rows, "lang string, source string, term string, count long, documents long")
    # Dealt by language and term, so that counting per language needs no second shuffle.
    return (found.where("term <> ''").repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))


def _divide(value: Column, by: Column) -> Column:
    """Whole part of a quotient of 64-bit integers."""
    return F.call_function("div", value, by)


def share(count: Column, total: Column) -> Column:
    """``1 + floor(SHARES * (count + 1) / total)``, by long division in steps that fit 64 bits."""
    whole, rest = F.lit(0).cast("long"), count + 1
    for _ in range(3):
        rest = rest * 1000
        whole = whole * 1000 + _divide(rest, total)
        rest = rest % total
    return (whole + 1).cast("int")


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What each term adds to the divergence of share p from share q."""
    return (p - q) ** 2 // q


def pair_divergence(ids: tuple[np.ndarray, np.ndarray], shares: tuple[np.ndarray, np.ndarray],
                    absent: tuple[int, int], terms: int) -> tuple[int, int]:
    """Divergence of two sources from each other over a block of ``terms`` terms, both ways.

    ``ids`` are sorted, ``shares`` belong to them, and ``absent`` is the share of a term
    that the source does not have.
    """
    long = int(len(ids[1]) > len(ids[0]))
    at = np.searchsorted(ids[long], ids[1 - long])
    at[at == len(ids[long])] = 0
    both = ids[long][at] == ids[1 - long] if len(ids[long]) else np.zeros(len(at), bool)
    alone = np.ones(len(ids[long]), bool)
    alone[at[both]] = False
    neither = terms - len(ids[0]) - len(ids[1]) + int(both.sum())
    # Shares of the longer and of the shorter side: terms of both, of one, of none.
    kinds = [(shares[long][at[both]], shares[1 - long][both], 1),
             (shares[long][alone], np.int64(absent[1 - long]), 1),
             (np.int64(absent[long]), shares[1 - long][~both], 1),
             (np.int64(absent[long]), np.int64(absent[1 - long]), neither)]
    ways = (sum(int(np.sum(price(a, b))) * n for a, b, n in kinds),
            sum(int(np.sum(price(b, a))) * n for a, b, n in kinds))
    return ways if long == 0 else ways[::-1]


def _price_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two rows ``(lang, source, item, value)`` for each pair of sources and block."""
    for batch in batches:
        columns = [batch.column(name) for name in ("ids", "other_ids", "shares", "other_shares")]
        flat = [(c.flatten().to_numpy().astype(np.int64),
                 np.concatenate([[0], np.cumsum(c.value_lengths().to_numpy())])) for c in columns]
        absent, other_absent, terms = (
            batch.column(name).to_pylist() for name in ("absent", "other_absent", "terms"))
        values = np.zeros((2, batch.num_rows), np.int64)
        for row in range(batch.num_rows):
            a, b, p, q = (x[first[row]:first[row + 1]] for x, first in flat)
            values[:, row] = pair_divergence(
                (a, b), (p, q), (absent[row], other_absent[row]), terms[row])
        lang, source, item = (batch.column(name) for name in ("lang", "source", "item"))
        for one, other, value in ((source, item, values[0]), (item, source, values[1])):
            yield pa.RecordBatch.from_arrays([lang, one, other, pa.array(value)],
                                             names=["lang", "source", "item", "value"])


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                       F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                  reported_terms: int = REPORTED_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` gives the divergence of a source from each other source of its language.
    Part ``term`` gives the terms that it uses more than its language does, up to
    ``reported_terms`` of them.  Higher values rank first, ties by item.

    Terms are runs of letters and non-ASCII characters.  Those in fewer than
    ``least_documents`` documents of a language are left out; each row is a document.
    ``docs`` needs ``text``, ``lang`` and ``source``, whose nulls count as empty; other
    columns don't matter.  A language without terms has pairs of value 0.  An empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                         for c in ("lang", "source", "text")])
    counts = count_terms(docs).checkpoint()
    terms = (counts.groupBy("lang", "term")
             .agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
             .where(F.col("documents") >= least_documents)
             # Blocks are then full of one language's terms.
             .sortWithinPartitions("lang")
             .select("lang", "term", "lang_count", F.monotonically_increasing_id().alias("id"))
             .checkpoint())
    kept = counts.join(terms, ["lang", "term"]).drop("documents").checkpoint()

    languages = (docs.select("lang").distinct().join(
        terms.groupBy("lang").agg(F.count("*").alias("all_terms"),
                                  F.sum("lang_count").alias("lang_words")), "lang", "left")
        .select("lang", F.coalesce("all_terms", F.lit(0)).alias("all_terms"),
                (F.col("lang_words") + F.col("all_terms")).alias("lang_total")))
    words = kept.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    total = F.greatest(F.coalesce("words", F.lit(0)) + F.col("all_terms"), F.lit(1))
    groups = (docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left")
              .join(languages, "lang").select("lang", "source", "lang_total", total.alias("total"))
              .checkpoint())
    shared = kept.join(broadcast_if_small(groups), ["lang", "source"]).withColumn(
        "share", share(F.col("count"), F.col("total")))

    used = shared.select("lang", "source", F.col("term").alias("item"), F.col("share").cast("long").alias("p"),
                         share(F.col("lang_count"), F.col("lang_total")).cast("long").alias("q"))
    excess = F.col("p") - F.col("q")
    typical = _ranked(used.where("p > q").withColumn("value", _divide(excess * excess, F.col("q"))),
                      "term").where(F.col("rank") <= reported_terms)
    return _ranked(_pairs(shared, terms, groups), "pair").unionByName(typical)


def _pairs(shared: DataFrame, terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the divergence of each source from each other one."""
    block = F.shiftright("id", BLOCK_BITS)
    # Every language also has a block without terms, so that no pair is missing.
    blocks = (terms.groupBy("lang", block.alias("block")).agg(F.count("*").alias("terms"))
              .unionByName(groups.select("lang").distinct().select(
                  "lang", F.lit(-1).cast("long").alias("block"), F.lit(0).cast("long").alias("terms"))))
    arrays = shared.groupBy("lang", "source", block.alias("block")).agg(F.sort_array(F.collect_list(
        F.struct(F.col("id").bitwiseAND((1 << BLOCK_BITS) - 1).cast("int").alias("id"), "share")))
        .alias("used"))
    none = F.array().cast("array<int>")
    sides = (blocks.join(broadcast_if_small(groups), "lang").join(arrays, ["lang", "source", "block"], "left")
             .select("lang", "block", "terms", "source", share(F.lit(0), F.col("total")).alias("absent"),
                     F.coalesce("used.id", none).alias("ids"),
                     F.coalesce("used.share", none).alias("shares")).checkpoint())
    others = sides.select("lang", "block", F.col("source").alias("item"),
                          *[F.col(c).alias(f"other_{c}") for c in ("absent", "ids", "shares")])
    pairs = sides.join(others, ["lang", "block"]).where("source < item")
    return (pairs.mapInArrow(_price_pairs, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def run_source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence between the sources of each language of the documents, and their typical terms."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
