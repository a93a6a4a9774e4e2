"""N-gram Jaccard join: link documents that share most of their word shingles.

Documents and shingles form a sparse incidence matrix M, and M times its transpose holds
the overlap of every two documents.  Only overlaps of at least 80% matter, which allows to
multiply small blocks of M alone and still miss no link:

1. **Columns.**  Shingles are put in one order for all documents: those of rare words first,
   those of frequent words later, and those that are known to be common last.  Two sets of
   sizes a <= b that link must share one of the first ``a - 0.8 a + 1`` shingles of each.
   Only these are shuffled.  The later the first shared shingle comes, the less is left to
   share, which bounds the size of the other set.  Texts that share a shingle within these
   bounds are put in a group.  Common shingles matter only to texts made of them.
2. **Blocks.**  Each group's texts are brought together once.  A group of more than
   ``BLOCK_DOCS`` texts is cut into blocks, and every two blocks are multiplied by
   themselves, so no task holds more than two blocks.
3. **Product.**  Overlap counts are summed over slabs of columns.  Pairs below the bound
   that their sizes set are discarded, and each block returns one row per linked text.
4. The links of all blocks are joined to connected components.

Copies of a text are one row of M.  Texts are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from ..session import bound_arrow_batches, ensure_checkpoint_dir
from ..sources.tables import read_table
from .joins import broadcast_if_small, set_aside
from .textarrays import (WHITE_SPACE, Slice, Words, gram_codes, map_batches, sequence_codes, slices,
                         split_words)

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BLOCK_DOCS = 512
COMMON_USES = 4
COMMON_SHINGLES = 1 << 19
COMMON_WORDS = 1 << 16
COUNTED_WORDS = 1 << 21
_COLUMNS = 4096
_RANKS = 500


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and hash of every shingle, repeats included."""
    code, at = gram_codes(words, SHINGLE_WORDS)
    docs, places, codes = [words.doc[at]], [at], [code]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(words.counts == n)
        docs.append(short)
        places.append(words.first[short])
        codes.append(sequence_codes(words.code, words.first[short], n) if len(short) else code[:0])
    return np.concatenate(docs), np.concatenate(places), np.concatenate(codes)


def _distinct(doc: np.ndarray, code: np.ndarray, place: np.ndarray) -> np.ndarray:
    """One row of each document's equal shingles, by document and place in the common order."""
    order = np.lexsort((code, place, doc)) if place is not code else np.lexsort((code, doc))
    doc, code = doc[order], code[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (code[1:] != code[:-1])
    return order[new]


def shingle_sets(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of each distinct five-word shingle, in order of documents.

    A text of fewer words has one shingle, all of it; a text without words has none.
    """
    doc, _, code = _shingles(split_words(part, WHITE_SPACE))
    rows = _distinct(doc, code, code)
    return doc[rows], code[rows]


def linked(overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with this overlap reach the similarity."""
    return (overlap > 0) & (100 * overlap >= SIMILARITY_PERCENT * (a + b - overlap))


class CommonOrder:
    """Places shingles in one order for all documents, from likely rare to common."""

    def __init__(self, shingles: np.ndarray, words: np.ndarray, levels: np.ndarray) -> None:
        self.rank = np.argsort(shingles)
        self.shingles = shingles[self.rank]
        by_code = np.argsort(words)
        self.words, self.levels = words[by_code], levels[by_code]

    def place(self, words: Words, at: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Sort key of each shingle; it depends on the shingle's words alone."""
        level = np.zeros(len(words.code) + SHINGLE_WORDS, np.uint64)
        if len(self.words):
            known = np.minimum(np.searchsorted(self.words, words.code), len(self.words) - 1)
            level[:len(known)] = np.where(self.words[known] == words.code, self.levels[known], 0)
        total = np.zeros(len(at), np.uint64)
        full = words.first[words.doc[at] + 1] - at >= SHINGLE_WORDS
        for i in range(SHINGLE_WORDS):
            total += level[at + i]
        place = np.where(full, total, 0).astype(np.uint64) << np.uint64(54) | code >> np.uint64(10)
        if len(self.shingles):
            known = np.minimum(np.searchsorted(self.shingles, code), len(self.shingles) - 1)
            common = self.shingles[known] == code
            place[common] = np.uint64(1 << 63) + self.rank[known[common]].astype(np.uint64)
        return place


def common_order(texts: DataFrame) -> CommonOrder:
    """Learn from all texts which words and shingles are common.

    Every task adds up what about ``COUNTED_WORDS`` words use several times, and the sums
    tell what is common overall.  Both lists only order shingles.  A shingle missing from them, or from their
    bounded number of places, costs time but no link.
    """
    def used_often(kind: str, codes: list[np.ndarray], least: int) -> pa.RecordBatch:
        code = np.concatenate(codes)
        codes.clear()
        code.sort()
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
        uses = np.diff(np.append(first, len(code)))
        often = uses >= least
        return pa.RecordBatch.from_pydict({
            "kind": [kind] * int(often.sum()), "code": code[first[often]].view(np.int64),
            "uses": uses[often]}, schema=pa.schema(
                [("kind", pa.string()), ("code", pa.int64()), ("uses", pa.int64())]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_words, all_shingles, held = [], [], 0
        for part in (part for batch in batches for part in slices(batch.column("text"))):
            words = split_words(part, WHITE_SPACE)
            all_words.append(words.code)
            doc, _, code = _shingles(words)
            all_shingles.append(code[_distinct(doc, code, code)])
            held += len(words.code)
            if held >= COUNTED_WORDS:
                yield used_often("word", all_words, 8)
                yield used_often("shingle", all_shingles, 2)
                held = 0
        if held:
            yield used_often("word", all_words, 8)
            yield used_often("shingle", all_shingles, 2)

    ensure_checkpoint_dir(texts.sparkSession)
    counts = (texts.select("text").mapInArrow(count, "kind string, code long, uses long")
              .groupBy("kind", "code").agg(F.sum("uses").alias("uses"))
              .where(F.col("uses") >= COMMON_USES).checkpoint())

    def most_used(kind: str, limit: int) -> tuple[np.ndarray, np.ndarray]:
        found = (counts.where(F.col("kind") == kind).select("code", "uses")
                 .orderBy(F.desc("uses"), "code").limit(limit).toPandas())[::-1]
        return found["code"].to_numpy(np.int64).view(np.uint64), found["uses"].to_numpy(np.int64)

    words, uses = most_used("word", COMMON_WORDS)
    return CommonOrder(most_used("shingle", COMMON_SHINGLES)[0], words,
                       np.minimum(2 * np.log2(np.maximum(uses, 1)), 100).astype(np.uint64))


def leading_shingles(texts: DataFrame, order: CommonOrder) -> DataFrame:
    """``(code, size, key)``: the shingles of each text that a linked text must share one of.

    ``size`` packs two numbers, to keep the shuffled rows short: the size of the text's set,
    and in the last 7 bits how many 500ths of the set come before the shingle.
    """
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            once = np.zeros(len(keys), bool)
            once[np.unique(keys, return_index=True)[1]] = True
            for part in slices(batch.column("text")):
                words = split_words(part, WHITE_SPACE)
                doc, at, code = _shingles(words)
                rows = _distinct(doc, code, order.place(words, at, code))
                doc, code = doc[rows], code[rows]
                n = np.bincount(doc, minlength=part.n)
                rank = np.arange(len(doc)) - (np.cumsum(n) - n)[doc]
                needed = -(-SIMILARITY_PERCENT * n // 100)
                keep = (rank <= (n - needed)[doc]) & once[part.rows.start:part.rows.stop][doc]
                total = n[doc[keep]]
                yield pa.RecordBatch.from_pydict({
                    "code": code[keep].view(np.int64),
                    "size": total << 7 | _RANKS * rank[keep] // total,
                    "key": keys[part.rows.start:part.rows.stop][doc[keep]]})

    return texts.select("key", "text").mapInArrow(lead, "code long, size long, key long")


def candidate_groups(leading: DataFrame) -> DataFrame:
    """``(lead, key, n)``: texts that share a leading shingle and have sizes that can link.

    If the first shingle that two sets share has ``r`` others before it in a set of ``n``,
    they share at most ``n - r``.  A similarity of ``s`` then needs the other set to have
    ``(n - r) (1 + s) / s - n`` shingles at most.  A group ends where no smaller text allows
    the next size, and is named after its smallest text.  Any two texts that link are in a
    group.
    """
    n, rank = F.shiftright("size", 7), F.col("size").bitwiseAND(127)
    # Both sides of the bound are multiplied by s and _RANKS, to stay with whole numbers.
    allowed = n * ((100 + SIMILARITY_PERCENT) * (_RANKS - rank) - SIMILARITY_PERCENT * _RANKS)
    needed = F.lit(SIMILARITY_PERCENT * _RANKS)
    by_size = Window.partitionBy("code").orderBy("size", "key")
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    sized = leading.withColumns({"n": n, "allowed": allowed})
    opens = F.coalesce(F.max("allowed").over(before) < F.col("n") * needed, F.lit(True))
    runs = sized.withColumn("opens", opens).withColumn(
        "lead", F.last(F.when(F.col("opens"), F.struct("key", "n")), ignorenulls=True).over(
            by_size.rowsBetween(Window.unboundedPreceding, 0)))
    members = runs.where((F.col("lead.key") != F.col("key"))
                         & (F.col("allowed") >= F.col("lead.n") * needed))
    return members.select(F.col("lead.key").alias("lead"), F.inline(F.array(
        F.struct("key", "n"), F.col("lead")))).distinct()


def block_pairs(groups: DataFrame) -> DataFrame:
    """``(block, key)``: groups cut so that every two texts of a group share a block."""
    place = F.row_number().over(Window.partitionBy("lead").orderBy("n", "key")) - 1
    sizes = groups.groupBy("lead").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("parts"))
    part = F.floor(F.col("place") / BLOCK_DOCS).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (groups.withColumn("place", place).join(sizes, "lead")
            .select("lead", "key", part.alias("part"), other.alias("other"))
            .select(F.xxhash64("lead", F.least("part", "other"), F.greatest("part", "other"))
                    .alias("block"), "key"))


def multiply(doc: np.ndarray, code: np.ndarray, docs: int) -> np.ndarray:
    """Overlap counts of all documents of a block, summed over slabs of shared columns."""
    _, column, uses = np.unique(code, return_inverse=True, return_counts=True)
    shared = uses > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    doc, column = doc[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    overlap = np.zeros((docs, docs), np.float32)
    for low in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        slab = np.zeros((docs, min(_COLUMNS, int(shared.sum()) - low)), np.float32)
        slab[doc[a:b], column[a:b] - low] = 1
        overlap += slab @ slab.T
    return overlap.astype(np.int64)


def linked_groups(links: np.ndarray) -> np.ndarray:
    """For each document of a block the first one that its links lead to."""
    label = np.arange(len(links))
    while True:
        least = np.minimum(label, np.where(links, label, len(links)).min(1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def block_links(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    """``(hub, key)``: texts under one hub are linked, directly or through others."""
    def multiply_blocks(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("key", "ascending")]).combine_chunks()
        block, key = (table.column(c).to_numpy() for c in ("block", "key"))
        cuts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        hubs, keys = [], []
        for low, high in zip(cuts, np.append(cuts[1:], len(block))):
            docs, codes = [], []
            for part in slices(table.column("text").slice(low, high - low)):
                doc, code = shingle_sets(part)
                docs.append(doc + part.rows.start)
                codes.append(code)
            doc = np.concatenate(docs)
            n = np.bincount(doc, minlength=high - low)
            overlap = multiply(doc, np.concatenate(codes), high - low)
            label = linked_groups(linked(overlap, n[:, None], n[None, :]))
            together = np.bincount(label, minlength=len(label))[label] > 1
            hubs.append(key[low + label[together]])
            keys.append(key[low:high][together])
        return pa.table({"hub": np.concatenate(hubs), "key": np.concatenate(keys)})

    rows = blocks.join(texts, "key").select("block", "key", "text")
    # Blocks are small, so each call takes several of them.
    bins = max(1, blocks.count() // 1024)
    return (rows.groupBy(F.pmod(F.xxhash64("block"), F.lit(bins)).alias("bin"))
            .applyInArrow(multiply_blocks, "hub long, key long").distinct())


def _components(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` with ``n_shingles`` and ``component``, a number for each component."""
    ensure_checkpoint_dir(docs.sparkSession)
    bound_arrow_batches(docs.sparkSession)
    texts = docs.select(F.xxhash64("text").alias("key"), "text")
    groups = candidate_groups(leading_shingles(texts, common_order(docs))).checkpoint()
    blocks = block_pairs(groups).checkpoint()
    keys = broadcast_if_small(blocks.select("key").distinct().checkpoint())
    members = texts.join(keys, "key").groupBy("key").agg(F.first("text").alias("text"))
    labels = component_labels(block_links(members, blocks), "key", "hub")

    def count(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        sizes = [np.bincount(shingle_sets(p)[0], minlength=p.n) for p in slices(batch.column("text"))]
        return {"n_shingles": pa.array(np.concatenate(sizes).astype(np.int64))}

    counted = map_batches(docs.withColumn("_key", F.xxhash64("text")), count,
                          [*columns, "_key"], "n_shingles long").checkpoint()
    labels = broadcast_if_small(labels.select(F.col("key").alias("_node"), "component_id"))
    return counted.join(labels, F.col("_key") == F.col("_node"), "left").select(
        *columns, "n_shingles", F.coalesce("component_id", "_key").alias("component"))


def near_duplicate_components(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Documents with ``n_shingles`` and ``component_id``, the smallest ``doc_id`` linked.

    Words are runs without white space, compared without regard to ASCII case.  Two
    documents link when their sets of distinct five-word shingles have a similarity of 0.8
    or more; components follow links through any number of documents.  ``columns`` names
    the document columns to keep: ``doc_id`` and others, but not ``text``.

    A null or wordless text has 0 shingles and its own ``doc_id`` as component.  Repeated
    rows and ids are kept, and null ids are passed over as the smallest one.  An empty
    table gives an empty result.
    """
    placed = _components(docs, columns)
    least = placed.where("n_shingles > 0").groupBy(F.col("component").alias("_c")).agg(
        F.min("doc_id").alias("_least"))
    return placed.join(least, F.col("component") == F.col("_c"), "left").select(
        *columns, "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("_least")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each component, with its own columns.

    The one with the smallest ``doc_id`` stays (of several texts under it, the one with the
    lowest hash).  Documents without words all stay.  Only the ids and text hashes of the
    documents that go are joined with the texts.
    """
    docs, own = set_aside(docs, "_text_key", "_id", "_key", "_stays")
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    row = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_text_key")
    placed = _components(keyed, ["doc_id", "_text_key"]).where("n_shingles > 0").withColumn("row", row)
    best = placed.groupBy(F.col("component").alias("_c")).agg(
        F.min("row").alias("best"), F.count("*").alias("rows")).where("rows > 1")
    copies = placed.join(best, F.col("component") == F.col("_c")).groupBy("row", "best").agg(
        F.count("*").alias("rows")).where("row != best OR rows > 1")
    gone = broadcast_if_small(copies.select(
        F.col("row.doc_id").alias("_id"), F.col("row._text_key").alias("_key"),
        (F.col("row") == F.col("best")).alias("_stays")).checkpoint())
    found = keyed.join(gone, F.col("doc_id").eqNullSafe(F.col("_id"))
                       & (F.col("_text_key") == F.col("_key")), "left")
    once = found.where("_stays").dropDuplicates(["_id", "_key"])
    return found.where("_stays IS NULL").unionByName(once).select(*own)


def run_ngram_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its shingle set and the component of near copies it is in."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"), ["doc_id"])
