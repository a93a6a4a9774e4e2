"""Benchmark decontamination: find benchmark passages inside training documents.

A benchmark item is cut into windows of ten words (a shorter item is one window).
A document contains a window when the same words follow each other in it, so the
search is a containment join of window shingles with document shingles:

1. Every window is written as its five-word shingles (one shingle if it is shorter).
2. The shingles are counted over all documents.  A contained window needs every one
   of its shingles, so one necessary prefix token is enough: its rarest shingle.
3. Documents are scanned once for these tokens.  A match fixes where the window would
   start; it must fit between the first and last word of the document.
4. What is left is compared over the whole length of the window.

Benchmark windows travel to the tasks in blocks of about ``block_rows``, one scan of the
documents for each block.  What a scan finds is stored before the next block is collected, so
a benchmark of any size needs the same memory.  Documents are judged where they were read;
they are only shuffled if several blocks find more texts than a broadcast can hold.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import bound_arrow_batches, ensure_checkpoint_dir
from ..sources.tables import read_table
from .joins import broadcast_if_small, set_aside
from .spans import merge_spans
from .textarrays import (NOT_ALPHANUMERIC, Words, gram_codes, map_batches, sequence_codes, slices, split_words)

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
BLOCK_ROWS = 250_000

_MATCHES = ("matches struct<words: long, spans: array<struct<first: long, last: long>>, "
            "items: array<string>>")


class TokenTable:
    """Sorted hashes with a bitmap in front, to test many hashes at once."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = np.unique(codes)
        self.mask = np.uint64((1 << max(16, int(len(self.codes) * 16).bit_length())) - 1)
        self.bitmap = np.zeros(int(self.mask) + 1, bool)
        self.bitmap[self.codes & self.mask] = True

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``codes`` that hold a known hash, and the number of that hash."""
        at = np.flatnonzero(self.bitmap[codes & self.mask])
        number = np.searchsorted(self.codes, codes[at])
        known = self.codes[np.minimum(number, len(self.codes) - 1)] == codes[at]
        return at[known], number[known]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS,
                      shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Distinct ``(item_id, code, words, shingles)`` of every benchmark text.

    ``code`` is the hash of the whole window and ``shingles`` its parts in order.
    """
    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        out = []
        for part in slices(batch.column("text")):
            words = split_words(part, NOT_ALPHANUMERIC)
            for first, last in zip(words.first[:-1], words.first[1:]):
                code, size = words.code[first:last], min(window, last - first)
                own = Words(code, code, code, np.array([0, len(code)]))
                whole, _ = gram_codes(own, size) if size else (code, None)
                parts, _ = gram_codes(own, min(shingle, size)) if size else (code, None)
                keep = size - min(shingle, size) + 1
                out.append([{"code": int(c), "words": int(size),
                             "shingles": parts[i:i + keep].view(np.int64).tolist()}
                            for i, c in enumerate(whole.view(np.int64))])
        kind = pa.list_(pa.struct([("code", pa.int64()), ("words", pa.int32()),
                                   ("shingles", pa.list_(pa.int64()))]))
        return {"windows": pa.array(out, kind)}

    cuts = map_batches(benchmark.select("item_id", "text"), cut, ["item_id"],
                       "windows array<struct<code: long, words: int, shingles: array<long>>>")
    return cuts.select("item_id", F.inline("windows")).distinct()


def _blocks(rows: DataFrame, key: str, block_rows: int) -> list[DataFrame]:
    count = -(-rows.count() // block_rows)
    return [rows.where(F.pmod(F.xxhash64(key), F.lit(count)) == i) for i in range(count)]


def shingle_frequencies(docs: DataFrame, shingles: DataFrame,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(shingle, size, uses)``: how often the documents use each given shingle."""
    bound_arrow_batches(docs.sparkSession)
    counted = None
    blocks = _blocks(shingles, "shingle", block_rows)
    for block in blocks:
        known = block.toPandas()
        tables = {int(size): TokenTable(rows["shingle"].to_numpy(np.int64).view(np.uint64))
                  for size, rows in known.groupby("size")}

        def count(batches):
            uses = {size: np.zeros(len(t.codes), np.int64) for size, t in tables.items()}
            for batch in batches:
                for part in slices(batch.column("text")):
                    words = split_words(part, NOT_ALPHANUMERIC)
                    for size, table in tables.items():
                        _, number = table.find(gram_codes(words, size)[0])
                        uses[size] += np.bincount(number, minlength=len(table.codes))
            for size, table in tables.items():
                used = np.flatnonzero(uses[size])
                yield pa.RecordBatch.from_pydict({
                    "shingle": table.codes[used].view(np.int64),
                    "size": np.full(len(used), size, np.int32), "uses": uses[size][used]})

        part = docs.select("text").mapInArrow(count, "shingle long, size int, uses long")
        if len(blocks) > 1:
            part = part.groupBy("shingle", "size").agg(F.sum("uses").alias("uses")).checkpoint()
        counted = part if counted is None else counted.union(part)
    if counted is None:
        return shingles.withColumn("uses", F.lit(0).cast("long"))
    return counted.groupBy("shingle", "size").agg(F.sum("uses").alias("uses"))


def prefix_tokens(windows: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Each distinct window with its rarest shingle, where that lies in it, and its items."""
    whole = windows.groupBy("code", "words", "shingles").agg(
        F.collect_set("item_id").alias("items"))
    size = F.col("words") - F.size("shingles") + 1
    parts = whole.select("code", "words", size.alias("size"),
                         F.posexplode("shingles").alias("offset", "shingle"))
    rarest = (parts.join(frequencies, ["shingle", "size"], "left")
              .groupBy("code", "words")
              .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "offset", "shingle",
                                  "size")).alias("rarest")))
    return whole.join(rarest, ["code", "words"]).select("code", "words", "items", "rarest.*")


def _matcher(block) -> object:
    """A function that adds the windows of one block to the matches found so far."""
    code = block["code"].to_numpy(np.int64).view(np.uint64)
    length, offset = (block[k].to_numpy(np.int64) for k in ("words", "offset"))
    items = [list(x) for x in block["items"]]
    by_size = {}
    for size in np.unique(block["size"]):
        rows = np.flatnonzero(block["size"].to_numpy() == size)
        tokens = block["shingle"].to_numpy(np.int64).view(np.uint64)[rows]
        rows = rows[np.argsort(tokens, kind="stable")]
        table = TokenTable(tokens)
        by_size[int(size)] = table, rows, np.searchsorted(np.sort(tokens),
                                                          table.codes), np.sort(tokens)

    def match(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Word positions and window numbers of every contained window."""
        starts, found = [], []
        doc_of = words.doc
        for size, (table, rows, first, tokens) in by_size.items():
            grams, at = gram_codes(words, size)
            hit, number = table.find(grams)
            last = np.append(first[1:], len(tokens))
            copies = (last - first)[number]
            place = np.repeat(at[hit], copies)
            step = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            window = rows[np.repeat(first[number], copies) + step]
            start, doc = place - offset[window], doc_of[place]
            fits = ((start >= words.first[doc])
                    & (start + length[window] <= words.first[doc + 1]))
            start, window = start[fits], window[fits]
            for n in np.unique(length[window]):
                same = np.flatnonzero(length[window] == n)
                same = same[sequence_codes(words.code, start[same], int(n)) == code[window[same]]]
                starts.append(start[same])
                found.append(window[same])
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *starts]), np.concatenate([none, *found])

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        n_words, spans, ids = [], [], []
        before = batch.column("matches").to_pylist() if "matches" in batch.schema.names else None
        for part in slices(batch.column("text")):
            words = split_words(part, NOT_ALPHANUMERIC)
            start, window = match(words)
            doc = np.searchsorted(words.first, start, side="right") - 1
            order = np.lexsort((start, doc))
            start, window, doc = start[order], window[order], doc[order]
            cut = np.searchsorted(doc, np.arange(part.n + 1))
            for d in range(part.n):
                old = before[part.rows[d]] if before else None
                own = slice(cut[d], cut[d + 1])
                n_words.append(int(words.first[d + 1] - words.first[d]))
                if cut[d] == cut[d + 1] and not old:
                    spans.append([])
                    ids.append([])
                    continue
                low = start[own] - words.first[d]
                high = low + length[window[own]]
                if old and old["spans"]:
                    low = np.append(low, [x["first"] for x in old["spans"]])
                    high = np.append(high, [x["last"] for x in old["spans"]])
                spans.append(merge_spans(low, high))
                ids.append(sorted({i for w in np.unique(window[own]) for i in items[w]}
                                  | set(old["items"] if old else [])))
        kind = pa.struct([("words", pa.int64()), ("spans", pa.list_(
            pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("items", pa.list_(pa.string()))])
        return {"matches": pa.array([{"words": n, "spans": s, "items": i}
                                     for n, s, i in zip(n_words, spans, ids)], kind)}

    return run


def _earlier_matches(docs: DataFrame, blocks: Sequence[DataFrame]) -> DataFrame:
    """``(key, matches)``: what the blocks find in each text, by the hash of the text."""
    texts = docs.select(F.xxhash64("text").alias("key"), "text")
    found = None
    for block in blocks:
        part = (map_batches(texts, _matcher(block.toPandas()), ["key"], _MATCHES)
                .where(F.size("matches.spans") > 0).dropDuplicates(["key"]).checkpoint())
        found = part if found is None else found.union(part)
    return found.groupBy("key").agg(F.struct(
        F.first("matches.words").alias("words"),
        F.flatten(F.collect_list("matches.spans")).alias("spans"),
        F.flatten(F.collect_list("matches.items")).alias("items")).alias("matches")).checkpoint()


def find_contamination(docs: DataFrame, benchmark: DataFrame,
                       columns: Sequence[str] | None = None, window: int = WINDOW_WORDS,
                       shingle: int = SHINGLE_WORDS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Documents with ``matches``: their word count, hit word spans and benchmark items.

    ``docs`` needs ``text`` and ``benchmark`` needs ``item_id`` and ``text``.  ``columns``
    names the document columns to keep (default all; one called ``matches`` is replaced).
    Words are runs of ASCII letters and digits and of non-ASCII characters, compared
    without regard to ASCII case.  Spans count words from 0, last word excluded.

    A null or empty text has no words and no match.  Items without words match nothing;
    an item without id marks words but is not listed.  Repeated items and repeated
    documents count as often as they are given, each document on its own.  An empty
    benchmark leaves every document clean.
    """
    columns = [c for c in (docs.columns if columns is None else columns) if c.lower() != "matches"]
    docs = docs.select(*dict.fromkeys([*columns, "text"]))
    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    windows = benchmark_windows(texts, window, shingle)
    shingles = windows.select(
        F.explode("shingles").alias("shingle"),
        (F.col("words") - F.size("shingles") + 1).alias("size")).distinct()
    ensure_checkpoint_dir(docs.sparkSession)
    tokens = prefix_tokens(windows, shingle_frequencies(docs, shingles, block_rows)).checkpoint()
    *earlier, last = _blocks(tokens, "code", block_rows) or [tokens]
    if earlier:
        found = broadcast_if_small(_earlier_matches(docs, earlier))
        docs = docs.join(found, F.xxhash64(docs["text"]) == found["key"], "left").select(
            *[docs[f"`{c}`"] for c in docs.columns], found["matches"])
    return map_batches(docs, _matcher(last.toPandas()), columns, _MATCHES)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    docs, own = set_aside(docs, "matches")
    return find_contamination(docs, benchmark).where(F.size("matches.spans") == 0).select(*own)


def run_benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark windows, and the items found."""
    found = find_contamination(read_table(spark, tables_dir, "documents"),
                               read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    hit = F.aggregate("matches.spans", F.lit(0).cast("long"),
                      lambda n, span: n + span["last"] - span["first"])
    return found.select(
        "doc_id", F.col("matches.words").alias("n_words"), hit.alias("n_hit"),
        F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("matches.items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))
