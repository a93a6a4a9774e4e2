"""Find every passage of 200 bytes or more that a corpus holds more than once.

Sorting all suffixes of a corpus is out of reach, and not needed: two equal strings of
``length`` bytes pick the same anchor, the ``GRAM`` bytes of lowest hash within them.

1. **Anchors.**  Each text gives the anchors of all its strings, about one for 60 bytes.
   Only hashes are shuffled.  An anchor found in one place alone is dropped.
2. **Copies.**  Around an anchor lies the stretch with all strings that contain it.  Places
   where the whole stretch is equal are counted, and go on as one stretch with a weight.
   If an anchor has no other stretch, all strings of it repeat and nothing is left to compare.
3. **Suffix order.**  Where stretches of an anchor differ, they are laid below each other and
   a positional Burrows-Wheeler transform keeps their suffixes sorted.  Backward extension
   takes all its intervals on by one letter at a time, so common prefixes appear in
   increasing length.  It stops at ``length``: suffixes still together by then are equal.
4. The spans found at all places are joined for each text.

Copies of a text are worked on once; texts are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .joins import broadcast_if_small, set_aside
from .spans import merge_spans
from .textarrays import Slice, map_batches, mix, prefix_codes, slices

LENGTH = 200
GRAM = 80
STRETCHES_PER_BLOCK = 5000
STRETCHES_PER_TASK = 5000
ABSENT = 0xFF  # never a byte of UTF-8 text
_U = np.uint64


def anchors(part: Slice, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, hash and stretch hash of the anchors of all strings of ``length`` bytes."""
    data, size = part.data, len(part.data)
    ends = np.repeat(part.offsets[1:], np.diff(part.offsets))
    strings = np.flatnonzero(np.arange(size) + length <= ends)
    if not len(strings):
        return strings, np.zeros(0, _U), np.zeros(0, _U)
    code = prefix_codes(data)
    grams = code(np.arange(size - gram + 1), np.arange(gram, size + 1))
    bits = _U(size.bit_length())
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=_U)
    wanted, reach = length - gram + 1, 1
    while reach * 2 <= wanted:
        least = np.minimum(least[:len(least) - reach], least[reach:])
        reach *= 2
    rest = wanted - reach
    least = np.minimum(least[:len(least) - rest], least[rest:])
    place = np.unique(least[strings] & ((_U(1) << bits) - _U(1))).astype(np.int64)
    doc = np.searchsorted(part.offsets, place, side="right") - 1
    low = np.maximum(part.offsets[doc], place + gram - length)
    high = np.minimum(part.offsets[doc + 1], place + length)
    return place, grams[place], mix(code(low, high) + (place - low).astype(_U))


def anchor_places(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """``(anchor, stretch, key, place, copies)`` of every distinct text of a batch."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, first, copies = np.unique(batch.column("key").to_numpy(), return_index=True,
                                            return_counts=True)
            for part in slices(batch.column("text").take(pa.array(first))):
                place, anchor, stretch = anchors(part, length, gram)
                doc = np.searchsorted(part.offsets, place, side="right") - 1
                row = doc + part.rows.start
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor.view(np.int64), "stretch": stretch.view(np.int64),
                    "key": keys[row], "place": (place - part.offsets[doc]).astype(np.int32),
                    "copies": copies[row].astype(np.int32)})

    return texts.mapInArrow(find, "anchor long, stretch long, key long, place int, copies int")


def aligned(stretches: pa.Array, ahead: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Stretches as rows of letters with their anchors below each other, given by column.

    ``ABSENT`` fills columns before and after a stretch.
    """
    stretches = stretches.cast(pa.large_binary())
    _, offsets, data = stretches.buffers()
    ends = np.frombuffer(offsets, np.int64)[stretches.offset:stretches.offset + len(stretches) + 1]
    row = np.repeat(np.arange(len(stretches)), np.diff(ends))
    column = np.arange(ends[0], ends[-1]) - (ends[:-1] + ahead - (length - gram))[row]
    letters = np.full((2 * length - gram, len(stretches)), ABSENT, np.uint8)
    letters[column, row] = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]
    return letters


def repeated_parts(letters: np.ndarray, block: np.ndarray, copies: np.ndarray, length: int,
                   gram: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last column at which a repeated string of each stretch starts (-1: none).

    A positional Burrows-Wheeler transform: going back through the columns, the stretches of
    a block stay sorted by what follows.  Each step puts one letter before the strings of all
    intervals at once, so their common prefixes grow by one.  ``differ`` holds the column at
    which a stretch stops being equal to the one sorted before it; once ``length`` letters
    lie between, both are in one interval, and no longer prefixes are asked for.
    """
    width, n = letters.shape
    order = np.argsort(block, kind="stable")
    differ = np.full(n + 1, width, np.int32)
    number = np.unique(block, return_inverse=True)[1].astype(np.int32) * 256
    first, last = np.full(n, -1, np.int32), np.full(n, -1, np.int32)
    for column in range(width - 1, -1, -1):
        key = (number + letters[column])[order]
        if not length - gram <= column < length:
            step = np.argsort(key, kind="stable")
            order, key = order[step], key[step]
            between = np.repeat(step + 1, 2)[1:-1]
            differ[1:n] = np.minimum.reduceat(differ, between)[::2] if n > 1 else width
        new = np.append(True, key[1:] != key[:-1])
        differ[:n][new] = column
        if column <= length - gram:
            starts = np.flatnonzero(differ[:n] < column + length)
            uses = np.add.reduceat(copies[order], starts)
            again = order[np.repeat(uses > 1, np.diff(np.append(starts, n)))]
            again = again[(letters[column, again] != ABSENT)
                          & (letters[column + length - 1, again] != ABSENT)]
            first[again] = column
            last[again] = np.maximum(last[again], column)
    return first, last


def compare_stretches(stretches: DataFrame, bins: int, length: int, gram: int) -> DataFrame:
    """``(anchor, stretch, first, last)``: the repeated part of stretches, from the anchor on.

    It is in one piece, as every repeated string of a stretch holds the anchor.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, ahead, copies = (table.column(c).to_numpy() for c in ("block", "ahead", "copies"))
        letters = aligned(table.column("bytes").combine_chunks(), ahead, length, gram)
        first, last = repeated_parts(letters, block, copies, length, gram)
        found = pa.array(np.flatnonzero(first >= 0))
        return (table.select(["anchor", "stretch"])
                .append_column("first", pa.array(first + gram - length, pa.int64()))
                .append_column("last", pa.array(last + gram, pa.int64())).take(found))

    number = F.pmod(F.xxhash64("block"), F.lit(bins))
    found = stretches.groupBy(number.alias("bin")).applyInArrow(
        compare, "anchor long, stretch long, first long, last long")
    # A stretch has a row for each block it was compared in.
    return found.groupBy("anchor", "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))


def stretch_blocks(places: DataFrame) -> DataFrame:
    """``(block, anchor, stretch, copies, key, place)``: one row per stretch and block.

    Anchors with more than ``STRETCHES_PER_BLOCK`` stretches are cut into blocks, and every
    two blocks are compared together.
    """
    each = places.groupBy("anchor", "stretch").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "place")).alias("at"))
    sizes = each.groupBy("anchor").agg(
        F.ceil(F.count("*") / STRETCHES_PER_BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("stretch"), F.col("parts")).cast("int")
    return (each.join(sizes.withColumnRenamed("anchor", "_a"), F.col("anchor") == F.col("_a"))
            .withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select(F.xxhash64("anchor", F.least("part", "other"), F.greatest("part", "other"))
                    .alias("block"), "anchor", "stretch", "copies", "at.key", "at.place"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``(key, spans)``: byte spans of each text that lie in strings found elsewhere too.

    ``key`` is ``xxhash64(text)``.  Texts without such a string have no row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.xxhash64("text").alias("key"), "text")
    places = anchor_places(texts, length, gram)
    # Sums and a join take a passage of very many texts in parts; a window would need it whole.
    repeated = (places.groupBy("anchor").agg(
                    F.sum("copies").alias("all"),
                    (F.min("stretch") == F.max("stretch")).alias("alike"))
                .where(F.col("all") > 1).select("anchor", "alike").checkpoint())
    shared = places.join(broadcast_if_small(repeated), "anchor").checkpoint()
    plain = shared.where("alike").select(
        "key", "place", F.lit(gram - length).cast("long").alias("first"),
        F.lit(length).cast("long").alias("last"))

    differing = shared.where("NOT alike")
    blocks = stretch_blocks(differing).checkpoint()
    wanted = blocks.groupBy("key").agg(F.collect_set("place").alias("places"))
    low = lambda p: F.greatest(p + (gram - length), F.lit(0))
    cut = (texts.join(broadcast_if_small(wanted.checkpoint()), "key")
           .withColumn("bytes", F.encode("text", "UTF-8"))
           .select("key", F.explode(F.transform("places", lambda p: F.struct(
               p.alias("place"), (p - low(p)).alias("ahead"),
               F.substr("bytes", low(p) + 1, p + length - low(p)).alias("bytes")))).alias("cut"))
           .select("key", "cut.*").groupBy("key", "place").agg(
               F.first("ahead").alias("ahead"), F.first("bytes").alias("bytes")))
    compared = compare_stretches(
        blocks.join(cut, ["key", "place"]).select(
            "block", "anchor", "stretch", "copies", "ahead", "bytes"),
        max(1, blocks.count() // STRETCHES_PER_TASK), length, gram)
    # Stored, so that the join has an exchange of its own and can split a stretch of many texts.
    found = (differing.join(broadcast_if_small(compared.checkpoint()), ["anchor", "stretch"])
             .select("key", "place", "first", "last"))

    def join_spans(table: pa.Table) -> pa.Table:
        table = table.sort_by("key").combine_chunks()
        key, low, high = (table.column(c).to_numpy() for c in ("key", "low", "high"))
        cuts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        return pa.table({"key": key[cuts], "spans": pa.array(
            [merge_spans(low[a:b], high[a:b]) for a, b in zip(cuts, np.append(cuts[1:], len(key)))],
            pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))})

    spans = (plain.unionByName(found)
             .select("key", F.greatest(F.col("place") + F.col("first"), F.lit(0)).alias("low"),
                     (F.col("place") + F.col("last")).alias("high")).distinct())
    bins = F.pmod(F.xxhash64("key"), F.lit(max(1, shared.count() // 50_000)))
    return spans.groupBy(bins.alias("bin")).applyInArrow(
        join_spans, "key long, spans array<struct<first: long, last: long>>")


def remove_repeats(docs: DataFrame, columns: Sequence[str], length: int = LENGTH) -> DataFrame:
    """Documents with ``kept``, the bytes of the text outside repeated passages, and counts.

    A byte goes if a string of ``length`` bytes covers it that also starts anywhere else, in
    the same text or another; all strings are judged on the texts as given.  ``n_bytes``,
    ``n_removed`` and ``n_spans`` count the bytes of the text, those removed, and the
    removed runs.  ``columns`` names the document columns to keep (ones named like a result
    are replaced).

    A null text counts as empty.  Texts shorter than ``length`` stay whole.  Of copies of a
    longer text nothing stays, as each repeats the others.
    """
    spans = broadcast_if_small(repeated_spans(docs, length).withColumnRenamed("key", "_key")
                               .checkpoint())
    results = ["kept", "n_bytes", "n_removed", "n_spans"]
    columns = [c for c in columns if c.lower() not in results]
    docs, _ = set_aside(docs.select(*[f"`{c}`" for c in dict.fromkeys([*columns, "text"])]), "_key", "spans")
    stored = docs.columns[:len(columns)]
    marked = docs.join(spans, F.xxhash64("text") == F.col("_key"), "left")

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = []
        texts = batch.column("text").cast(pa.large_binary())
        for text, gone in zip(texts, batch.column("spans").to_pylist()):
            text, at, kept, removed = text.as_py() or b"", 0, [], 0
            for span in gone or ():
                last = min(span["last"], len(text))
                kept.append(text[at:span["first"]])
                removed += last - span["first"]
                at = last
            rows.append((b"".join([*kept, text[at:]]), len(text), removed, len(gone or ())))
        kinds = {"kept": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(),
                 "n_spans": pa.int64()}
        return {name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), zip(*rows))}

    return map_batches(marked, cut, stored, "kept binary, n_bytes long, n_removed long, n_spans long") \
        .toDF(*columns, *results)


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those in repeated passages, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, ["doc_id"]).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
