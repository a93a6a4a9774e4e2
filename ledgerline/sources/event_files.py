"""JSON-array event files: each file holds one JSON array of messages.

This is how the producers read their input: files per feed, elements in
order.  Each element becomes one row with its 0-based position in the file, so
the file order is kept as ``seq``.  Elements are parsed one by one into VARIANT
values and written back as JSON text, so a string element stays a JSON string.

A file may be of any size: its blocks are read by different tasks.  A first pass
counts the quotes, brackets and commas of every block.  From these sums over the
earlier blocks a task knows whether its block starts inside a string, how deep it is
nested and how many elements came before, and cuts it at the commas between elements.
Elements that cross a block's border are put together from their parts.

A file that is not one readable array, such as one cut off while it was copied,
gives no elements.  ``unreadable_event_files`` lists these files.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COMMA, QUOTE, BACKSLASH = b',"\\'
NESTING = np.zeros(256, np.int8)
NESTING[list(b"[{")], NESTING[list(b"]}")] = 1, -1
IS_MARK = NESTING != 0
IS_MARK[COMMA] = True


def _text_pieces(spark: SparkSession, path: str) -> DataFrame:
    """``(block, text)``: the text of every file block in order, in pieces that end with a brace.

    The last piece of a file has a brace too many.
    """
    return spark.read.option("lineSep", "}").text(path).select(
        F.concat_ws("|", "_metadata.file_block_start", "_metadata.file_path").alias("block"),
        F.concat("value", F.lit("}")).alias("text"))


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of each block in a batch, and their text as bytes."""
    for batch in batches:
        ends = pc.run_end_encode(batch.column("block")).run_ends.to_pylist()
        for start, end in zip([0, *ends], ends):
            rows = batch.slice(start, end - start)
            text = b"".join(rows.column("text").cast(pa.binary()).to_pylist())
            yield rows, np.frombuffer(text, np.uint8)


def _quotes(text: np.ndarray) -> np.ndarray:
    """Positions of the quotes that begin or end a string."""
    quote, slash = text == QUOTE, np.flatnonzero(text == BACKSLASH)
    if len(slash):
        nth = np.arange(len(slash))
        nth -= np.maximum.accumulate(np.where(np.diff(slash, prepend=-2) > 1, nth, 0))
        escaped = slash[nth % 2 == 0] + 1
        quote[escaped[escaped < len(text)]] = False
    return np.flatnonzero(quote)


def _commas(text: np.ndarray, quotes: np.ndarray, inside: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions and nesting of the commas outside strings, and the nesting at the end."""
    marks = np.flatnonzero(IS_MARK[text])
    marks = marks[(np.searchsorted(quotes, marks) + inside) % 2 == 0]
    depth = np.cumsum(NESTING[text[marks]], dtype=np.int64)
    comma = text[marks] == COMMA
    return marks[comma], depth[comma], int(depth[-1]) if len(depth) else 0


SUMS = pa.schema([("block", pa.string()), ("quotes", pa.int64()), ("depths", pa.list_(pa.int64())),
                  ("commas", pa.list_(pa.map_(pa.int64(), pa.int64())))])


def _block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quotes of each block; its nesting and commas if it starts outside or inside a string."""
    block, quotes, depths, commas = None, 0, [0, 0], [Counter(), Counter()]

    def sums() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "block": block, "quotes": quotes, "depths": depths,
            "commas": [list(c.items()) for c in commas]}], SUMS)

    for rows, text in _by_block(batches):
        name = rows.column("block")[0].as_py()
        if name != block:
            if block is not None:
                yield sums()
            block, quotes, depths, commas = name, 0, [0, 0], [Counter(), Counter()]
        found = _quotes(text)
        for inside in (0, 1):
            _, depth, change = _commas(text, found, inside + quotes)
            levels, counts = np.unique(depth + depths[inside], return_counts=True)
            commas[inside].update(dict(zip(levels.tolist(), counts.tolist())))
            depths[inside] += change
        quotes += len(found)
    if block is not None:
        yield sums()


ELEMENTS = ["block", "seq", "text", "part"]


def _block_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements with the comma before them; ``part`` marks a block's first and last one."""
    block, rest = None, b""

    def elements(texts: pa.Array, part: bool) -> pa.RecordBatch:
        n = len(texts)
        return pa.RecordBatch.from_arrays([
            pa.repeat(block, n), pa.array(np.arange(seq, seq + n)), texts, pa.repeat(part, n)], ELEMENTS)

    for rows, text in _by_block(batches):
        name = rows.column("block")[0].as_py()
        if name != block:
            if block is not None:
                yield elements(pa.array([b"".join(rest)]).cast(pa.string()), True)
            block, rest, first = name, [], True
            inside, depth, seq = (rows.column(c)[0].as_py() for c in ("inside", "depth", "seq"))
        quotes = _quotes(text)
        at, level, change = _commas(text, quotes, inside)
        cuts = at[level + depth == 1]
        inside, depth = inside + len(quotes), depth + change
        if not len(cuts):
            rest.append(text.tobytes())
            continue
        yield elements(pa.array([b"".join([*rest, text[:cuts[0]].tobytes()])]).cast(pa.string()), first)
        seq, first = seq + 1, False
        if len(cuts) > 1:
            body = text[cuts[0]:cuts[-1]].tobytes()
            yield elements(pa.StringArray.from_buffers(
                len(cuts) - 1, pa.py_buffer((cuts - cuts[0]).astype(np.int32)), pa.py_buffer(body)), False)
            seq += len(cuts) - 1
        rest = [text[cuts[-1]:].tobytes()]
    if block is not None:
        yield elements(pa.array([b"".join(rest)]).cast(pa.string()), True)


def _array_elements(spark: SparkSession, path: str) -> DataFrame:
    """``(file, seq, element, readable)`` of every element; one of an empty array has seq -1."""
    start, file = F.expr("bigint(substring_index(block, '|', 1))"), F.expr("substr(block, instr(block, '|') + 1)")
    pieces = _text_pieces(spark, path)
    sums = pieces.mapInArrow(_block_sums, "block string, quotes long, depths array<long>, "
                                          "commas array<map<long, long>>")
    # One row for each block, so few even for a very large file.
    whole = Window.partitionBy(file)
    before = whole.orderBy(start).rowsBetween(Window.unboundedPreceding, -1)

    def earlier(value) -> F.Column:
        return F.coalesce(F.sum(value).over(before), F.lit(0))

    inside = F.col("inside").cast("int")
    blocks = (sums.withColumn("inside", earlier("quotes") % 2)
              .withColumn("depth", earlier(F.col("depths")[inside]))
              .withColumn("found", F.coalesce(F.col("commas")[inside][1 - F.col("depth")], F.lit(0)))
              .select("block", "inside", "depth", earlier("found").alias("seq"),
                      F.sum("found").over(whole).alias("last")))
    cut = pieces.join(F.broadcast(blocks.drop("last")), "block").mapInArrow(
        _block_elements, "block string, seq long, text string, part boolean")
    inner = cut.where("NOT part").select(file.alias("file"), "seq", F.concat("text", F.lit("]")).alias("text"))
    ends = blocks.groupBy(file.alias("file")).agg(F.max("last").alias("last"))
    joined = (cut.where("part").groupBy(file.alias("file"), "seq")
              .agg(F.array_sort(F.collect_list(F.struct(start.alias("start"), "text"))).alias("parts"))
              .select("file", "seq", F.array_join("parts.text", "").alias("text"))
              .join(F.broadcast(ends), "file")
              .select("file", "seq", F.expr("if(seq = last, left(text, length(text) - 1), concat(text, ']'))")))
    # An element follows its comma: a null before it makes both an array.
    parsed = inner.union(joined).select("file", "seq", F.from_json(
        F.when(F.col("seq") > 0, F.concat(F.lit("[null"), "text")).otherwise(F.col("text")),
        "array<variant>").alias("found"))
    size = F.size("found")
    return parsed.select(
        "file", F.when(size == 0, -1).otherwise(F.col("seq")).alias("seq"),
        F.try_element_at("found", F.lit(-1)).alias("element"),
        F.coalesce(size == F.when(F.col("seq") > 0, 2).otherwise(F.least(size, F.lit(1))), F.lit(False))
        .alias("readable"))


def _event_files(spark: SparkSession, elements: DataFrame, path: str, feed_from_path: bool) -> DataFrame:
    """``(feed, file, readable)`` of every file."""
    files = spark.read.format("binaryFile").load(path).withColumn("file", F.col("_metadata.file_path"))
    if feed_from_path and "feed" in files.columns:
        feed = F.col("feed")
    else:
        feed = F.regexp_extract("file", r"([^/]+)$", 1)
    return (files.select(feed.alias("feed"), "file")
            .join(elements.groupBy("file").agg(F.bool_and("readable").alias("readable")), "file", "left")
            .select("feed", "file", F.coalesce("readable", F.lit(False)).alias("readable")))


def load_event_files(spark: SparkSession, path: str, feed_from_path: bool = True) -> DataFrame:
    """Rows ``(feed, seq, doc)`` of every element of every readable file under ``path``.

    ``feed`` is the file's partition folder value ``feed=...`` when present,
    otherwise the file name.
    """
    elements = _array_elements(spark, path)
    files = _event_files(spark, elements, path, feed_from_path).where("readable").drop("readable")
    return elements.where("seq >= 0").join(F.broadcast(files), "file").select(
        "feed", "seq", F.to_json("element").alias("doc"))


def unreadable_event_files(spark: SparkSession, path: str,
                           feed_from_path: bool = True) -> DataFrame:
    """Rows ``(feed, file, reason)`` of the files that ``load_event_files`` gets nothing from."""
    return (_event_files(spark, _array_elements(spark, path), path, feed_from_path).where("NOT readable")
            .select("feed", "file", F.lit("file is not a readable JSON array").alias("reason")))
