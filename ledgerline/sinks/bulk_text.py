"""Text files that a relational database can bulk-load, and their records read back.

Fields are separated by commas.  Text is quoted, so empty text (``""``) and null (nothing)
stay apart, and may hold commas, quotes and line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeutil import iso_utc

# Records are put together from lines file by file, so files must stay small enough for a task.
RECORDS_PER_FILE = 1_000_000
# A field with the comma before it: quoted text, or anything without quotes and commas.
FIELD = r',("(?:[^"]++|"")*+"|[^",]*+)'


def field_text(column: Column, kind: T.DataType) -> Column:
    """One field of a record; null is empty."""
    if isinstance(kind, T.StringType):
        text = F.concat(F.lit('"'), F.replace(column, F.lit('"'), F.lit('""')), F.lit('"'))
    else:
        text = iso_utc(column) if isinstance(kind, T.TimestampType) else column.cast("string")
    return F.coalesce(text, F.lit(""))


def write_records(df: DataFrame, path: str) -> None:
    """Write each row as one record, in the order of its columns; replaces an earlier export."""
    fields = [field_text(F.col(f"`{f.name}`"), f.dataType) for f in df.schema]
    (df.select(F.concat_ws(",", *fields).alias("value")).write.mode("overwrite")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).option("lineSep", "\n").text(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the text of each record, without the line break that ends it.

    A line break inside quotes does not end a record.  It has an odd number of quotes
    before it in its file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"))
    in_file = Window.partitionBy("file").orderBy("block", "line")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = F.coalesce(F.sum(quotes).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = lines.withColumn("opens", (before % 2 == 0).cast("long")).withColumn(
        "record", F.sum("opens").over(in_file.rowsBetween(Window.unboundedPreceding, 0)))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    return numbered.groupBy("file", "record").agg(parts.alias("parts")).select(
        F.array_join("parts.value", "\n").alias("record"))


def parse_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows that records stand for, given the columns that were written."""
    fields = records.select(F.regexp_extract_all(
        F.concat(F.lit(","), F.col("record")), F.lit(FIELD), F.lit(1)).alias("fields"))

    def value(place: int, kind: T.DataType) -> Column:
        field = F.get("fields", F.lit(place))
        if isinstance(kind, T.StringType):
            text = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        else:
            text = (F.concat(field, F.lit("Z")) if isinstance(kind, T.TimestampType) else field).cast(kind)
        return F.when(field != "", text)

    return fields.select(*[value(i, f.dataType).alias(f.name) for i, f in enumerate(schema)])
