"""Streaming readers for the card and core feeds.

A feed arrives either as Parquet files landing in a folder (``pos``, ``feed``,
``published_at``, ``value``) or from a Kafka topic, whose offset, partition
and broker timestamp play the same roles.  Both give a stream with the fixed
feed schema, so the downstream transforms are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import FEED_SCHEMA

BYTES_PER_BATCH = 512 << 20


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of feed messages from Parquet files landing under ``path``.

    ``path`` is normally a landing folder; a single Parquet file is streamed
    through a glob matching only that file.  A micro-batch takes ``files_per_batch`` files,
    or else about ``BYTES_PER_BATCH``, so its tasks do not grow with a backlog.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if _is_file(spark, path):
        # A one-file glob makes the source list the file's folder for it.
        folder, name = path.rstrip("/").rsplit("/", 1)
        path = f"{folder}/[{name[0]}]{name[1:]}"
    return reader.parquet(path)


def kafka_feed_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Stream of feed messages from a Kafka topic (needs the Kafka connector).

    ``pos`` must grow along each transaction's changes; keying core changes by
    transaction id keeps an id's changes in one partition, whose offsets grow.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("pos"),
        F.concat(F.col("topic"), F.lit("/"), F.col("partition").cast("string")).alias("feed"),
        F.col("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("value"))


def without_redeliveries(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a position, however late they or the first one arrive.

    The state keeps every position seen (in RocksDB, on disk), as no watermark may expire it:
    a feed partition that falls days behind must lose nothing.
    """
    return stream.dropDuplicates(["pos"])
