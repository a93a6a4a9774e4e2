"""Publishing rows as keyless JSON messages to a folder of JSON lines or a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON rendering: nulls written explicitly, instants as ISO-8601 UTC text with
# microseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def as_message(df: DataFrame) -> Column:
    """One JSON object per row with every column as a key."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)


def publish(df: DataFrame, destination: str, kind: str = "folder") -> None:
    """Write each row as one JSON message, without a message key.

    ``kind="folder"`` appends JSON lines under ``destination``;
    ``kind="kafka"`` sends to topic ``destination`` (the Kafka connector and
    ``kafka.bootstrap.servers`` must be configured in the session).
    """
    messages = df.select(as_message(df).alias("value"))
    if kind == "folder":
        messages.write.mode("append").text(destination)
    elif kind == "kafka":
        spark = df.sparkSession
        servers = spark.conf.get("kafka.bootstrap.servers")
        (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", destination).save())
    else:
        raise ValueError(f"unknown destination kind {kind!r}")


def read_published(spark: SparkSession, folder: str, key: str = "pos") -> DataFrame:
    """Messages written to ``folder`` with their ``key`` field."""
    return spark.read.text(folder).select(
        F.get_json_object("value", f"$.{key}").cast("long").alias(key),
        F.col("value").alias("message"))
