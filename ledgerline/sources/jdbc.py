"""Reading from a relational warehouse over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str,
               properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Rows of ``query`` run by the database (pushed down as a subquery)."""
    return (spark.read.format("jdbc").option("url", url).option("query", query)
            .option("fetchsize", str(fetch_size)).options(**(properties or {})).load())


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int,
                     upper: int, partitions: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """A table read in ``partitions`` parallel ranges of a numeric ``column``."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", column).option("lowerBound", str(lower))
            .option("upperBound", str(upper)).option("numPartitions", str(partitions))
            .options(**(properties or {})).load())
