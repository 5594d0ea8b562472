"""Reading a table of a remote SQL database in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple:
    """Smallest and largest key, computed by the database (one row comes back)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row["lo"] if row else None, row["hi"] if row else None


def read_partitioned(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                     properties: dict | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of ``key``, each range one task.

    Spark turns the bounds into ``key < x``, ``x <= key < y`` ... ``key >= z``
    predicates (the first range also takes null keys), so no row is lost or read
    twice; filters and projections applied to the result are pushed into each
    range's query.
    """
    lo, hi = key_bounds(spark, url, table, key, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=properties or {})
