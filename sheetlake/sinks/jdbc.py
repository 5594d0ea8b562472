"""Appending rows to a table of a remote SQL database."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def append(df: DataFrame, url: str, table: str, properties: dict | None = None,
           batch_size: int = 10_000) -> int:
    """Insert ``df`` into ``table`` in batches from every task; returns the rows written.

    The count is observed while writing, not by a second pass.
    """
    obs = Observation("jdbc_append")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (observed.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))
    return int(obs.get["rows"])
