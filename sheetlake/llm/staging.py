"""Intermediate tables on shared storage.

A staged table cuts the lineage: what comes after reads files that every
executor reaches, so a lost executor costs only its own running tasks and an
expensive step is never computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint root and read it back."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8_bytes(text: str) -> F.Column:
    """Number of UTF-8 bytes of a string column, 0 for null."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
