"""Writing document collections as JSON-lines folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.files import path_exists


def seed_if_empty(spark: SparkSession, docs: DataFrame, target: str) -> int:
    """Write ``docs`` (one JSON text per row in column ``doc``) to ``target`` only when
    the collection folder is absent or holds no document; returns the number written.

    The text is written unchanged, so absent fields stay absent.
    """
    if path_exists(spark, target) and not spark.read.text(target).isEmpty():
        return 0
    observed = docs.select("doc")
    count = observed.count()
    observed.write.mode("append").text(target)
    return count
