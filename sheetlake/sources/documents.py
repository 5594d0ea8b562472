"""Exported document collections: JSON lines per (database, collection).

``scan`` turns rows of ``(db_name, collection_name, doc)`` into readable,
de-duplicated documents and a quarantine of unreadable lines.  Folder exports of
``<db>/<collection>/*.json`` are read with ``read_exports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import documents as J


def read_exports(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/<db>/<collection>/*`` JSON-lines files as (db_name, collection_name, doc)."""
    lines = spark.read.option("recursiveFileLookup", "true").text(root).select(
        F.col("value").alias("doc"), F.input_file_name().alias("_file"))
    parts = F.split(F.col("_file"), "/")
    n = F.size(parts)
    return lines.select(F.element_at(parts, n - 2).alias("db_name"),
                        F.element_at(parts, n - 1).alias("collection_name"), "doc")


def parse_documents(raw: DataFrame) -> DataFrame:
    """Add ``m`` (the parsed document), ``doc_id`` and ``reason`` (null when readable)."""
    m = J.parse(F.col("doc"))
    parsed = raw.withColumn("m", m)
    oid = J.object_id(J.field(F.col("m"), "_id"))
    reason = (F.when(F.col("m").isNull(), F.lit("not_a_json_object"))
              .when(oid.isNull(), F.lit("no_object_id")))
    return parsed.withColumn("doc_id", oid).withColumn("reason", reason)


def scan(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readable distinct documents and the quarantine of unreadable lines.

    Documents: ``db_name, collection_name, doc_id, doc, m`` with one row per
    (db_name, collection_name, doc_id); identical repeated lines collapse, and
    of differing lines with one id the smallest text is kept, so the choice is
    deterministic.  Quarantine: ``db_name, collection_name, doc, reason``.
    """
    parsed = parse_documents(raw)
    quarantine = parsed.filter(F.col("reason").isNotNull()).select("db_name", "collection_name", "doc", "reason")
    readable = parsed.filter(F.col("reason").isNull())
    docs = (readable.groupBy("db_name", "collection_name", "doc_id")
            .agg(F.min("doc").alias("doc"))
            .withColumn("m", J.parse(F.col("doc"))))
    return docs, quarantine


def collection(docs: DataFrame, db_name: str, collection_name: str) -> DataFrame:
    return docs.filter((F.col("db_name") == db_name) & (F.col("collection_name") == collection_name))
