"""Document collection jobs over ``collection_docs`` (JSON text per database and collection).

Each job takes ``(spark, data_dir)``, scans the exported lines into readable,
de-duplicated documents and runs one document-style query on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import documents as J
from ..operators import documents as ops
from ..session import work_folder
from ..sinks import documents as doc_sink
from ..sources import documents as src
from ..sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, _ = src.scan(read_table(spark, data_dir, "collection_docs"))
    return docs


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.collection(_docs(spark, data_dir), "appdb", "users")


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable distinct documents with their top-level field count.

    Unreadable lines are written with their text and reason to a quarantine
    folder under the shared work folder.
    """
    docs, quarantine = src.scan(read_table(spark, data_dir, "collection_docs"))
    quarantine.write.mode("errorifexists").parquet(work_folder(spark, "document-quarantine"))
    return docs.select("db_name", "collection_name", "doc_id",
                       F.size(F.array_distinct(F.map_keys("m"))).cast("int").alias("field_count"))


def document_find(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users older than 30 (JSON numbers only)."""
    found = ops.find(_users(spark, data_dir), {"age": {"$gt": 30}})
    return found.select("doc_id", ops.text_at("name").alias("name"),
                        J.as_number(ops.value_at("age")).alias("age"))


def document_array_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in Norvik listing the hobby 'hiking' (array contains, or the bare string)."""
    found = ops.find(_users(spark, data_dir), {"city": "Norvik", "hobbies": "hiking"})
    return found.select("doc_id", ops.text_at("name").alias("name"))


def document_find_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineers' name and occupation, sorted by name, first 20."""
    found = ops.find(_users(spark, data_dir), {"occupation": "engineer"},
                     projection=["name", "occupation"], sort=[("name", 1)], limit=20)
    return found.select("position", "doc_id", "name", "occupation")


def document_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users per city: a $match then $group pipeline."""
    out = ops.aggregate(_users(spark, data_dir), [
        {"$match": {"status": "active"}},
        {"$group": {"_id": "$city", "users": {"$sum": 1}}},
    ])
    return out.select(F.col("_id").alias("city"), F.col("users").cast("bigint").alias("users"))


def document_normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object id of every document, with its dotted field path.

    The documents with ids rewritten as plain strings are written beside, as JSON
    lines, other fields unchanged.
    """
    docs = _docs(spark, data_dir)
    normalized = docs.select("db_name", "collection_name", "doc_id", J.normalize_ids_text(F.col("doc")).alias("doc"))
    normalized.write.mode("errorifexists").parquet(work_folder(spark, "documents-normalized"))
    return ops.object_id_paths(docs, work_folder(spark, "object-ids"))


def document_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields of appdb.users with document counts and value kinds, over all documents."""
    return ops.structure(_users(spark, data_dir))


def document_schema_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of every user collection, first ten collections per database."""
    return ops.schema_digest(_docs(spark, data_dir))


def document_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a fresh collection folder twice with appdb.users; only the first run inserts."""
    raw = read_table(spark, data_dir, "collection_docs")
    users = raw.filter((F.col("db_name") == "appdb") & (F.col("collection_name") == "users"))
    batch = users.filter(J.parse(F.col("doc")).isNotNull()).select("doc").distinct()
    target = work_folder(spark, "collection-appdb-users")
    runs = [(run, doc_sink.seed_if_empty(spark, batch, target)) for run in (1, 2)]
    return spark.createDataFrame(runs, "run int, inserted bigint")


ORDER_DOC_SCHEMA = ("struct<_id: struct<`$oid`: string>, user_id: struct<`$oid`: string>, "
                    "items: array<struct<sku: string, qty: bigint, price: double>>, total: double, status: string>")


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns from the JSON text of appdb.orders documents.

    The JSON reader applies a declared schema (no inference pass); fields that
    are absent or of another type come back null.
    """
    orders = src.collection(_docs(spark, data_dir), "appdb", "orders")
    parsed = orders.select("doc_id", F.from_json("doc", ORDER_DOC_SCHEMA).alias("o"))
    return parsed.select("doc_id", F.col("o.user_id.`$oid`").alias("user_id"),
                         F.size(F.coalesce(F.col("o.items"), F.array())).cast("int").alias("items"),
                         F.aggregate(F.coalesce(F.col("o.items"), F.array()), F.lit(0).cast("bigint"),
                                     lambda acc, it: acc + F.coalesce(it["qty"], F.lit(0))).alias("quantity"),
                         F.col("o.total").alias("total"), F.col("o.status").alias("status"))


def document_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of paid orders per city of the buyer."""
    docs = _docs(spark, data_dir)
    paid = src.collection(docs, "appdb", "orders").filter(J.as_string(J.field(F.col("m"), "status")) == "paid")
    return ops.revenue_by_city(paid, src.collection(docs, "appdb", "users"))
