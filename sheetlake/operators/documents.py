"""Document-style queries: find, projections, aggregation pipelines and structure.

Filters and pipelines are Python dicts as a document database takes them, mapped
onto Column expressions over the parsed ``m`` column.  Only a closed set of
operators is understood; any other key raises ``ValueError``:

* filter: field equality, ``$gt $gte $lt $lte $ne $in $exists``, ``$and $or``,
  dotted paths; equality on an array field means "contains";
* pipeline stages: ``$match $group $sort $limit $project``; accumulators
  ``$sum $avg $min $max``.

Comparisons follow the type of the literal: numbers compare only with JSON
numbers, text only with JSON strings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import documents as J


def value_at(path: str) -> Column:
    """Variant at a dotted path of the document (null when absent)."""
    head, *rest = path.split(".")
    v = J.field(F.col("m"), head)
    if rest:
        v = F.try_variant_get(v, "$" + "".join(f'["{p}"]' for p in rest), "variant")
    return v


def _compare(v: Column, op: str, literal) -> Column:
    if isinstance(literal, bool):
        value = F.when(J.kind(v) == "bool", F.variant_get(v, "$", "boolean"))
    elif isinstance(literal, (int, float)):
        value = J.as_number(v)
    elif isinstance(literal, str):
        value = J.as_string(v)
    elif literal is None:
        if op == "eq":
            return v.isNull() | (J.kind(v) == "null")
        raise ValueError("only equality compares with null")
    else:
        raise ValueError(f"unsupported literal {literal!r}")
    lit = F.lit(literal)
    result = {"eq": value == lit, "gt": value > lit, "gte": value >= lit,
              "lt": value < lit, "lte": value <= lit}[op]
    return F.coalesce(result, F.lit(False))


def _equals(v: Column, literal) -> Column:
    if isinstance(literal, str):
        return J.contains_text(v, literal)
    scalar = _compare(v, "eq", literal)
    if literal is None:
        return scalar
    elements = F.try_variant_get(v, "$", "array<variant>")
    in_array = F.coalesce(F.exists(elements, lambda e: _compare(e, "eq", literal)), F.lit(False))
    return scalar | in_array


_OPS = {"$gt": "gt", "$gte": "gte", "$lt": "lt", "$lte": "lte"}


def match(spec: dict) -> Column:
    """Boolean Column for a find filter."""
    parts = []
    for key, cond in spec.items():
        if key in ("$and", "$or"):
            subs = [match(s) for s in cond]
            parts.append(reduce(lambda a, b: (a & b) if key == "$and" else (a | b), subs))
            continue
        if key.startswith("$"):
            raise ValueError(f"unsupported operator {key}")
        v = value_at(key)
        if isinstance(cond, dict) and cond and all(k.startswith("$") for k in cond):
            for op, lit in cond.items():
                if op in _OPS:
                    parts.append(_compare(v, _OPS[op], lit))
                elif op == "$ne":
                    parts.append(~_equals(v, lit))
                elif op == "$in":
                    parts.append(reduce(lambda a, b: a | b, [_equals(v, x) for x in lit]))
                elif op == "$exists":
                    parts.append(v.isNotNull() if lit else v.isNull())
                else:
                    raise ValueError(f"unsupported operator {op}")
        else:
            parts.append(_equals(v, cond))
    return reduce(lambda a, b: a & b, parts) if parts else F.lit(True)


def text_at(path: str) -> Column:
    """A field as text: strings as stored, other values as JSON, absent or null as null."""
    v = value_at(path)
    k = J.kind(v)
    return F.when(k == "str", J.as_string(v)).when(k.isNull() | (k == "null"), F.lit(None)).otherwise(F.to_json(v))


def find(docs: DataFrame, spec: dict, projection: list[str] | None = None,
         sort: list[tuple[str, int]] | None = None, limit: int | None = None) -> DataFrame:
    """Documents matching ``spec``, projected to text fields, sorted, limited.

    Sorting puts documents without the field first (ascending) and breaks ties by
    ``doc_id`` so limits are deterministic.
    """
    out = docs.filter(match(spec))
    fields = projection or []
    out = out.select("db_name", "collection_name", "doc_id", "m",
                     *[text_at(f).alias(f) for f in fields])
    if sort:
        order = [(F.col(f).asc_nulls_first() if d >= 0 else F.col(f).desc_nulls_last()) for f, d in sort]
        order.append(F.col("doc_id").asc())
        if limit is not None:
            out = out.orderBy(*order).limit(limit)
        out = out.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    elif limit is not None:
        out = out.orderBy("doc_id").limit(limit)
    return out


def _accumulator(spec) -> Column:
    (op, arg), = spec.items()
    if op == "$sum":
        if isinstance(arg, (int, float)):
            return F.sum(F.lit(arg)).cast("bigint" if isinstance(arg, int) else "double")
        return F.coalesce(F.sum(J.as_number(value_at(arg.lstrip("$")))), F.lit(0.0))
    column = J.as_number(value_at(arg.lstrip("$")))
    if op == "$avg":
        return F.avg(column)
    if op == "$min":
        return F.min(column)
    if op == "$max":
        return F.max(column)
    raise ValueError(f"unsupported accumulator {op}")


def aggregate(docs: DataFrame, pipeline: list[dict]) -> DataFrame:
    """Run a pipeline of ``$match $group $sort $limit $project`` stages.

    After ``$group`` the rows are flat columns (``_id`` plus accumulators); later
    ``$sort``/``$limit``/``$project`` work on those columns.
    """
    out, grouped = docs, False
    for stage in pipeline:
        (name, spec), = stage.items()
        if name == "$match" and not grouped:
            out = out.filter(match(spec))
        elif name == "$group":
            key = spec["_id"]
            key_col = text_at(key.lstrip("$")) if isinstance(key, str) else F.lit(None).cast("string")
            aggs = [_accumulator(v).alias(k) for k, v in spec.items() if k != "_id"]
            out, grouped = out.groupBy(key_col.alias("_id")).agg(*aggs), True
        elif name == "$sort" and grouped:
            out = out.orderBy(*[(F.col(k).asc_nulls_first() if d >= 0 else F.col(k).desc_nulls_last())
                                for k, d in spec.items()])
        elif name == "$limit":
            out = out.limit(int(spec))
        elif name == "$project" and grouped:
            out = out.select(*[k for k, keep in spec.items() if keep])
        else:
            raise ValueError(f"unsupported stage {name}")
    return out


def structure(docs: DataFrame) -> DataFrame:
    """Top-level fields over all documents: field, docs, null_docs, sorted value kinds."""
    fields = docs.select(F.explode("m").alias("field", "value"))
    k = J.kind(F.col("value"))
    return (fields.groupBy("field")
            .agg(F.count(F.lit(1)).alias("docs"),
                 F.count_if(k == "null").alias("null_docs"),
                 F.array_sort(F.collect_set(F.when(k != "null", k))).alias("types")))


OID_PATHS_SCHEMA = "db_name string, collection_name string, doc_id string, field_path string, value string"


def object_id_paths(docs: DataFrame, folder: str) -> DataFrame:
    """Every ``{"$oid": hex}`` object at any depth: doc keys, field_path, value.

    Nested levels are unfolded one at a time with ``explode``/``posexplode``;
    each level is a distributed step whose ids are written to ``folder``, and
    the loop ends when a level holds no more objects or arrays (the depth of
    the data, not its size, bounds the number of steps).  Array positions
    appear as 0-based numbers.  Levels are written beside ``folder`` and read
    back, so each step starts from files instead of all steps before it.
    """
    keys = ["db_name", "collection_name", "doc_id"]
    spark = docs.sparkSession
    spark.createDataFrame([], OID_PATHS_SCHEMA).write.mode("errorifexists").parquet(folder)
    level, depth = docs.select(*keys, F.explode("m").alias("field_path", "value")), 0
    while True:
        level.withColumn("_k", J.kind(F.col("value"))).filter(
            F.col("_k").isin("ObjectId", "dict", "list", "datetime")).write.parquet(f"{folder}_levels/{depth}")
        nested = spark.read.parquet(f"{folder}_levels/{depth}")
        (nested.filter(F.col("_k") == "ObjectId")
         .select(*keys, "field_path", J.object_id(F.col("value")).alias("value"))
         .filter(F.col("value").isNotNull())
         .write.mode("append").parquet(folder))
        nested = nested.filter(F.col("_k") != "ObjectId")
        if nested.isEmpty():
            return spark.read.schema(OID_PATHS_SCHEMA).parquet(folder)
        objects = nested.filter(F.col("_k") != "list").select(
            *keys, "field_path", F.explode(F.try_variant_get("value", "$", J.DOC_TYPE)).alias("key", "value"))
        arrays = nested.filter(F.col("_k") == "list").select(
            *keys, "field_path", F.posexplode(F.try_variant_get("value", "$", "array<variant>")).alias("key", "value"))
        level = objects.unionByName(arrays.withColumn("key", F.col("key").cast("string"))).select(
            *keys, F.concat_ws(".", "field_path", "key").alias("field_path"), "value")
        depth += 1


def schema_digest(docs: DataFrame, skip_databases=("admin", "local", "config"),
                  max_collections: int = 10) -> DataFrame:
    """Per database the first ``max_collections`` collections by name: docs and sorted field names."""
    user = docs.filter(~F.col("db_name").isin(*skip_databases))
    counts = user.groupBy("db_name", "collection_name").agg(F.count(F.lit(1)).alias("docs"))
    keys = (user.select("db_name", "collection_name", F.explode(F.map_keys("m")).alias("key"))
            .groupBy("db_name", "collection_name").agg(F.array_sort(F.collect_set("key")).alias("fields")))
    per_collection = counts.join(keys, ["db_name", "collection_name"], "left").withColumn(
        "fields", F.coalesce("fields", F.array().cast("array<string>")))
    rank = F.row_number().over(Window.partitionBy("db_name").orderBy("collection_name"))
    return per_collection.withColumn("_r", rank).filter(F.col("_r") <= max_collections).drop("_r")


def revenue_by_city(orders: DataFrame, users: DataFrame) -> DataFrame:
    """``city, orders, buyers, revenue`` of order documents, by the city of the user they belong to.

    Both sides are documents of ``sources.documents.scan``.  An order's revenue is the
    sum of ``qty`` times ``price`` over its ``items``; an item in which either is no number
    adds nothing.  Orders whose user is unknown or has no city come under null.
    """
    items = F.try_variant_get(J.field(F.col("m"), "items"), "$", "array<variant>")
    amounts = F.transform(items, lambda item: F.coalesce(
        J.as_number(F.try_variant_get(item, "$.qty", "variant")) * J.as_number(F.try_variant_get(item, "$.price", "variant")),
        F.lit(0.0)))
    total = F.aggregate(F.coalesce(amounts, F.array().cast("array<double>")), F.lit(0.0), lambda a, b: a + b)
    buyer = J.field(F.col("m"), "user_id")
    # One row per buyer before the join, so a buyer with very many orders is no hot key.
    bought = orders.select(J.object_id(buyer).alias("user_id"),
                           F.when(J.kind(buyer) != "null", F.to_json(buyer)).alias("buyer"), total.alias("revenue"))
    bought = bought.groupBy("user_id", "buyer").agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    cities = users.select(F.col("doc_id").alias("user_id"), J.as_string(J.field(F.col("m"), "city")).alias("city"))
    return (bought.join(cities, "user_id", "left").groupBy("city")
            .agg(F.sum("orders").alias("orders"), F.count("buyer").alias("buyers"), F.sum("revenue").alias("revenue")))
