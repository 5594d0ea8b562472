"""Document queries against a plain-Python reading of the same JSON lines."""

import json
import os
import re

import pytest

from sheetlake.operators import documents as ops
from sheetlake.plans import documents as jobs

HEX = re.compile(r"^[0-9a-fA-F]+$")


def _is_oid(v):
    return isinstance(v, dict) and list(v) == ["$oid"] and isinstance(v["$oid"], str) and HEX.match(v["$oid"])


@pytest.fixture(scope="module")
def readable(sf_dir):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(sf_dir, "collection_docs.parquet")).to_pylist()
    docs = {}
    for row in table:
        text = row["doc"].strip()
        try:
            d = json.loads(text)
        except ValueError:
            continue
        if not isinstance(d, dict) or not _is_oid(d.get("_id")):
            continue
        key = (row["db_name"], row["collection_name"], d["_id"]["$oid"])
        if key not in docs or row["doc"] < docs[key][0]:
            docs[key] = (row["doc"], d)
    return {k: v[1] for k, v in docs.items()}


def users(readable):
    return {k[2]: d for k, d in readable.items() if k[0] == "appdb" and k[1] == "users"}


def test_scan(spark, sf_dir, readable):
    got = {(r.db_name, r.collection_name, r.doc_id): r.field_count for r in jobs.document_scan(spark, sf_dir).collect()}
    assert got == {k: len(d) for k, d in readable.items()}


def test_find(spark, sf_dir, readable):
    got = {r.doc_id: (r.name, r.age) for r in jobs.document_find(spark, sf_dir).collect()}
    want = {i: (d.get("name"), float(d["age"])) for i, d in users(readable).items()
            if isinstance(d.get("age"), (int, float)) and not isinstance(d.get("age"), bool) and d["age"] > 30}
    assert got == want


def test_array_match(spark, sf_dir, readable):
    got = {r.doc_id for r in jobs.document_array_match(spark, sf_dir).collect()}
    want = {i for i, d in users(readable).items() if d.get("city") == "Norvik" and (
        d.get("hobbies") == "hiking" or (isinstance(d.get("hobbies"), list) and "hiking" in d["hobbies"]))}
    assert got == want and want


def test_find_options(spark, sf_dir, readable):
    got = [(r.position, r.doc_id, r.name, r.occupation) for r in jobs.document_find_options(spark, sf_dir).orderBy("position").collect()]
    eng = [(d.get("name"), i) for i, d in users(readable).items() if d.get("occupation") == "engineer"]
    eng.sort(key=lambda t: (t[0] is not None, t[0] or "", t[1]))
    assert got == [(p + 1, i, n, "engineer") for p, (n, i) in enumerate(eng[:20])]


def test_aggregate(spark, sf_dir, readable):
    got = {r.city: r.users for r in jobs.document_aggregate(spark, sf_dir).collect()}
    want = {}
    for d in users(readable).values():
        if d.get("status") == "active":
            want[d.get("city")] = want.get(d.get("city"), 0) + 1
    assert got == want


def _kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "str"
    if isinstance(v, list):
        return "list"
    if list(v) == ["$oid"]:
        return "ObjectId"
    if list(v) == ["$date"]:
        return "datetime"
    return "dict"


def test_structure(spark, sf_dir, readable):
    got = {r.field: (r.docs, r.null_docs, list(r.types)) for r in jobs.document_structure(spark, sf_dir).collect()}
    want = {}
    for d in users(readable).values():
        for k, v in d.items():
            docs, nulls, kinds = want.get(k, (0, 0, set()))
            want[k] = (docs + 1, nulls + (v is None), kinds | ({_kind(v)} if v is not None else set()))
    assert got == {k: (a, b, sorted(c)) for k, (a, b, c) in want.items()}


def _oids(value, path):
    if _is_oid(value):
        yield path, value["$oid"]
    elif isinstance(value, dict):
        for k, v in value.items():
            yield from _oids(v, f"{path}.{k}" if path else k)
    elif isinstance(value, list):
        for i, v in enumerate(value):
            yield from _oids(v, f"{path}.{i}")


def test_normalize_ids(spark, sf_dir, readable):
    got = {(r.db_name, r.collection_name, r.doc_id, r.field_path): r.value
           for r in jobs.document_normalize_ids(spark, sf_dir).collect()}
    want = {k + (p,): v for k, d in readable.items() for p, v in _oids(d, "")}
    assert got == want


def test_schema_digest(spark, sf_dir, readable):
    got = {(r.db_name, r.collection_name): (r.docs, list(r.fields)) for r in jobs.document_schema_digest(spark, sf_dir).collect()}
    want = {}
    for (db, coll, _), d in readable.items():
        if db in ("admin", "local", "config"):
            continue
        n, keys = want.get((db, coll), (0, set()))
        want[(db, coll)] = (n + 1, keys | set(d))
    assert got == {k: (n, sorted(s)) for k, (n, s) in want.items()}


def test_append_runs_once(spark, sf_dir, readable):
    got = {r.run: r.inserted for r in jobs.document_append(spark, sf_dir).collect()}
    assert got[2] == 0 and got[1] >= len(users(readable))


def test_find_operators(spark):
    # Made-up user documents for the test.
    rows = [("a", "u", "1", '{"_id":{"$oid":"01"},"name":"Imke","age":52,"city":"Husum","hobbies":["rudern","schach"],"status":"on"}'),
            ("a", "u", "2", '{"_id":{"$oid":"02"},"name":"Tadeo","age":19,"city":"Quito","hobbies":["cometas"],"occupation":"baker","status":"on"}'),
            ("a", "u", "3", '{"_id":{"$oid":"03"},"name":"Wren","age":41,"city":"Leeds","occupation":"diver","status":"off"}')]
    from pyspark.sql import functions as F
    from sheetlake.functions import documents as J
    df = spark.createDataFrame(rows, "db_name string, collection_name string, doc_id string, doc string").withColumn("m", J.parse(F.col("doc")))
    names = lambda spec: sorted(r.name for r in ops.find(df, spec, ["name"]).collect())
    assert names({"age": {"$gt": 41}}) == ["Imke"]
    assert names({"city": "Husum", "hobbies": "schach"}) == ["Imke"]
    assert names({"occupation": {"$ne": "baker"}}) == ["Imke", "Wren"]
    assert names({"occupation": {"$exists": False}}) == ["Imke"]
    assert names({"$or": [{"age": {"$lte": 19}}, {"city": {"$in": ["Leeds"]}}]}) == ["Tadeo", "Wren"]
    agg = ops.aggregate(df, [{"$match": {"status": "on"}}, {"$group": {"_id": "$city", "n": {"$sum": 1}, "avg_age": {"$avg": "$age"}}},
                             {"$sort": {"n": -1}}])
    assert {r._id: r.n for r in agg.collect()} == {"Husum": 1, "Quito": 1}
    with pytest.raises(ValueError):
        ops.match({"age": {"$regex": "x"}})


def test_only_whole_json_objects_are_documents(spark):
    from pyspark.sql import functions as F
    from sheetlake.functions import documents as J

    good = '{"_id":{"$oid":"01"},"a":[1,{"b":null}]}'
    # Deliberately corrupted lines, made up for the test.
    lines = {good: True, "\t" + good + "\r": True, good + good: False, good + ", " + good: False, good + " tail": False,
             good.replace('"', "'"): False, good[:-1]: False, "[" + good + "]": False, "": False, "{}": True}
    df = spark.createDataFrame([(line,) for line in lines], "doc string")
    assert {r.doc: r.ok for r in df.select("doc", J.parse(F.col("doc")).isNotNull().alias("ok")).collect()} == lines


def test_object_ids_at_any_depth(spark, tmp_path):
    from pyspark.sql import functions as F
    from sheetlake.functions import documents as J

    deep = '{"$oid":"ff"}'
    for _ in range(9):
        deep = '{"k":' + deep + "}"
    df = spark.createDataFrame([("a", "u", "1", '{"_id":{"$oid":"01"},"x":' + deep + "}")],
                               "db_name string, collection_name string, doc_id string, doc string")
    found = ops.object_id_paths(df.withColumn("m", J.parse(F.col("doc"))), str(tmp_path / "ids")).collect()
    assert {r.field_path: r.value for r in found} == {"_id": "01", "x" + ".k" * 9: "ff"}


def test_json_scan(spark, sf_dir, readable):
    got = {r.doc_id: (r.user_id, r.items, r.quantity, r.total) for r in jobs.json_scan(spark, sf_dir).collect()}
    want = {}
    for (db, coll, i), d in readable.items():
        if (db, coll) != ("appdb", "orders"):
            continue
        items = d.get("items") if isinstance(d.get("items"), list) else []
        total = d.get("total")
        want[i] = ((d.get("user_id") or {}).get("$oid"), len(items), sum(int(x.get("qty") or 0) for x in items),
                   float(total) if isinstance(total, (int, float)) else None)
    assert got == want
