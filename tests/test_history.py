"""Load history and order revenue: against SQL, and on a few made-up documents."""

import json

import pytest

from sheetlake.operators.documents import revenue_by_city
from sheetlake.plans import history
from sheetlake.sources.documents import collection, scan

from .conftest import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("job,sql", [(history.load_audit, history.LOAD_AUDIT_SQL), (history.folder_overview, history.FOLDER_OVERVIEW_SQL),
                                     (history.ingest_backlog, history.INGEST_BACKLOG_SQL)], ids=["audit", "folders", "backlog"])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf_dir)), rows_of_duck(duck, sql))


def test_no_order_is_lost(spark):
    def oid(n):
        return {"$oid": f"{n:024x}"}

    users = [{"_id": oid(1), "city": "Aby"}, {"_id": oid(2), "city": None}, {"_id": oid(3)}]
    items = [{"qty": 2, "price": 1.5}, {"qty": "2", "price": 9}, {"price": 4}]
    orders = [{"_id": oid(10), "user_id": oid(1), "items": items}, {"_id": oid(11), "user_id": oid(1)},
              {"_id": oid(12), "user_id": oid(2), "items": [{"qty": 1, "price": 5}]}, {"_id": oid(13), "user_id": oid(99), "items": []},
              {"_id": oid(14), "user_id": None, "items": [{"qty": 3, "price": 1}]}, {"_id": oid(15)}]
    rows = [("d", "users", json.dumps(u)) for u in users] + [("d", "orders", json.dumps(o)) for o in orders]
    docs, _ = scan(spark.createDataFrame(rows, "db_name string, collection_name string, doc string"))
    got = revenue_by_city(collection(docs, "d", "orders"), collection(docs, "d", "users")).collect()
    assert {tuple(r) for r in got} == {("Aby", 2, 1, 3.0), (None, 4, 2, 8.0)}
