"""Chart data and inventories against DuckDB statements and hand-checked values."""

import json

import pytest

from sheetlake.operators import charts
from sheetlake.plans import catalog as catalog_jobs
from sheetlake.plans import charts as chart_jobs

from .conftest import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (chart_jobs.chart_bar_mean, chart_jobs.CHART_BAR_MEAN_SQL),
    (chart_jobs.chart_frequency, chart_jobs.CHART_FREQUENCY_SQL),
    (chart_jobs.chart_xy, chart_jobs.CHART_XY_SQL),
    (chart_jobs.chart_line_index, chart_jobs.CHART_LINE_INDEX_SQL),
    (chart_jobs.chart_histogram, chart_jobs.CHART_HISTOGRAM_SQL),
    (chart_jobs.explore_pivot, chart_jobs.EXPLORE_PIVOT_SQL),
    (chart_jobs.explore_correlation, chart_jobs.EXPLORE_CORRELATION_SQL),
    (catalog_jobs.row_count, catalog_jobs.ROW_COUNT_SQL),
    (catalog_jobs.table_inventory, catalog_jobs.TABLE_INVENTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf_dir)), rows_of_duck(duck, sql))


def test_line_index_positions_are_dense(spark, sf_dir):
    rows = chart_jobs.chart_line_index(spark, sf_dir).orderBy("idx").collect()
    assert [r.idx for r in rows] == list(range(len(rows)))
    keys = [r.order_id for r in rows]
    assert keys == sorted(keys)


def test_chart_auto_rules(spark, sf_dir):
    got = {r.table_name: tuple(r)[1:] for r in chart_jobs.chart_auto(spark, sf_dir).collect()}
    assert got["shop_orders"] == ("bar", "region", "order_id", "pie")
    assert got["staff"] == ("bar", "name", "id", "pie")
    only_numbers = spark.createDataFrame([(1, 2.0)], "a long, b double")
    assert charts.choose_chart("n", only_numbers).chart_type == "scatter"
    assert charts.choose_chart("n", only_numbers).ui_chart_type == "histogram"
    only_text = spark.createDataFrame([("x",)], "a string")
    assert charts.choose_chart("t", only_text)[1:4] == ("pie", "a", None)


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (float("nan"),), (None,)], "v double")
    rows = charts.histogram(df, "v", 4).collect()
    assert [r["count"] for r in rows] == [2, 0, 0, 0]


def test_correlation_constant_and_short(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, None), (3.0, 5.0, None)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): (r.r, r.n) for r in charts.correlation(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == (None, 3)
    assert got[("a", "c")] == (None, 1)


def test_column_catalog(spark, sf_dir):
    rows = catalog_jobs.column_catalog(spark, sf_dir).collect()
    ledger = [(r.position, r.column_name, r.data_type) for r in rows if r.table_name == "ingest_ledger"]
    assert ledger[5] == (6, "processed_at", "timestamp_ntz")
    assert (4, "content", "binary") in [(r.position, r.column_name, r.data_type) for r in rows if r.table_name == "inbox_files"]


def test_table_info(spark, sf_dir, duck):
    r = catalog_jobs.table_info(spark, sf_dir).first()
    assert r.row_count == duck.execute("SELECT count(*) FROM shop_orders").fetchone()[0]
    assert r.columns[0] == "order_id" and len(r.columns) == 9
    ids = [json.loads(s)["order_id"] for s in r.sample]
    assert ids == [x[0] for x in duck.execute("SELECT order_id FROM shop_orders ORDER BY order_id LIMIT 5").fetchall()]
    assert all(len(json.loads(s)) == 9 for s in r.sample)


def test_salted_join_keeps_every_row(spark):
    from sheetlake.functions.joins import salted_join

    # One key holds a third of the rows; the small side is forced past the broadcast bound.
    big = spark.createDataFrame([(i % 7 if i % 3 else 99, i) for i in range(3000)], "k long, v long")
    small = spark.createDataFrame([(k, f"name{k}") for k in list(range(7)) + [99]], "k long, name string")
    plain = sorted(map(tuple, big.join(small, "k").collect()))
    salted = sorted(map(tuple, salted_join(big, small, "k", max_broadcast_rows=2).select("k", "v", "name").collect()))
    assert salted == plain and len(plain) == 3000
    left = salted_join(big.union(spark.createDataFrame([(1000, -1)], "k long, v long")), small, "k", "left",
                       max_broadcast_rows=2)
    assert left.count() == 3001


def test_catalog_reports_stored_nullability(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from sheetlake.operators.catalog import column_catalog

    schema = pa.schema([pa.field("id", pa.int64(), nullable=False), pa.field("note", pa.string())])
    pq.write_table(pa.table({"id": [1], "note": ["x"]}, schema=schema), str(tmp_path / "t.parquet"))
    rows = column_catalog(spark, {"t": spark.read.parquet(str(tmp_path / "t.parquet")), "r": spark.range(1)}).collect()
    assert {(r.table_name, r.column_name): r.nullable for r in rows} == {("t", "id"): False, ("t", "note"): True, ("r", "id"): False}
