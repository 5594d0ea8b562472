"""Shop sales queries against their DuckDB statements of the same result."""

import pytest

from sheetlake.plans import shop

from .conftest import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (shop.sales_summary, shop.SALES_SUMMARY_SQL),
    (shop.join_revenue, shop.JOIN_REVENUE_SQL),
    (shop.top_products, shop.TOP_PRODUCTS_SQL),
    (shop.monthly_revenue, shop.MONTHLY_REVENUE_SQL),
    (shop.group_average, shop.GROUP_AVERAGE_SQL),
    (shop.filter_project, shop.FILTER_PROJECT_SQL),
    (shop.aggregated_view, shop.AGGREGATED_VIEW_SQL),
    (shop.table_preview, shop.TABLE_PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    df = job(spark, sf_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, sql))


def test_sales_summary_order(spark, sf_dir):
    totals = [r.total_sales for r in shop.sales_summary(spark, sf_dir).collect() if r.total_sales is not None]
    assert totals == sorted(totals, reverse=True)


def test_aggregated_view_is_registered(spark, sf_dir):
    shop.aggregated_view(spark, sf_dir)
    assert spark.table("shop_orders_aggregated").columns == ["channel", "region", "quantity_sum", "sales_amount_avg"]


def test_sql_query_binds_parameters(spark, sf_dir):
    df = shop.sql_query(spark, sf_dir)
    assert df.count() > 0


def test_sql_script_runs_in_order(spark, sf_dir):
    df = shop.sql_script(spark, sf_dir)
    total = sum(r.staff for r in df.collect())
    assert total == spark.read.parquet(f"{sf_dir}/staff.parquet").count()
    assert "staff_clean" not in [t.name for t in spark.catalog.listTables()]


def test_cleaning_steps_and_load(spark, sf_dir, duck):
    from sheetlake.plans import profiling

    for job, sql in [(profiling.drop_empty_rows, profiling.DROP_EMPTY_ROWS_SQL),
                     (profiling.drop_empty_columns, profiling.DROP_EMPTY_COLUMNS_SQL),
                     (profiling.fill_missing, profiling.FILL_MISSING_SQL),
                     (shop.parquet_load, shop.PARQUET_LOAD_SQL)]:
        assert_same_rows(rows_of_spark(job(spark, sf_dir)), rows_of_duck(duck, sql))
    assert spark.table("shop_orders").count() > 0
