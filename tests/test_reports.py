"""Reports against DuckDB statements of the same results."""

import pytest

from sheetlake.plans import profiling, reports

from .conftest import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("name", ["sales_dashboard", "sales_trend", "customer_churn", "customer_order_match", "stale_tables"])
def test_report_matches_sql(spark, sf_dir, duck, name):
    got = rows_of_spark(getattr(reports, name)(spark, sf_dir))
    assert_same_rows(got, rows_of_duck(duck, getattr(reports, f"{name.upper()}_SQL")))
    assert got


def test_profile_report_combines_statistics_and_missing_counts(spark, sf_dir):
    report = profiling.profile_report(spark, sf_dir)
    missing = {(r.table_name, r.column_name): r.missing for r in profiling.profile_missing(spark, sf_dir).collect()}
    rows = report.collect()
    assert rows and len({(r.table_name, r.column_name) for r in rows}) == len(rows)
    assert all(r.missing == missing[(r.table_name, r.column_name)] for r in rows)
