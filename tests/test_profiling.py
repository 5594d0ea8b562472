"""Profiles and insights against DuckDB statements, pandas and hand-made tables."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sheetlake.functions.quantiles import exact_quantiles
from sheetlake.operators import cleaning, profile
from sheetlake.plans import profiling

from .conftest import assert_same_rows, rows_of_duck, rows_of_spark

SQL_CASES = ["profile_missing", "quality_completeness", "profile_shape", "profile_numeric",
             "insight_numeric", "profile_top_values", "insight_categorical", "insight_recommendations"]


def test_clean_table_matches_sql(spark, sf_dir, duck):
    df = profiling.clean_table(spark, sf_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, profiling.CLEAN_TABLE_SQL))


def test_exact_quantiles_match_pandas(spark):
    # A skewed column: one value holds a third of the rows, plus ties and a lone group.
    values = [5.0] * 300 + [float(i % 37) for i in range(600)] + [1e9]
    rows = [("a", v) for v in values] + [("b", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    s = pd.Series(values)
    # Both ways of numbering values: in one piece, and in buckets when columns are wide.
    for limit in (10_000, 10):
        got = {r.g: r.quantiles for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], buckets=8,
                                                         max_in_task=limit).collect()}
        for i, q in enumerate((0.25, 0.5, 0.75)):
            assert math.isclose(got["a"][i], s.quantile(q, interpolation="linear"))
            assert got["b"][i] == 2.0


def test_messy_sheet_cleaning(spark):
    # Column names already cleaned; the middle row is entirely missing.
    df = spark.createDataFrame(
        [(1, 9.5, "M", "2024-01-02", None), (None, None, None, None, None), (2, float("nan"), None, None, None)],
        "Order_ID long, Price____ double, `Größe` string, Ship_Date string, Notes string",
    ).withColumn("Ship_Date", F.col("Ship_Date").cast("date"))
    out = cleaning.clean_table(df)
    assert out.columns == ["Order_ID", "Price____", "Größe", "Ship_Date"]
    rows = sorted(out.collect(), key=lambda r: r.Order_ID)
    assert [tuple(r) for r in rows][1] == (2, 0.0, "Unknown", None)
    stats = profile.column_stats({"t": df})
    comp = profile.completeness(stats).first()
    assert comp.total_missing == 1 + 2 + 2 + 2 + 3  # NaN counts as missing


def test_empty_table_completeness_is_null(spark):
    df = spark.createDataFrame([], "a long, b string")
    comp = profile.completeness(profile.column_stats({"e": df})).first()
    assert comp.completeness is None and comp.total_missing == 0
    cat = profile.insight_categorical(profile.column_stats({"e": df}), profile.value_counts({"e": df})).first()
    assert cat.diversity_score == 0.0 and cat.most_common is None


def test_approx_quartiles_within_one_percent(spark, sf_dir):
    df = profiling.approx_quartiles(spark, sf_dir)
    orders = spark.read.parquet(f"{sf_dir}/shop_orders.parquet")
    for r in df.collect():
        vals = sorted(v for v in orders.select(r.column_name).toPandas()[r.column_name].dropna().tolist()
                      if not (isinstance(v, float) and math.isnan(v)))
        n = len(vals)
        assert r.min == vals[0] and r.max == vals[-1]
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks, got
            assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1
