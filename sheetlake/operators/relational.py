"""Grouping, joining and ordering operators over ordinary tables.

These are the queries users run on tables loaded from sales workbooks: totals per
group, revenue per order line, top products, monthly trends, grouped views.
Every aggregate skips missing values (null, and NaN in float columns); grouping
keys are exact text, with null as a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import col, present, quote
from ..functions.joins import salted_join


def _present(df: DataFrame, name: str) -> Column:
    return present(name, df.schema[name].dataType)


def group_totals(df: DataFrame, key: str, measure: str,
                 total_name: str = "total_sales", count_name: str = "transactions") -> DataFrame:
    """Sum of ``measure`` and row count per ``key``, largest total first.

    Partial aggregation runs before the shuffle, so a key holding a large share of
    the rows costs one combined row per map task, not a hot reducer.
    """
    return (df.groupBy(col(key).alias(key))
            .agg(F.sum(_present(df, measure)).alias(total_name),
                 F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(total_name).desc_nulls_last(), F.col(key).asc_nulls_first()))


def group_mean(df: DataFrame, key: str, measure: str, name: str) -> DataFrame:
    """Mean of ``measure`` per ``key`` (null key is its own group)."""
    return df.groupBy(col(key).alias(key)).agg(F.avg(_present(df, measure)).alias(name))


def line_revenue(orders: DataFrame, customers: DataFrame, products: DataFrame,
                 max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Inner join of order lines to customers and products with ``quantity * price``.

    Each dimension is broadcast when its measured size allows.  Beyond that the
    join is salted on the keys that hold a large share of the orders (one
    customer may place a tenth of them), so no task receives a hot key whole.
    """
    prod = products.select("product_id", "product_name", present("price", products.schema["price"].dataType).alias("price"))
    cust = customers.select("customer_id", "customer_name")
    lines = orders.select("order_id", "customer_id", "product_id", "order_date", "quantity")
    joined = salted_join(salted_join(lines, cust, "customer_id", max_broadcast_rows=max_broadcast_rows),
                         prod, "product_id", max_broadcast_rows=max_broadcast_rows)
    return joined.select(
        "order_id", "customer_name", "order_date", "product_name",
        (F.col("quantity").cast("double") * F.col("price")).alias("revenue"))


def top_by_total(df: DataFrame, key: str, measure: str, n: int) -> DataFrame:
    """The ``n`` keys with the largest sum of ``measure``; ties to the smaller key.

    The aggregate is partial before its shuffle and the top-n is a distributed
    take-ordered, so only ``n`` rows per partition travel.
    """
    totals = (df.filter(col(key).isNotNull())
              .groupBy(col(key).alias(key))
              .agg(F.sum(_present(df, measure)).alias("total")))
    top = totals.orderBy(F.col("total").desc_nulls_last(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("total").desc_nulls_last(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w))


def top_products(orders: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` products by total sales, named from the catalog (null if unknown)."""
    top = top_by_total(orders, "product_id", "sales_amount", n)
    # The n winning keys (a bounded list) are pushed into the catalog scan as an
    # IN filter, so the catalog is never shuffled or broadcast whole.
    keys = [r.product_id for r in top.select("product_id").collect()]
    names = products.filter(F.col("product_id").isin(keys)).select("product_id", "product_name")
    return (top.join(F.broadcast(names), "product_id", "left")
            .select(F.col("rank").cast("int").alias("rank"), "product_id", "product_name",
                    F.col("total").alias("total_sales"))
            .orderBy("rank"))


def monthly_totals(df: DataFrame, date_col: str, measure: str) -> DataFrame:
    """Sum of ``measure`` and row count per calendar month of ``date_col``."""
    month = F.trunc(col(date_col), "month").alias("month")
    return (df.groupBy(month)
            .agg(F.sum(_present(df, measure)).alias("revenue"), F.count(F.lit(1)).alias("orders"))
            .orderBy(F.col("month").asc_nulls_first()))


def filter_project(df: DataFrame, department: str, threshold: int) -> DataFrame:
    """Staff of one department (exact text) earning more than ``threshold``."""
    return (df.filter((F.col("department") == F.lit(department)) & (F.col("salary") > F.lit(threshold)))
            .select("id", "name", "salary"))


def aggregated_view(spark: SparkSession, df: DataFrame, group_by: list[str],
                    aggregations: dict[str, str], view_name: str) -> DataFrame:
    """Register ``view_name`` as a grouped view with one aggregate per column.

    Output columns are ``<column>_<function>``; names go through the Column API,
    never pasted into SQL text.  The view replaces an older one of the same name.
    """
    exprs = []
    for column, func in aggregations.items():
        value = present(column, df.schema[column].dataType)
        exprs.append(F.call_function(func, value).alias(f"{column}_{func}"))
    view = df.groupBy([col(k).alias(k) for k in group_by]).agg(*exprs)
    view.createOrReplaceTempView(view_name)
    return spark.table(quote(view_name))


def preview(df: DataFrame, key: str, n: int = 1000) -> DataFrame:
    """The first ``n`` rows in ``key`` order, numbered from 1 (a distributed top-n)."""
    first = df.orderBy(col(key).asc_nulls_first()).limit(n)
    w = Window.orderBy(col(key).asc_nulls_first())
    numbered = first.withColumn("position", F.row_number().over(w).cast("int"))
    return numbered.select("position", *[col(c) for c in df.columns])
