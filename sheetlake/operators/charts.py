"""The data behind charts and pivots, computed over whole tables.

Charts aggregate every row (no first slice); where a chart needs raw rows or a
limit, the order key is explicit.  Chart selection follows the column roles of
the schema.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import categorical_columns, col, numeric_columns, present
from ..functions.ordering import row_index


def choose_chart(name: str, df: DataFrame) -> Row:
    """Pick chart type and axes from column roles.

    x is the first categorical column, else the first numeric; y is the first
    numeric.  Both roles give 'bar', two numerics 'scatter', categorical only
    'pie', else 'line'.  The alternative UI rule is 'pie' if any categorical
    column exists, else 'histogram'.
    """
    nums, cats = numeric_columns(df), categorical_columns(df)
    x = cats[0] if cats else (nums[0] if nums else None)
    y = nums[0] if nums else None
    if nums and cats:
        kind = "bar"
    elif len(nums) >= 2:
        kind = "scatter"
    elif cats:
        kind = "pie"
    else:
        kind = "line"
    return Row(table_name=name, chart_type=kind, x_column=x, y_column=y,
               ui_chart_type="pie" if cats else "histogram")


def chart_auto(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [choose_chart(name, df) for name, df in tables.items()]
    return spark.createDataFrame(
        rows, "table_name string, chart_type string, x_column string, y_column string, ui_chart_type string")


def bar_mean(df: DataFrame, x: str, y: str) -> DataFrame:
    """Mean of ``y`` per non-null ``x``, sorted by ``x``."""
    return (df.filter(col(x).isNotNull())
            .groupBy(col(x).alias("x"))
            .agg(F.avg(present(y, df.schema[y].dataType)).alias("y_mean"))
            .orderBy("x"))


def frequency(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values with counts; ties to the smaller value."""
    counts = df.filter(col(column).isNotNull()).groupBy(col(column).alias("label")).agg(
        F.count(F.lit(1)).alias("value"))
    order = [F.col("value").desc(), F.col("label").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "label", "value")


def xy_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    """Raw (x, y) pairs where both are present."""
    xp, yp = present(x, df.schema[x].dataType), present(y, df.schema[y].dataType)
    return df.filter(xp.isNotNull() & yp.isNotNull()).select(col(x).alias("x"), col(y).alias("y"))


def line_index(df: DataFrame, value: str, key: str) -> DataFrame:
    """``value`` against its 0-based row position in ``key`` order, all rows."""
    indexed = row_index(df.select(col(key).alias(key), col(value).alias("value")), key, "idx")
    return indexed.select(F.col("idx").cast("bigint").alias("idx"), col(key).alias(key), "value")


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins between min and max; the max is in the last bin.

    Min and max come from one aggregate run as scalar subqueries; every bin is
    listed, empty ones with count 0.
    """
    v = present(column, df.schema[column].dataType).cast("double")
    values = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor((F.col("v") - lo) / width)
    bin_of = F.when(hi == lo, F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).cast("int")
    counts = values.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = (bounds.filter(F.col("lo").isNotNull())
             .select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
             .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))))
    return (edges.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def pivot_long(df: DataFrame, rows: str, columns: str, measure: str) -> DataFrame:
    """Sum of ``measure`` and row count per (rows, columns) cell, in long form."""
    return df.groupBy(col(rows).alias(rows), col(columns).alias(columns)).agg(
        F.sum(present(measure, df.schema[measure].dataType)).alias(f"{measure}_sum"),
        F.count(F.lit(1)).alias("orders"))


def pivot_wide(df: DataFrame, rows: str, columns: str, measure: str, values: list) -> DataFrame:
    """Classic pivot table: one row per ``rows`` value, one column per listed ``columns`` value."""
    return df.groupBy(col(rows)).pivot(columns, values).agg(F.sum(present(measure, df.schema[measure].dataType)))


def correlation(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every column pair over rows where both are present, in one pass.

    r is null with fewer than two such rows or when either column is constant
    over them (``try_divide`` instead of a failing division).
    """
    structs = []
    for a, b in combinations(columns, 2):
        xa = present(a, df.schema[a].dataType).cast("double")
        xb = present(b, df.schema[b].dataType).cast("double")
        both = xa.isNotNull() & xb.isNotNull()
        fa, fb = F.when(both, xa), F.when(both, xb)
        r = F.try_divide(F.covar_samp(fa, fb), F.stddev_samp(fa) * F.stddev_samp(fb))
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                r.alias("r"), F.count_if(both).alias("n")))
    row = df.agg(*[s.alias(f"p{i}") for i, s in enumerate(structs)])
    return row.select(F.inline(F.array(*[F.col(f"p{i}") for i in range(len(structs))])))
