"""Table profiles, quality scores and insights.

All functions take ``tables``, a mapping of table name to DataFrame, and return
long DataFrames (one row per table, per column or per column value) so that many
tables are profiled by one plan.  Each table is scanned a fixed number of times:

* one aggregate pass for row count, missing counts and numeric moments;
* one pass feeding value counts of the string columns (top values, distinct
  counts, most common value);
* one pass feeding exact quartiles of the numeric columns.

A value is missing when null, or NaN in a float/double column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col, is_missing, present, role, type_name
from ..functions.quantiles import exact_quantiles

_STATS_FIELDS = ("position int, column_name string, data_type string, role string, missing bigint, "
                 "count bigint, mean double, std double, min double, max double")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of every table, from a single aggregate pass per table.

    Columns: table_name, rows, position (1-based), column_name, data_type, role,
    missing, and for numeric columns count, mean, std (sample), min, max.
    """
    frames = []
    for name, df in tables.items():
        aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
        structs = []
        for i, field in enumerate(df.schema.fields):
            r = role(field.dataType)
            m = F.count_if(is_missing(field.name, field.dataType))
            if r == "numeric":
                v = present(field.name, field.dataType).cast("double")
                aggs += [m.alias(f"m{i}"), F.count(v).alias(f"c{i}"), F.avg(v).alias(f"a{i}"),
                         F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
                stats = [F.col(f"c{i}"), F.col(f"a{i}"), F.col(f"s{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")]
            else:
                aggs.append(m.alias(f"m{i}"))
                stats = [F.lit(None).cast("bigint")] + [F.lit(None).cast("double")] * 4
            structs.append(F.struct(
                F.lit(i + 1).alias("position"), F.lit(field.name).alias("column_name"),
                F.lit(type_name(field.dataType)).alias("data_type"),
                F.lit(r).cast("string").alias("role"), F.col(f"m{i}").alias("missing"),
                stats[0].alias("count"), stats[1].alias("mean"), stats[2].alias("std"),
                stats[3].alias("min"), stats[4].alias("max")))
        one_row = df.agg(*aggs)
        frames.append(one_row.select(
            F.lit(name).alias("table_name"), "rows",
            F.inline(F.array(*structs).cast(f"array<struct<{_STATS_FIELDS}>>"))))
    return _union(frames)


def shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns, numeric columns and categorical columns of each table."""
    frames = []
    for name, df in tables.items():
        roles = [role(f.dataType) for f in df.schema.fields]
        frames.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(len(roles)).cast("int").alias("columns"),
            F.lit(roles.count("numeric")).cast("int").alias("numeric_columns"),
            F.lit(roles.count("categorical")).cast("int").alias("categorical_columns")))
    return _union(frames)


def missing(stats: DataFrame) -> DataFrame:
    """Missing count of every column."""
    return stats.select("table_name", "column_name", "missing")


def completeness(stats: DataFrame) -> DataFrame:
    """Total missing cells and the share of filled cells per table (null with no rows)."""
    per_table = stats.groupBy("table_name").agg(
        F.sum("missing").cast("bigint").alias("total_missing"),
        F.first("rows").alias("rows"), F.count(F.lit(1)).alias("columns"))
    cells = (F.col("rows") * F.col("columns")).cast("double")
    score = F.when(F.col("rows") > 0, F.lit(1.0) - F.try_divide(F.col("total_missing").cast("double"), cells))
    return per_table.select("table_name", "total_missing", score.alias("completeness"),
                            (score * 100).alias("completeness_pct"))


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per distinct non-null value of every string column: table_name, column_name, value, count.

    All string columns of a table are stacked into one long frame in one pass;
    the count is partially aggregated before the shuffle.
    """
    frames = []
    for name, df in tables.items():
        cats = [f.name for f in df.schema.fields if role(f.dataType) == "categorical"]
        if not cats:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value"))
                          for c in cats])
        frames.append(df.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    if not frames:
        return None
    long = _union(frames).filter(F.col("value").isNotNull())
    return long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def top_values(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values per column; ties to the smaller value (code-point order)."""
    w = Window.partitionBy("table_name", "column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("table_name", "column_name", "rank", "value", "count"))


def numeric_quartiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact p25, p50, p75 of every numeric column: table_name, column_name, p25, p50, p75."""
    frames = []
    for name, df in tables.items():
        nums = [f for f in df.schema.fields if role(f.dataType) == "numeric"]
        if not nums:
            continue
        pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                   present(f.name, f.dataType).cast("double").alias("value"))
                          for f in nums])
        frames.append(df.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    long = _union(frames).filter(F.col("value").isNotNull())
    q = exact_quantiles(long, ["table_name", "column_name"], "value", [0.25, 0.5, 0.75])
    return q.select("table_name", "column_name", *[F.col("quantiles")[i].alias(name)
                                                    for i, name in enumerate(["p25", "p50", "p75"])])


def numeric_profile(stats: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every numeric column."""
    nums = stats.filter(F.col("role") == "numeric")
    return (nums.join(quartiles, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "count", "mean", "std", "min",
                    "p25", "p50", "p75", "max"))


def insight_numeric(stats: DataFrame) -> DataFrame:
    """Mean, deviation, range and ``outliers_potential = mean > 0 and std > mean``."""
    flag = F.coalesce((F.col("mean") > 0) & (F.col("std") > F.col("mean")), F.lit(False))
    return (stats.filter(F.col("role") == "numeric")
            .select("table_name", "column_name", "mean", "std", "min", "max",
                    flag.alias("outliers_potential")))


def insight_categorical(stats: DataFrame, counts: DataFrame, cap: int = 10) -> DataFrame:
    """Capped unique count, most common value, diversity score and exact distinct count.

    ``unique_values`` is capped at ``cap`` (the length of a top-``cap`` list), so
    the diversity score ``unique_values / rows`` is capped too; ``distinct_count``
    is exact.
    """
    per_column = counts.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("distinct_count"),
        F.min_by("value", F.struct((-F.col("count")).alias("n"), F.col("value").alias("v"))).alias("most_common"))
    cats = stats.filter(F.col("role") == "categorical").select("table_name", "column_name", "rows")
    joined = cats.join(per_column, ["table_name", "column_name"], "left")
    distinct = F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint")
    unique = F.least(distinct, F.lit(cap)).cast("bigint")
    diversity = F.when(F.col("rows") > 0, unique.cast("double") / F.col("rows")).otherwise(F.lit(0.0))
    return joined.select("table_name", "column_name", unique.alias("unique_values"), "most_common",
                         diversity.alias("diversity_score"), distinct.alias("distinct_count"))


def recommendations(stats: DataFrame, completeness_threshold: float = 0.9,
                    large_rows: int = 100_000) -> DataFrame:
    """Advice rows: ``clean_data`` when completeness is low, ``large_table`` when big."""
    comp = completeness(stats).join(stats.groupBy("table_name").agg(F.first("rows").alias("rows")), "table_name")
    advice = F.array_compact(F.array(
        F.when(F.col("completeness") < completeness_threshold, F.lit("clean_data")),
        F.when(F.col("rows") > large_rows, F.lit("large_table"))))
    return comp.select("table_name", F.explode(advice).alias("advice"))


def report(stats: DataFrame, categorical: DataFrame) -> DataFrame:
    """One row per numeric column, then per string column, numbered per table."""
    numeric = stats.filter(F.col("role") == "numeric").select(
        "table_name", "position", "column_name", F.lit("numeric").alias("kind"),
        "mean", "std", "min", "max", F.lit(None).cast("bigint").alias("unique_values"),
        F.lit(None).cast("string").alias("most_common"), "missing")
    cats = (stats.filter(F.col("role") == "categorical")
            .join(categorical.select("table_name", "column_name", "unique_values", "most_common"),
                  ["table_name", "column_name"], "left")
            .select("table_name", "position", "column_name", F.lit("categorical").alias("kind"),
                    *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "max")],
                    "unique_values", "most_common", "missing"))
    both = numeric.unionByName(cats)
    order = Window.partitionBy("table_name").orderBy(
        F.when(F.col("kind") == "numeric", 0).otherwise(1), F.col("position"))
    return both.withColumn("position", F.row_number().over(order).cast("int")).select(
        "table_name", "position", "column_name", "kind", "mean", "std", "min", "max",
        "unique_values", "most_common", "missing")


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Min, approximate p25/p50/p75 and max of ``columns`` in one pass.

    ``percentile_approx`` keeps a bounded sketch per partition; with the given
    accuracy each quantile's rank error is at most ``1 / accuracy`` of the count.
    Min and max are exact.
    """
    aggs = []
    for c in columns:
        v = present(c, df.schema[c].dataType).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.min(v).alias("min"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
            F.max(v).alias("max")))
    row = df.agg(*[a.alias(f"s{i}") for i, a in enumerate(aggs)])
    return (row.select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(aggs))])))
            .select("column_name", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"), "max"))
