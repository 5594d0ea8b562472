"""How tables fit together: columns that can serve as keys, and columns of other tables that refer to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import nan_to_null, quote, type_name
from ..session import work_folder


def _as_text(field: T.StructField) -> Column:
    """A text that two values of the same type share exactly if they are equal."""
    value = F.col(quote(field.name))
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        value = value + F.lit(0).cast(field.dataType)  # makes -0.0 equal 0.0
    return F.hex(value) if isinstance(field.dataType, T.BinaryType) else value.cast("string")


def _values(name: str, df: DataFrame) -> DataFrame:
    """``table_name, column_name, type, value, n`` for every distinct value of every plain column, null included."""
    plain = [f for f in df.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType))]
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(type_name(f.dataType)).alias("type"),
                               _as_text(f).alias("value")) for f in plain])
    rows = nan_to_null(df).distinct().select(F.explode(cells).alias("cell"))
    return rows.groupBy(F.lit(name).alias("table_name"), "cell.column_name", "cell.type", "cell.value").agg(F.count("*").alias("n"))


def table_relations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per key column and column of the same type in another table that share a value.

    Equal rows of a table count once.  A key column has rows, no null and no value
    twice.  ``matched`` is the share of the referring column's non-null rows whose
    value is a key, ``used`` the share of keys that are referred to.  Values are counted
    per column before they meet, so the join sees each one once per column, however
    often it occurs.  Arrays, maps and structs are left out; tables need one plain column.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = work_folder(spark, "column-values")
    reduce(DataFrame.union, [_values(name, df) for name, df in tables.items()]).write.parquet(folder)
    values = spark.read.parquet(folder)

    columns = values.groupBy("table_name", "column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"), F.max("n").alias("most"),
        F.count_if(F.col("value").isNull()).alias("nulls"))
    # One row per column of the listed tables.
    keys = F.broadcast(columns.filter("most = 1 and nulls = 0").select("table_name", "column_name", F.col("filled").alias("keys")))
    key_values = values.join(keys, ["table_name", "column_name"]).select(
        F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"), "type", "value", "keys")
    pairs = values.join(key_values, ["type", "value"]).filter("table_name != key_table").groupBy(
        "table_name", "column_name", "key_table", "key_column", "keys").agg(F.sum("n").alias("rows"), F.count("*").alias("hits"))
    filled = F.broadcast(columns.select("table_name", "column_name", "filled"))
    return pairs.join(filled, ["table_name", "column_name"]).select(
        "table_name", "column_name", "key_table", "key_column",
        (F.col("rows") / F.col("filled")).alias("matched"), (F.col("hits") / F.col("keys")).alias("used"))
