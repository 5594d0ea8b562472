"""Column roles and missing-value expressions shared by cleaning and profiling.

A value is *missing* when it is null, or NaN in a float/double column.  Columns
have a *role*: numeric (integer, float, double, decimal), categorical (string) or
none (dates, timestamps, booleans, binary, nested types).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def role(data_type: T.DataType) -> str | None:
    if isinstance(data_type, NUMERIC_TYPES):
        return "numeric"
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return "categorical"
    return None


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if role(f.dataType) == "numeric"]


def categorical_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if role(f.dataType) == "categorical"]


def is_missing(name: str, data_type: T.DataType) -> Column:
    c = col(name)
    if isinstance(data_type, FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(name: str, data_type: T.DataType) -> Column:
    """The value with NaN turned into null, so aggregates skip it."""
    c = col(name)
    if isinstance(data_type, FLOAT_TYPES):
        return F.nanvl(c, F.lit(None).cast(data_type))
    return c


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every float/double column; other columns unchanged."""
    return df.select([present(f.name, f.dataType).alias(f.name) for f in df.schema.fields])


def type_name(data_type: T.DataType) -> str:
    """Spark's short SQL name of a type: bigint, string, double, timestamp_ntz, ..."""
    return data_type.simpleString()
