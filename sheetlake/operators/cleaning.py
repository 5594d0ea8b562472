"""Standard cleaning of a typed table.

``clean_table`` drops rows in which every value is missing, then columns in which
every value is missing, then fills what is missing by type: text gets
``'Unknown'``, integer, float and decimal columns get ``0``; dates, timestamps and
booleans keep their gaps.  A value is missing when null, or NaN in a float column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col, is_missing, role

TEXT_FILL = "Unknown"
NUMBER_FILL = 0


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Keep rows with at least one non-missing value (works for names with dots)."""
    if not df.columns:
        return df
    keep = reduce(lambda a, b: a | b, [~is_missing(f.name, f.dataType) for f in df.schema.fields])
    return df.filter(keep)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns with no non-missing value; one aggregate pass decides."""
    if not df.columns:
        return df
    filled = df.agg(*[F.count_if(~is_missing(f.name, f.dataType)).alias(f"c{i}")
                      for i, f in enumerate(df.schema.fields)]).first()
    keep = [col(f.name) for i, f in enumerate(df.schema.fields) if filled[f"c{i}"] > 0]
    return df.select(keep)


def fill_value(data_type):
    r = role(data_type)
    if r == "categorical":
        return F.lit(TEXT_FILL)
    if r == "numeric":
        return F.lit(NUMBER_FILL).cast(data_type)
    return None


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill missing text with 'Unknown' and missing numbers (NaN included) with 0."""
    out = []
    for f in df.schema.fields:
        value = fill_value(f.dataType)
        c = col(f.name)
        out.append((F.when(is_missing(f.name, f.dataType), value).otherwise(c) if value is not None else c)
                   .alias(f.name))
    return df.select(out)


def clean_table(df: DataFrame) -> DataFrame:
    """Drop empty rows, then empty columns, then fill missing values by type."""
    return fill_missing(drop_empty_columns(drop_empty_rows(df)))
