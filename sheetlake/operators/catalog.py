"""Table and column inventories of registered tables.

Schemas are metadata the driver already holds; row counts are Spark aggregates
(a count reads no column data from Parquet), unioned into one plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import type_name


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count of every table."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, kind, column_count, row_count, sorted by name."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit("table").alias("kind"),
        F.lit(len(df.columns)).cast("int").alias("column_count"), "row_count")
        for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames).orderBy("table_name")


def _required_columns(spark: SparkSession, df: DataFrame) -> set[str]:
    """Columns that the Parquet files of a table declare as never null.

    Spark reports every column of a file as nullable, so the footer of one file
    is asked; tables that aren't read from Parquet have none.
    """
    files = [f for f in df.inputFiles() if f.endswith(".parquet")]
    if not files:
        return set()
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(files[0]))
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        fields = reader.getFooter().getFileMetaData().getSchema().getFields()
        return {f.getName() for f in fields if f.getRepetition().name() == "REQUIRED"}
    finally:
        reader.close()


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of every table: position (1-based), name, Spark type, nullability as stored."""
    required = {name: _required_columns(spark, df) for name, df in tables.items()}
    rows = [(name, i + 1, f.name, type_name(f.dataType), f.nullable and f.name not in required[name])
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean")


def table_info(name: str, df: DataFrame, key: str, samples: int = 5) -> DataFrame:
    """Row count, ordered column names and the ``samples`` rows with the smallest ``key`` as JSON.

    The sample is a distributed top-n; JSON text keeps null fields.
    """
    row_count = df.agg(F.count(F.lit(1))).scalar()
    sample = (df.orderBy(F.col(key).asc_nulls_first()).limit(samples)
              .select(F.col(key).alias("_k"),
                      F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("_j"))
              .agg(F.sort_array(F.collect_list(F.struct("_k", "_j"))).alias("_s")))
    return (sample
            .select(F.lit(name).alias("table_name"), row_count.alias("row_count"),
                    F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
                    F.transform("_s", lambda s: s["_j"]).alias("sample")))
