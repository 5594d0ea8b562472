"""Reading the Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .files import is_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` lazily; filters and projections reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """The folder, and the file names in it, from which a file stream reads ``<data_dir>/<name>.parquet``.

    Streams read folders only.  A table that is a folder of part files is read from there; one that
    is a single file is picked out of ``data_dir`` by its name.
    """
    file = f"{name}.parquet"
    table = f"{data_dir.rstrip('/')}/{file}"
    return (table, None) if is_folder(spark, table) else (data_dir, file)


def read_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def register_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """Register each table as a temporary view under its own name."""
    tables = read_tables(spark, data_dir, names)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def load_parquet(spark: SparkSession, path: str, table_name: str | None = None) -> DataFrame:
    """Register a Parquet file or folder as a view; the default name is its lower-cased stem.

    Replaces a view of the same name and returns the registered table.
    """
    stem = path.rstrip("/").rsplit("/", 1)[-1]
    name = table_name or (stem[: -len(".parquet")] if stem.lower().endswith(".parquet") else stem).lower()
    quoted = "`" + name.replace("`", "``") + "`"
    spark.read.parquet(path).createOrReplaceTempView(quoted)
    return spark.table(quoted)
