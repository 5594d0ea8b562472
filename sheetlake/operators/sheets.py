"""From decoded cells to clean, typed sheet tables.

Input is the long cell table of ``sources.workbooks`` (one row per cell).  Row 1
holds the headers; rows 2 and below hold values.  Error cells and absent cells
are missing.  Everything here is a Spark aggregation keyed by ``(path, col)`` or
``(path, sheet_row)``; partial aggregation keeps a large workbook from becoming
a hot reducer.  Only ``write_tables`` runs per workbook, because each workbook
becomes a table with its own schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import names as N
from ..session import python_task_count, ship_package

# Largest absolute value stored as an integer when a number column is integral.
_INT_LIMIT = 2.0 ** 63


def cell_text(kind: Column, text: Column, num: Column, flag: Column, stamp: Column) -> Column:
    """A cell's value as text, for headers and for columns of mixed kinds."""
    integral = (num == F.floor(num)) & (F.abs(num) < F.lit(1e15))
    return (F.when(kind.isin("text", "error"), text)
            .when(kind == "number", F.when(integral, num.cast("bigint").cast("string")).otherwise(num.cast("string")))
            .when(kind == "boolean", F.when(flag, F.lit("True")).otherwise(F.lit("False")))
            .when(kind == "date", F.date_format(stamp, "yyyy-MM-dd HH:mm:ss")))


def _value_cells(cells: DataFrame) -> DataFrame:
    return cells.filter((F.col("sheet_row") >= 2) & (F.col("kind") != "error"))


def column_types(cells: DataFrame) -> DataFrame:
    """One row per column position 1..last column holding any cell of each workbook.

    ``path, col, header, data_type`` where data_type is 'bigint' (all values
    integral numbers), 'double' (all numbers), 'boolean', 'timestamp_ntz' (all
    dates), 'string' (text or any mix) or null (no value).
    """
    c = F.col
    width = cells.groupBy("path").agg(F.max("sheet_col").alias("_last"))
    positions = width.select("path", F.explode(F.sequence(F.lit(1), c("_last"))).alias("col"))
    headers = cells.filter(c("sheet_row") == 1).select(
        "path", c("sheet_col").alias("col"),
        cell_text(c("kind"), c("text"), c("num"), c("flag"), c("stamp")).alias("header"))
    kinds = _value_cells(cells).groupBy("path", c("sheet_col").alias("col")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.bool_and((c("kind") == "number") & (c("num") == F.floor(c("num"))) & (F.abs(c("num")) < _INT_LIMIT)).alias("_int"),
        F.bool_and(c("kind") == "number").alias("_num"),
        F.bool_and(c("kind") == "boolean").alias("_bool"),
        F.bool_and(c("kind") == "date").alias("_date"))
    data_type = (F.when(c("_n").isNull(), F.lit(None).cast("string"))
                 .when(c("_int"), "bigint").when(c("_num"), "double")
                 .when(c("_bool"), "boolean").when(c("_date"), "timestamp_ntz")
                 .otherwise("string"))
    return (positions.join(headers, ["path", "col"], "left")
            .join(kinds, ["path", "col"], "left")
            .select("path", c("col").cast("int").alias("col"), "header", data_type.alias("data_type")))


def column_names(columns: DataFrame) -> DataFrame:
    """Add ``column_name``: the cleaned header, unique within its workbook.

    A missing header at position col is 'Unnamed: <col - 1>'.  A name equal,
    ignoring case, to one at an earlier position gets '_1', the next '_2', ...;
    numbers that would repeat another header of the workbook are left out.
    """
    raw = F.coalesce(F.col("header"), F.concat(F.lit("Unnamed: "), (F.col("col") - 1).cast("string")))
    cleaned = columns.withColumn("_clean", N.clean_header(raw))
    dup = F.row_number().over(Window.partitionBy("path", F.lower("_clean")).orderBy("col")) - 1
    # Headers that already look like a numbered name, such as 'a_1' beside 'a'.
    numbered = cleaned.select("path", F.regexp_extract(F.lower("_clean"), r"^(.*)_[1-9][0-9]{0,5}$", 1).alias("_stem"),
                              F.regexp_extract("_clean", r"_([1-9][0-9]{0,5})$", 1).try_cast("int").alias("_number"))
    taken = numbered.filter(F.col("_number").isNotNull()).groupBy("path", "_stem").agg(F.collect_set("_number").alias("_taken"))
    none = F.array().cast("array<int>")
    free = F.array_except(F.sequence(F.lit(1), F.col("_dup") + F.size(F.coalesce("_taken", none))), F.coalesce("_taken", none))
    return (cleaned.withColumn("_dup", dup).withColumn("_stem", F.lower("_clean")).join(taken, ["path", "_stem"], "left")
            .withColumn("column_name", F.when(F.col("_dup") > 0, F.concat_ws("_", "_clean", F.get(free, F.col("_dup") - 1).cast("string")))
                        .otherwise(F.col("_clean")))
            .select(*columns.columns, "column_name"))


def kept_rows(cells: DataFrame) -> DataFrame:
    """(path, sheet_row) of rows 2+ holding at least one value."""
    return _value_cells(cells).select("path", "sheet_row").distinct()


def shapes(readable: DataFrame, cells: DataFrame, named: DataFrame) -> DataFrame:
    """Shape of each readable workbook's cleaned table.

    ``readable`` lists the decoded paths.  Returns ``path, row_count,
    column_count, columns, types``; empty rows and columns are dropped (counts 0
    when nothing remains).
    """
    rows = kept_rows(cells).groupBy("path").agg(F.count(F.lit(1)).alias("row_count"))
    kept = named.filter(F.col("data_type").isNotNull())
    cols = kept.groupBy("path").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.sort_array(F.collect_list(F.struct("col", "column_name", "data_type"))).alias("_c"))
    return (readable.select("path").join(rows, "path", "left").join(cols, "path", "left")
            .select("path",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    F.coalesce("column_count", F.lit(0)).cast("bigint").alias("column_count"),
                    F.coalesce(F.transform("_c", lambda s: s["column_name"]), F.array().cast("array<string>")).alias("columns"),
                    F.coalesce(F.transform("_c", lambda s: s["data_type"]), F.array().cast("array<string>")).alias("types")))


_TABLE_RESULT = "path string, parquet_path string, row_count bigint, column_count bigint"
_CHUNK_RESULT = ("path string, parquet_path string, chunk int, row_count bigint, column_count bigint, "
                 "reused boolean")
# Sheet rows written by one task: a workbook's table is written in parts of at
# most this many rows, so no task holds a whole large sheet.
CHUNK_ROWS = 50_000


def typed_cells(cells: DataFrame, named: DataFrame, targets: DataFrame) -> DataFrame:
    """Cells of kept columns, each value in its column's type, with the target folder.

    ``targets`` holds ``path, parquet_path`` for the workbooks to store.
    """
    c = F.col
    cols = named.filter(c("data_type").isNotNull()).select(
        "path", c("col").alias("sheet_col"), "column_name", "data_type").join(targets, "path")
    # Stored cells are many times larger in memory than on disk, where they may look small enough to
    # be broadcast whole.  The hint has the columns looked up instead, a share of them in each task.
    vals = _value_cells(cells).join(cols.hint("shuffle_hash"), ["path", "sheet_col"])
    text = cell_text(c("kind"), c("text"), c("num"), c("flag"), c("stamp"))
    return vals.select("path", "parquet_path", "sheet_row", "sheet_col", "column_name", "data_type",
                       F.when(c("data_type") == "string", text).alias("v_text"),
                       F.when(c("data_type").isin("bigint", "double"), c("num")).alias("v_num"),
                       F.when(c("data_type") == "boolean", c("flag")).alias("v_flag"),
                       F.when(c("data_type") == "timestamp_ntz", c("stamp")).alias("v_stamp"))


def write_tables(typed: DataFrame, run_id: str, chunk_rows: int = CHUNK_ROWS, grid: DataFrame | None = None,
                 with_source: bool = False) -> DataFrame:
    """Write each workbook's cleaned table into ``<parquet_path>-<run_id>``, in parts.

    A table has its own schema, so parts are written by Python tasks, one per
    (workbook, block of ``chunk_rows`` sheet rows); every part carries every
    column of its table.  The sheet row is kept as ``_sheet_row`` (with more
    underscores at its end if the sheet has such a column); missing
    text becomes 'Unknown', missing numbers 0, booleans and timestamps stay
    null.  A complete earlier attempt of the same version (a folder with
    ``_SUCCESS``) is reused instead.  Returns one row per part:
    ``path, parquet_path, chunk, row_count, column_count, reused``; nothing is
    marked complete here (see ``mark_complete``).

    ``grid`` (``path, parquet_path, sheet_col, column_name, data_type, last_row``)
    asks for whole sheets instead: these columns and all rows from 2 to ``last_row``,
    with nothing filled in.  ``with_source`` adds the workbook's path as
    ``_source_path``, for tables that several workbooks share.
    """
    ship_package(typed.sparkSession)
    c = F.col
    cells = typed.withColumn("chunk", F.floor((c("sheet_row") - 2) / chunk_rows).cast("int"))
    if grid is None:
        columns = typed.select("path", "parquet_path", "sheet_col", "column_name", "data_type").distinct()
        parts = cells.select("path", "chunk", F.lit(None).cast("int").alias("last_row")).distinct()
    else:
        columns = grid.drop("last_row")
        parts = grid.select("path", "last_row").distinct().withColumn(
            "chunk", F.explode(F.sequence(F.lit(0), F.floor((c("last_row") - 2) / chunk_rows).cast("int"))))
    headers = parts.join(columns, "path").select(
        "path", "parquet_path", F.lit(None).cast("int").alias("sheet_row"), "sheet_col", "column_name",
        "data_type", F.lit(None).cast("string").alias("v_text"), F.lit(None).cast("double").alias("v_num"),
        F.lit(None).cast("boolean").alias("v_flag"), F.lit(None).cast("timestamp_ntz").alias("v_stamp"), "chunk", "last_row")
    both = cells.withColumn("last_row", F.lit(None).cast("int")).unionByName(headers)
    # The work per row is Python, so spread parts over a fixed number of tasks;
    # adaptive coalescing would pack small inputs into one task.
    spread = both.repartition(python_task_count(typed.sparkSession), "path", "chunk")
    return spread.groupBy("path", "chunk").applyInPandas(
        lambda pdf: _write_part(pdf, run_id, chunk_rows, with_source), _CHUNK_RESULT)


def mark_complete(parts: DataFrame, table: str = "path") -> DataFrame:
    """Write ``_SUCCESS`` into each table folder, once all its parts exist.

    ``parts`` must already be materialised (all part files written).  Returns
    ``path, parquet_path, row_count, column_count`` per table.  ``table`` tells
    tables apart: 'path', or 'parquet_path' where several workbooks share one.
    """
    ship_package(parts.sparkSession)
    other = "parquet_path" if table == "path" else "path"
    tables = parts.groupBy(table).agg(
        F.min(other).alias(other), F.sum("row_count").cast("bigint").alias("row_count"),
        F.max("column_count").cast("bigint").alias("column_count"))

    def mark(batches):
        for pdf in batches:
            # A reused version is marked again, which makes it the current one.
            for folder in pdf["parquet_path"]:
                fs, base = _local_or_uri(folder)
                with fs.open_output_stream(f"{base}/_SUCCESS") as marker:
                    marker.write(b"")
            yield pdf[["path", "parquet_path", "row_count", "column_count"]]

    return tables.select("path", "parquet_path", "row_count", "column_count").mapInPandas(mark, _TABLE_RESULT)


def _local_or_uri(path: str):
    """Arrow file system and path for a folder given as a plain path or a URI.

    Hadoop's names of object stores are translated to Arrow's.
    """
    import re

    import pyarrow.fs as pafs

    path = re.sub(r"^s3[an]://", "s3://", path)
    path = re.sub(r"^(wasbs?)://", "abfss://", path).replace(".blob.core.", ".dfs.core.") if path.startswith("wasb") else path

    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return pafs.LocalFileSystem(), path[len(prefix):]
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _write_part(pdf, run_id: str, chunk_rows: int = CHUNK_ROWS, with_source: bool = False):
    import hashlib
    import uuid

    import pandas as pd
    import pyarrow as pa
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    path, folder, chunk = pdf["path"].iat[0], pdf["parquet_path"].iat[0], int(pdf["chunk"].iat[0])
    fs, base = _local_or_uri(folder)
    header = pdf[pdf["sheet_row"].isna()]
    pdf = pdf[pdf["sheet_row"].notna()].astype({"sheet_row": "int64"})
    columns = header[["sheet_col", "column_name", "data_type"]].drop_duplicates().sort_values("sheet_col")
    last_row = header["last_row"].iat[0]
    whole = not pd.isna(last_row)
    first_row = 2 + chunk * chunk_rows
    rows = (list(range(first_row, min(int(last_row), first_row + chunk_rows - 1) + 1)) if whole
            else sorted(pdf["sheet_row"].unique().tolist()))
    parent, leaf = base.rsplit("/", 1)
    prefix = folder[: len(folder) - len(leaf)]

    def result(chosen: str, reused: bool):
        return pd.DataFrame([{"path": path, "parquet_path": prefix + chosen, "chunk": chunk,
                              "row_count": len(rows), "column_count": len(columns), "reused": reused}])

    # A complete attempt of this version (from an earlier, stopped run) is
    # reused; incomplete ones are ignored, never deleted.
    done = sorted(info.base_name for info in fs.get_file_info(pafs.FileSelector(parent, allow_not_found=True))
                  if info.type == pafs.FileType.Directory and info.base_name.startswith(leaf)
                  and fs.get_file_info(f"{info.path}/_SUCCESS").type != pafs.FileType.NotFound)
    if done:
        return result(done[0], True)
    attempt = f"{leaf}-{run_id}"
    base = f"{parent}/{attempt}"
    row_column, names = "_sheet_row", {name.lower() for name in columns["column_name"]}
    while row_column in names:
        row_column += "_"
    index = pd.Index(rows, name="_sheet_row")
    arrays, fields = [pa.array(rows, type=pa.int32())], [pa.field(row_column, pa.int32())]
    if with_source:
        source_column = "_source_path"
        while source_column in names:
            source_column += "_"
        arrays.append(pa.array([path] * len(rows), type=pa.string()))
        fields.append(pa.field(source_column, pa.string()))
    by_column = dict(tuple(pdf.groupby("sheet_col", sort=False)))
    empty = pdf.iloc[0:0]
    for sheet_col, name, kind in columns.itertuples(index=False):
        # A column may have no value in this part of the sheet.
        part = by_column.get(sheet_col, empty).set_index("sheet_row")
        if kind == "string":
            values = part["v_text"].reindex(index)
            arrays.append(pa.array(values.where(values.notna(), None if whole else "Unknown").tolist(), type=pa.string()))
        elif whole and kind in ("bigint", "double"):
            values = [None if pd.isna(v) else int(v) if kind == "bigint" else v for v in part["v_num"].reindex(index)]
            arrays.append(pa.array(values, type=pa.int64() if kind == "bigint" else pa.float64()))
        elif kind == "bigint":
            arrays.append(pa.array(part["v_num"].reindex(index).fillna(0).astype("int64").to_numpy(), type=pa.int64()))
        elif kind == "double":
            arrays.append(pa.array(part["v_num"].reindex(index).fillna(0.0).to_numpy(), type=pa.float64()))
        elif kind == "boolean":
            values = part["v_flag"].reindex(index)
            arrays.append(pa.array([None if pd.isna(v) else bool(v) for v in values], type=pa.bool_()))
        else:
            values = part["v_stamp"].reindex(index)
            arrays.append(pa.array([None if pd.isna(v) else v.to_pydatetime() for v in values], type=pa.timestamp("us")))
        fields.append(pa.field(name, arrays[-1].type))
    table = pa.Table.from_arrays(arrays, schema=pa.schema(fields))
    fs.create_dir(base, recursive=True)
    # Two attempts of one task may run at a time; each writes its own file, and either one may take the place.
    tmp = f"{base}/_part-{chunk:05d}-{uuid.uuid4().hex}.tmp"
    pq.write_table(table, tmp, filesystem=fs)
    source = f"-{hashlib.md5(path.encode()).hexdigest()}" if with_source else ""
    fs.move(tmp, f"{base}/part-{chunk:05d}{source}.parquet")
    return result(attempt, False)
