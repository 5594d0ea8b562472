"""Decode workbooks into one long, typed cell table, in parallel across files.

Every workbook has its own columns, so one Spark schema cannot hold them side by
side.  The decoder emits one row per cell instead; types, names and shapes are
then ordinary Spark aggregations over ``(path, sheet_row, sheet_col)``.

The output also carries one status row per file (``sheet_row`` null) with the
decode error, if any, so a bad file fails alone and is quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from ..functions.xlsx import MAX_UNPACKED_BYTES, WorkbookError, read_first_sheet
from ..session import python_task_count, ship_package
from .files import read_file

CELL_SCHEMA = ("path string, sheet_row int, sheet_col int, kind string, text string, "
               "num double, flag boolean, stamp timestamp_ntz, error string")
CELL_COLUMNS = ["path", "sheet_row", "sheet_col", "kind", "text", "num", "flag", "stamp"]

_BATCH_CELLS = 65_536


def _decode_batches(batches, max_unpacked: int):
    import pyarrow as pa

    names = ["path", "sheet_row", "sheet_col", "kind", "text", "num", "flag", "stamp", "error"]
    types = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.float64(),
             pa.bool_(), pa.timestamp("us"), pa.string()]
    cols = [[] for _ in names]

    def flush():
        batch = pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(cols, types)], names=names)
        for c in cols:
            c.clear()
        return batch

    def add(row):
        for c, v in zip(cols, row):
            c.append(v)

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content") if "content" in batch.schema.names else None
        for i, path in enumerate(paths):
            if contents is not None:
                content = contents[i].as_py()
            elif (content := read_file(path)) is None:
                continue
            error = None
            try:
                # Cells stream out in bounded batches; if the file fails part-way
                # its status row carries the error and ``cells_of`` drops the
                # cells it already produced.
                for cell in read_first_sheet(content or b"", max_unpacked):
                    add((path,) + cell + (None,))
                    if len(cols[0]) >= _BATCH_CELLS:
                        yield flush()
            except WorkbookError as exc:
                error = str(exc)
            except Exception as exc:  # any other decoder failure stays with its file
                error = f"decode_failed: {type(exc).__name__}: {exc}"
            add((path, None, None, None, None, None, None, None, error))
        if cols[0]:
            yield flush()
    if cols[0]:
        yield flush()


def decode(files: DataFrame, max_unpacked: int = MAX_UNPACKED_BYTES) -> DataFrame:
    """Cells and per-file status of ``files`` (columns ``path, content``).

    Without a ``content`` column each file is read just before it is decoded, so a
    task holds one file at a time however many it gets; files that are gone by
    then are left out.

    A workbook cannot be split, so parallelism is across files.  When the input
    has fewer partitions than the session's shuffle partitions, the files are
    spread by path first; a file listing from ``binaryFile`` already has one
    split per file or per pack of small files.
    """
    ship_package(files.sparkSession)
    src = files.select("path", *[c for c in files.columns if c == "content"])
    target = python_task_count(files.sparkSession)
    if src.rdd.getNumPartitions() < target:
        src = src.repartition(target, "path")
    return src.mapInArrow(lambda it: _decode_batches(it, max_unpacked), CELL_SCHEMA)


def cells_of(decoded: DataFrame) -> DataFrame:
    """Only the cell rows of files that decoded completely.

    Failed files are few; their paths are broadcast under a measured bound to
    drop any cells they produced before failing.
    """
    cells = decoded.filter(F.col("sheet_row").isNotNull()).select(*CELL_COLUMNS)
    failed = decoded.filter(F.col("sheet_row").isNull() & F.col("error").isNotNull()).select("path")
    return cells.join(broadcast_if_small(failed), "path", "left_anti")


def status_of(decoded: DataFrame) -> DataFrame:
    """One row per decoded file: path, error (null when the workbook was read)."""
    return decoded.filter(F.col("sheet_row").isNull()).select("path", "error")
