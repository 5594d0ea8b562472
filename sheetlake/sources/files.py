"""File listings: workbook discovery, fingerprints and file-system checks.

Listings are DataFrames of ``path, modification_time, length[, content]`` as
Spark's ``binaryFile`` source produces them (``modificationTime`` is renamed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import names
from ..session import python_task_count, ship_package

MIB = 1024 * 1024
# Folders that are listed apart from each other, and how many levels down they are sought.
LISTING_FOLDERS = 64
LISTED_LEVELS = 3
# Bytes of file content handed on together.  A task holds several copies of them at a time.
READ_AT_ONCE = 4 * MIB


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and authority of its file system."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def move_files(spark: SparkSession, source: str, target: str, suffix: str) -> int:
    """Move the files of ``source`` ending in ``suffix`` into ``target`` under unique names."""
    import uuid

    fs, src = _fs(spark, source)
    jvm = spark.sparkContext._jvm
    moved = 0
    for status in fs.listStatus(src):
        name = status.getPath().getName()
        if status.isFile() and name.endswith(suffix) and not name.startswith(("_", ".")):
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(target, f"{uuid.uuid4().hex}{suffix}"))
            moved += 1
    return moved


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, modification_time, length`` of every file below ``root``, at any depth.

    Spark's own file sources leave out empty files and names that start with '_'
    or '.', which are ordinary files in a folder that people work in.  Only the
    upper folders are listed here; tasks list what lies below them.
    """
    import pyarrow.fs as pafs

    from ..operators.sheets import _local_or_uri

    ship_package(spark)
    root = qualified(spark, root)
    fs, base = _local_or_uri(root)
    prefix = root[:len(root) - len(base)]
    folders, listed = [base], []
    for _ in range(LISTED_LEVELS):
        if len(folders) >= LISTING_FOLDERS:
            break
        below = [info.path for folder in folders for info in fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
                 if info.type == pafs.FileType.Directory]
        listed += folders
        folders = below
    wanted = spark.createDataFrame([(prefix + f, False) for f in listed] + [(prefix + f, True) for f in folders],
                                   "folder string, recursive boolean")

    def below(batches):
        import pyarrow as pa

        for batch in batches:
            for folder, recursive in zip(batch["folder"].to_pylist(), batch["recursive"].to_pylist(), strict=True):
                fs, base = _local_or_uri(folder)
                found = [info for info in fs.get_file_info(pafs.FileSelector(base, recursive=recursive, allow_not_found=True))
                         if info.type == pafs.FileType.File]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([prefix + info.path for info in found], pa.string()),
                     pa.array([info.mtime_ns // 1000 for info in found], pa.int64()).cast(pa.timestamp("us", "UTC")),
                     pa.array([info.size for info in found], pa.int64())], names=["path", "modification_time", "length"])

    return wanted.repartition(min(len(listed) + len(folders), python_task_count(spark))).mapInArrow(
        below, "path string, modification_time timestamp, length long")


def read_file(path: str) -> bytes | None:
    """The bytes of one file, read inside a task; None if it is gone."""
    from ..operators.sheets import _local_or_uri

    fs, base = _local_or_uri(path)
    try:
        with fs.open_input_file(base) as file:
            return file.read()
    except FileNotFoundError:
        return None


def with_content(files: DataFrame, limit: int) -> DataFrame:
    """Add the ``content`` of listed files; null for those over ``limit`` bytes.

    Files that are gone by now are left out.  ``length`` becomes that of the bytes read.
    """
    ship_package(files.sparkSession)

    def read(batches):
        import pyarrow as pa

        for batch in batches:
            rows, contents, size = [], [], 0
            for i, (path, length) in enumerate(zip(batch["path"].to_pylist(), batch["length"].to_pylist(), strict=True)):
                content = read_file(path) if length <= limit else None
                if content is None and length <= limit:
                    continue
                rows.append((path, batch["modification_time"][i], length if content is None else len(content)))
                contents.append(content)
                size += len(content or b"")
                if size > READ_AT_ONCE:
                    yield _rows_with_content(pa, batch, rows, contents)
                    rows, contents, size = [], [], 0
            if rows:
                yield _rows_with_content(pa, batch, rows, contents)

    return files.select("path", "modification_time", "length").mapInArrow(
        read, "path string, modification_time timestamp, length long, content binary")


def _rows_with_content(pa, batch, rows, contents):
    paths, times, lengths = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(paths, pa.string()), pa.array([t.as_py() for t in times], batch["modification_time"].type),
         pa.array(lengths, pa.int64()), pa.array(contents, pa.binary())],
        names=["path", "modification_time", "length", "content"])


def workbooks(files: DataFrame) -> DataFrame:
    """Rows of workbook files: extension .xlsx/.xlsm/.xls/.xlsb in any case, no '~$' lock prefix."""
    name = names.file_name(F.col("path"))
    return files.filter(names.is_workbook_name(name)).withColumn("file_name", name)


def discover(files: DataFrame) -> DataFrame:
    """Workbook listing with file name, size in MiB (unrounded) and modification time."""
    return workbooks(files).select("path", "file_name", (F.col("length") / F.lit(MIB)).alias("size_mib"),
                                   "modification_time")


def fingerprint(files: DataFrame) -> DataFrame:
    """Lower-case hex MD5 of each file's bytes, computed where the bytes are read."""
    return files.select("path", F.md5("content").alias("file_hash"), "length")
