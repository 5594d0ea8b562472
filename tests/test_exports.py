"""Exports and lake maintenance: round trips with awkward values, versions, DML, snapshots."""

import math
from datetime import date

from pyspark.sql import functions as F

from sheetlake.functions.xlsx import read_first_sheet
from sheetlake.operators import dml
from sheetlake.plans import exports as jobs
from sheetlake.sinks import export, lake
from sheetlake.sources import lake as lake_source

from .conftest import assert_same_rows, rows_of_duck, rows_of_spark

SCHEMA = "customer_id bigint, customer_name string, city string, spend double, signup_date date"
# Made-up customers with awkward text: commas, quotes, line breaks, outer spaces, Unicode, NaN and nulls.
ODD_ROWS = [(1, "Anna, \"the\" first", "Zürich", 10.5, date(2026, 1, 2)),
            (2, "  padded  ", None, float("nan"), None),
            (3, "line\nbreak", "", None, date(2026, 2, 3)),
            (4, "plain", "Łódź", 0.0, date(2026, 3, 4))]


def _expected(rows):
    return [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    path = str(tmp_path / "out.csv")
    assert export.to_csv(df, path)
    back = export.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == _expected(ODD_ROWS)
    assert not export.to_csv(df.limit(0), str(tmp_path / "none.csv"))
    assert not (tmp_path / "none.csv").exists()


def test_json_round_trip_keeps_every_key(spark, tmp_path):
    import json
    import os

    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    path = str(tmp_path / "out.json")
    export.to_json(df, path)
    lines = [json.loads(line) for f in os.listdir(path) if f.endswith(".json") for line in open(os.path.join(path, f))]
    assert all(set(d) == {"customer_id", "customer_name", "city", "spend", "signup_date"} for d in lines)
    assert {d["customer_id"]: d["spend"] for d in lines}[2] is None
    back = spark.read.schema(df.schema).json(path)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == _expected(ODD_ROWS)


def test_export_jobs_match_sql(spark, sf_dir, duck):
    for job, sql in [(jobs.export_parquet, jobs.CUSTOMERS_SQL), (jobs.export_csv, jobs.CUSTOMERS_TEXT_SQL),
                     (jobs.export_json, jobs.CUSTOMERS_TEXT_SQL), (jobs.table_update, jobs.TABLE_UPDATE_SQL),
                     (jobs.table_delete, jobs.TABLE_DELETE_SQL)]:
        assert_same_rows(rows_of_spark(job(spark, sf_dir)), rows_of_duck(duck, sql))


def test_workbook_export_splits_by_key_and_limit(spark, tmp_path):
    rows = [(i, "north" if i % 3 else None, float(i)) for i in range(25)]
    df = spark.createDataFrame(rows, "id long, region string, amount double").repartition(3)
    manifest = export.to_workbooks(df, "region", str(tmp_path / "wb"), limit=4).collect()
    per_region = {}
    for m in manifest:
        assert m.data_rows <= 4
        per_region.setdefault(m.region, []).append(m.part)
    assert sorted(per_region["north"]) == [1, 2, 3, 4] and sorted(per_region[None]) == [1, 2, 3]
    read_back = []
    for m in manifest:
        content = open(m.file.replace("file:", ""), "rb").read()
        cells = list(read_first_sheet(content))
        assert [c[3] for c in cells if c[0] == 1] == ["id", "region", "amount"]
        read_back += [int(c[4]) for c in cells if c[0] > 1 and c[1] == 1]
    assert sorted(read_back) == list(range(25))


def test_versions_update_delete(spark, tmp_path):
    root = str(tmp_path / "lake")
    staff = spark.createDataFrame([(1, "A", "Marketing", 100, None), (2, "B", None, 200, date(2010, 1, 1)),
                                   (3, "C", "Marketing", None, date(2020, 1, 1))],
                                  "id long, name string, department string, salary long, hire_date date")
    lake.replace_table(spark, staff, root, "staff", "00000001")
    up = dml.update(spark, root, "staff", F.col("department") == "Marketing", {"salary": F.col("salary") + 1000})
    assert up.affected_rows == 2
    assert {r.id: r.salary for r in up.table.collect()} == {1: 1100, 2: 200, 3: None}
    gone = dml.delete(spark, root, "staff", F.col("hire_date") < F.lit("2016-01-01").cast("date"))
    assert gone.affected_rows == 1 and sorted(r.id for r in gone.table.collect()) == [1, 3]
    assert len(lake.versions(spark, f"{root}/staff")) == 3


def test_versions_with_default_names_can_be_changed(spark, tmp_path):
    root = str(tmp_path / "lake")
    lake.replace_table(spark, spark.range(3), root, "t")
    assert dml.delete(spark, root, "t", F.col("id") == 0).affected_rows == 1
    assert sorted(r.id for r in dml.update(spark, root, "t", F.col("id") == 1, {"id": F.lit(9)}).table.collect()) == [2, 9]
    # The version completed last is current, whatever it is called.
    lake.replace_table(spark, spark.range(5), root, "t", "00000000")
    assert lake.read_current(spark, root, "t").count() == 5


def test_half_written_version_is_invisible(spark, tmp_path):
    root = str(tmp_path / "lake")
    lake.replace_table(spark, spark.range(3), root, "t", "00000001")
    (tmp_path / "lake" / "t" / "v00000002").mkdir()
    (tmp_path / "lake" / "t" / "v00000002" / "part-0.parquet").write_bytes(b"partial")
    assert lake.read_current(spark, root, "t").count() == 3


def test_snapshot_manifest(spark, tmp_path):
    tables = {"a": spark.range(5).withColumn("name", F.lit("x")), "b": spark.range(0)}
    manifest = {r.table_name: (r.ddl, r.row_count) for r in lake.snapshot(spark, tables, str(tmp_path / "bk")).collect()}
    assert manifest == {"a": ("id bigint, name string", 5), "b": ("id bigint", 0)}
    assert spark.read.parquet(str(tmp_path / "bk" / "a")).count() == 5


def test_lake_folder_load_and_catalog(spark, tmp_path):
    folder = tmp_path / "lake"
    spark.range(4).write.parquet(str(folder / "ORDERS.parquet"))
    spark.range(3).coalesce(1).write.parquet(str(tmp_path / "one"))
    single = next(p for p in (tmp_path / "one").iterdir() if p.name.endswith(".parquet"))
    single.rename(folder / "Umsätze 2026.parquet")
    spark.range(2).write.parquet(str(folder / "sub" / "inner.parquet"))
    (folder / "broken.parquet").write_bytes(b"not parquet at all")
    loaded, skipped = lake_source.load_all(spark, str(folder))
    assert {r.table_name: r.row_count for r in loaded.collect()} == {"orders": 4, "umsätze 2026": 3}
    assert [s[0] for s in skipped] == ["broken.parquet"]
    assert spark.table("orders").count() == 4 and spark.table("`umsätze 2026`").count() == 3
    catalog = {r.filename: r.file_size for r in lake_source.file_catalog(spark, str(folder)).collect()}
    assert set(catalog) == {"ORDERS.parquet", "broken.parquet", "Umsätze 2026.parquet"}
    assert catalog["broken.parquet"] == 18


def test_workbook_export_with_a_large_group_of_copies(spark, tmp_path):
    # A third of the rows are copies of one row, inside one key.
    rows = [(1, "hot", 5.0)] * 30 + [(i, "hot" if i % 2 else "cold", float(i)) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, region string, amount double")
    manifest = export.to_workbooks(df, "region", str(tmp_path / "wb"), limit=7, buckets=4).collect()
    per_region = {}
    back = []
    for m in manifest:
        assert m.data_rows <= 7
        per_region[m.region] = per_region.get(m.region, 0) + m.data_rows
        cells = list(read_first_sheet(open(m.file.replace("file:", ""), "rb").read()))
        back += sorted((int(c[4]) for c in cells if c[0] > 1 and c[1] == 1))
    assert per_region == {"hot": 60, "cold": 30}
    assert sorted(back) == sorted(r[0] for r in rows)
    parts = sorted(m.part for m in manifest if m.region == "hot")
    assert parts == list(range(1, 10))
