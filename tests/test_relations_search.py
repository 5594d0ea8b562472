"""Relations between tables, word search and ledger history on small made-up rows."""

from datetime import datetime

from sheetlake.operators import workbook_search
from sheetlake.operators.ingest import LEDGER_SCHEMA
from sheetlake.operators.relations import table_relations
from sheetlake.sinks import ledger_history as history
from sheetlake.sources.workbooks import CELL_SCHEMA


def test_relations_between_tables(spark):
    nan = float("nan")
    tables = {
        "people": spark.createDataFrame([(1, "a", 0.0), (2, "b", 1.0), (3, None, 2.0), (3, None, 2.0)], "id long, name string, x double"),
        "visits": spark.createDataFrame([(1, "A", -0.0), (1, "b", nan), (9, "b", 5.0), (None, "b", 5.0)], "person long, name string, y double"),
        "empty": spark.createDataFrame([], "id long"),
    }
    got = {tuple(r)[:4]: (r.matched, r.used) for r in table_relations(tables).collect()}
    # Names are no key on either side: one has a null, the other repeats.
    assert got == {("visits", "person", "people", "id"): (2 / 3, 1 / 3), ("visits", "y", "people", "x"): (1 / 3, 1 / 3)}


def test_words_of_workbooks(spark, tmp_path):
    cells = [("a", 1, 1, "text", "Übersicht Q2/2026"), ("a", 3, 1, "text", "q2_Q2 plan"), ("a", 2, 1, "text", None),
             ("b", 5, 2, "text", "ÜBERSICHT"), ("b", 6, 2, "number", "7"), ("b", 7, 1, "text", "--")]
    rows = spark.createDataFrame([(*c, None, None, None, None) for c in cells], CELL_SCHEMA)
    index = workbook_search.store_index(workbook_search.word_index(rows), str(tmp_path / "index"))
    assert {tuple(r) for r in index.collect()} == {
        ("übersicht", "a", 1, 1), ("q2", "a", 2, 1), ("2026", "a", 1, 1), ("plan", "a", 1, 3), ("übersicht", "b", 1, 5)}
    assert [tuple(r) for r in workbook_search.find_workbooks(index, "Übersicht, q2").collect()] == [("a", 3, 1)]
    assert [r.path for r in workbook_search.find_workbooks(index, "übersicht").collect()] == ["a", "b"]
    assert workbook_search.find_workbooks(index, "...").count() == 0


def test_ledger_history_restores_every_moment(spark, tmp_path):
    folder = str(tmp_path / "history")
    days = [datetime(2026, 1, day) for day in (1, 2, 3)]

    def ledger(**hashes):
        return spark.createDataFrame([(path, path, h, path, None, days[0], 1, 1, 1, "success" if h else "error: x")
                                      for path, h in hashes.items()], LEDGER_SCHEMA)

    def outcomes(**found):
        return spark.createDataFrame(list(found.items()), "path string, outcome string")

    def restored():
        return [{r.file_path: r.file_hash for r in history.ledger_at(spark, folder, day).collect()} for day in days]

    assert restored() == [{}, {}, {}]
    history.add_changes(ledger(a="1", b="1"), folder, None)
    history.add_run(ledger(a="2", b="1", c="1"), outcomes(a="processed", b="skipped", c="processed"), folder, days[1])
    assert restored() == [{"a": "1", "b": "1"}, *[{"a": "2", "b": "1", "c": "1"}] * 2]
    history.compact(spark, folder)
    # A run that is added again, as after a lost session, changes nothing.
    for _ in range(2):
        history.add_run(ledger(a="2", b="", c="1"), outcomes(a="skipped", b="error"), folder, days[2])
    expected = [{"a": "1", "b": "1"}, {"a": "2", "b": "1", "c": "1"}, {"a": "2", "b": "", "c": "1"}]
    assert restored() == expected
    history.compact(spark, folder)
    assert restored() == expected
    got = {(r.file_path, r.version): (r.valid_from, r.valid_to, r.loaded) for r in history.ledger_versions(spark, folder).collect()}
    assert got == {("a", 1): (None, days[1], True), ("a", 2): (days[1], None, True), ("b", 1): (None, days[2], True),
                   ("b", 2): (days[2], None, False), ("c", 1): (days[1], None, True)}
