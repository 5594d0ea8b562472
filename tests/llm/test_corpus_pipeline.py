"""The pipeline from documents to packed sequences, on made-up documents with odd rows."""

import corpus_pipeline
from sheetlake.llm.staging import staged

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def table():
    text = " ".join(f"word{i % 97}x{i % 31}" for i in range(400))
    near = text.replace("word5x5", "other", 1)
    rows = [(1, text), (2, near), (2, near), (3, None), (4, ""), (5, "12 34"), (6, "short text"), (None, "no id"),
            (7, "é" * 150 + " tail"), (8, "é" * 150 + " other")]
    return [(i, t, "aa" if i in (1, 6) else None, "s" if i != 6 else None, len(t or "")) for i, t in rows]


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    docs = spark.createDataFrame(table(), SCHEMA)
    columns, seen = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, str(tmp_path)), "stage")
        seen.append(docs)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns and docs.schema == seen[0].schema
    assert sorted(str(r.doc_id) for r in seen[0].collect()) == sorted(["1", "2", "2", "6", "None", "7", "8"])
    assert sorted(str(r.doc_id) for r in seen[1].collect()) == sorted(["1", "6", "None", "7", "8"])
    texts = {r.doc_id: r.text for r in seen[2].collect()}
    # The space after the passage belongs to what both texts share.
    assert texts[7] == "tail" and texts[8] == "other" and texts[6] == "short text"
    mixed = [(r.doc_id, r.text) for r in seen[3].collect()]
    assert mixed and set(mixed) <= {(r.doc_id, r.text) for r in seen[2].collect()}
    pieces = seen[4].collect()
    assert sorted(r.doc_id or 0 for r in pieces if not r.start) == sorted(i or 0 for i, _ in mixed)
    places = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    assert all(offset == (before[1] + before[2] if before[0] == sequence else 0)
               for before, (sequence, offset, _) in zip([(None, 0, 0), *places[:-1]], places, strict=True))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rows_that_share_an_id_are_judged_one_by_one(spark, tmp_path):
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in ("a", "b", "c"))
    rows = [(3, first), (3, second), (1, first + " more"), (None, third), (None, third), (None, second), (4, "a few words")]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [
        ("1", first + " more"), ("3", second), ("4", "a few words"), ("None", third)]


def test_cuts_leave_other_replacement_characters(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(60))
    # Made-up damaged text; the letters after the passage share their first byte, at which the cut ends.
    rows = [(1, f"one \ufffd {passage}é end \ufffd"), (2, f"two {passage}è fin"), (3, f"€{passage[:230]}"),
            (4, f"₭{passage[:230]}")]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t)) for i, t in rows], SCHEMA)
    cut = corpus_pipeline.remove_repeated_passages(spark, docs, str(tmp_path))
    assert {r.doc_id: (r.text, r.n_chars) for r in cut.collect()} == {
        1: ("one \ufffd end \ufffd", 11), 2: ("two fin", 7), 3: ("€", 1), 4: ("₭", 1)}
