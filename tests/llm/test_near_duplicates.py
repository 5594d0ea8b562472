"""Near-duplicate components in cases that strain the index: long similar texts and sets with clashing names."""

import random

from sheetlake.llm import near_duplicates

from .test_text_operators import brute_force_components, edited, prose, shingles


def test_long_texts_that_share_half_are_hardly_compared(spark, monkeypatch):
    rng = random.Random(12)
    shared = [prose(rng, 1000) for _ in range(3)]
    # Similarities of about 0.5 to 0.75: never linked, but with many equal index entries.
    texts = [(i, shared[i % 3] + " " + prose(rng, rng.randrange(170, 500))) for i in range(60)]
    texts += [(100 + i, edited(rng, texts[i][1], 3)) for i in range(5)]
    compared = []
    verified = near_duplicates._verified

    def counted(pairs, sets):
        compared.append(pairs.count())
        return verified(pairs, sets)

    monkeypatch.setattr(near_duplicates, "_verified", counted)
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    got = {r["id"]: r["component_id"] for r in near_duplicates.near_duplicate_components(frame, "doc_id", "text").collect()}
    assert got == brute_force_components({i: shingles(t) for i, t in texts})
    assert all(got[100 + i] == i for i in range(5))
    # Of 600 pairs that share a passage, few are compared in full.
    assert sum(compared) < 150


def test_sets_with_the_same_first_name_stay_apart(spark, monkeypatch):
    names = near_duplicates._set_names

    def clash(shingles):
        key, check = names(shingles)
        return key % 4, check

    def chosen(shingles, clashing):
        key, check = clash(shingles)
        return check if key in clashing else key

    monkeypatch.setattr(near_duplicates, "_set_names", clash)
    # Workers see replaced functions only where a task's own function calls them.
    monkeypatch.setattr(near_duplicates, "_set_key", chosen)
    rng = random.Random(3)
    texts = [prose(rng, 50) for _ in range(30)]
    rows = list(enumerate(texts + texts[:5] + [edited(rng, t, 1) for t in texts[5:10]]))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["id"]: r["component_id"] for r in near_duplicates.near_duplicate_components(frame, "doc_id", "text").collect()}
    assert got == brute_force_components({i: shingles(t) for i, t in rows})
    assert len(set(got.values())) == 30
