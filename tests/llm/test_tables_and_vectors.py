"""Sharding, mixing, vector search and graph components against brute force; all rows are made up."""

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetlake.llm import mixing, neighbours, sharding, topk_search
from sheetlake.llm.components import connected_components


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 100, 1013])
def test_permutation_is_one_to_one(spark, count):
    numbers = spark.range(count).withColumnRenamed("id", "n")
    got = sorted(r["n"] for r in sharding.permute(numbers, "n", count).collect())
    assert got == list(range(count))


def test_shards_are_even_and_reproducible(spark):
    rows = spark.range(500).select((F.col("id") % 450).alias("key"), F.lit("x").alias("shard"), F.col("id").alias("tag"))
    rows = rows.union(spark.createDataFrame([(None, "x", 1)], rows.schema))
    first = sharding.shuffle_into_shards(rows, ["key", "tag"], shards=7).collect()
    again = sharding.shuffle_into_shards(rows.repartition(5), ["key", "tag"], shards=7).collect()
    place = {(r["key"], r["tag"]): (r["shard"], r["slot"]) for r in first}
    assert place == {(r["key"], r["tag"]): (r["shard"], r["slot"]) for r in again}
    slots = collections.defaultdict(list)
    for shard, slot in place.values():
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1
    assert sharding.shuffle_into_shards(rows.limit(0), ["key"]).count() == 0


@pytest.mark.parametrize("mean", [0.3, 4.0, 900.0])
def test_poisson_counts_follow_the_distribution(spark, mean):
    steps = [0.001, 0.2, 0.5, 0.77, 0.999]
    frame = spark.createDataFrame([(u,) for u in steps], "u double")
    got = [r[0] for r in frame.select(mixing.poisson_count(F.col("u"), F.lit(mean))).collect()]

    def inverse(u):
        k, term = 0, -mean
        total = math.exp(term)
        while total <= u:
            k += 1
            term += math.log(mean) - math.log(k)
            total += math.exp(term)
        return k

    assert got == [inverse(u) for u in steps]


def test_mix_reaches_target_rates(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit(9).alias("copy"),
                                    F.when(F.col("id") < 4000, "big").when(F.col("id") < 5900, "small").alias("source"))
    rates = spark.createDataFrame([("big", 0.5), ("small", 2.0), (None, 3.0), ("absent", 1.0)], "source string, rate double")
    got = mixing.mix(rows, rates, "source", ["doc_id"]).toPandas()
    sizes = got.groupby("source", dropna=False).doc_id.count()
    assert abs(sizes["big"] - 2000) < 200 and abs(sizes["small"] - 3800) < 250
    assert abs(got.source.isna().sum() - 300) < 80
    assert (got.groupby("doc_id")["copy"].max() + 1 == got.groupby("doc_id")["copy"].count()).all()
    again = mixing.mix(rows.repartition(7), rates, "source", ["doc_id"]).toPandas()
    assert sorted(got.doc_id) == sorted(again.doc_id)
    assert mixing.mix(rows, rates.filter("source = 'absent'"), "source", ["doc_id"]).count() == 0
    unusable = spark.createDataFrame([("big", float("inf")), ("small", float("nan")), (None, -1.0)], rates.schema)
    assert mixing.mix(rows, unusable, "source", ["doc_id"]).count() == 0
    natural = mixing.tempered_rates(rows, "source", exponent=1.0).collect()
    assert all(abs(r["rate"] - 1) < 1e-9 for r in natural)
    assert mixing.mix(rows.limit(0), mixing.tempered_rates(rows.limit(0), "source"), "source", ["doc_id"]).count() == 0


def vectors(spark):
    rng = np.random.default_rng(3)
    table = [(i, rng.normal(0, 0.2, 16).round(1 if i % 2 else 6).tolist(), 1) for i in range(400)]
    table += [(400, None, 1), (420, [], 1), (440, [0.1] * 15 + [None], 1), (460, [float("nan")] * 16, 1),
              (480, [float("inf")] * 16, 1), (500, [0.0] * 16, 1), (520, [0.5] * 3, 1), (521, [0.25] * 3, 1), table[20]]
    return table, spark.createDataFrame(table, "vec_id long, embedding array<double>, score int")


@pytest.mark.parametrize("search,prepare,with_zero", [
    (topk_search.top_matches, lambda v: np.floor(64 * v), True), (neighbours.nearest, lambda v: v, False)])
def test_vector_search_equals_brute_force(spark, search, prepare, with_zero, monkeypatch):
    from sheetlake.llm import vector_blocks
    monkeypatch.setattr(vector_blocks, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(vector_blocks, "QUERY_BLOCK", 12)
    table, frame = vectors(spark)
    good = {i: prepare(np.array(v, float)) for i, v, _ in table if v and None not in v and np.isfinite(v).all()
            and (with_zero or any(v))}
    got = collections.defaultdict(list)
    for r in search(frame, "vec_id", "embedding", 20, k=20).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    queries = [i for i in good if i % 20 == 0]
    for q in queries:
        scores = sorted((-float(good[q] @ v), i) for i, v in good.items() if i != q and len(v) == len(good[q]))[:20]
        assert np.allclose([s for _, s in got[q]], [-s for s, _ in scores], atol=1e-12)
        if with_zero:
            assert [i for i, _ in got[q]] == [i for _, i in scores]
    assert set(got) == set(queries)
    assert search(frame.limit(0), "vec_id", "embedding", 20).count() == 0


def test_connected_components(spark):
    links = [(1, 2), (2, 3), (10, 9), (5, 5), (3, 1)] + [(100 + i, 101 + i) for i in range(40)]
    frame = spark.createDataFrame(links, "x long, y long")
    got = {r["node"]: r["component"] for r in connected_components(frame, "x", "y").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 9: 9, 10: 9} | {i: 100 for i in range(100, 141)}
    assert connected_components(frame.limit(0), "x", "y").count() == 0


@pytest.mark.parametrize("count", [1, 3, 5, 6])
def test_small_blocks_keep_all_candidates_of_other_queries(count):
    rng = np.random.default_rng(4)
    candidates, ids = rng.integers(-9, 9, (count, 8)).astype(float), np.arange(count)
    # One query lies in the block itself, the other comes from elsewhere.
    queries, query_ids = np.vstack([candidates[:1], rng.integers(-9, 9, (1, 8))]), np.array([0, 99])
    q, c, scores = topk_search.search_block(queries, candidates, query_ids, ids, k=5)
    products = queries @ candidates.T
    for row, query in enumerate(query_ids):
        expected = sorted(((-products[row, i], i) for i in ids if i != query))[:5]
        assert sorted(zip(-scores[q == row], c[q == row], strict=True)) == expected
