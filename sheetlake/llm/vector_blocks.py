"""Searching all vectors for a set of queries, block by block.

Queries and candidates are cut into blocks of bounded size by a hash of their
id.  Each pair of a query block and a candidate block is one group of a shuffle,
so no task ever holds more than two blocks, and work spreads over as many tasks
as there are pairs.  Each group returns the best candidates of its queries, and
a window keeps the best of those.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package

# Rows of a block.  A pair of blocks of 64-dimensional vectors takes about 10 MB.
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384
PAIRS_AT_ONCE = 16384

# search(queries, candidates, query_ids, candidate_ids) -> positions of queries, of candidates, scores
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(df: DataFrame, key: str, vector: str, nonzero: bool) -> DataFrame:
    """Columns ``id`` and ``v`` (array<double>) of the vectors that can take part.

    Left out are rows without id, null or empty vectors, vectors holding a null,
    NaN or infinite component and, with ``nonzero``, vectors of zeros only.  An id that
    occurs several times counts once, with its smallest vector in array order.
    """
    v = F.col(vector).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(key).cast("long").alias("id"), v.alias("v")).filter(
        F.col("id").isNotNull() & (F.size("v") > 0) & F.coalesce(sound, F.lit(False)))
    if nonzero:
        rows = rows.filter(F.exists("v", lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("v").alias("v"))


def pair_products(queries: np.ndarray, candidates: np.ndarray, q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products of the pairs ``(q[i], c[i])``, a slice at a time so that gathered rows stay small."""
    products = np.empty(len(q), np.result_type(queries, candidates))
    for at in range(0, len(q), PAIRS_AT_ONCE):
        part = slice(at, at + PAIRS_AT_ONCE)
        np.einsum("ij,ij->i", queries[q[part]], candidates[c[part]], out=products[part])
    return products


def _matrix(column: pa.ChunkedArray, length: int) -> np.ndarray:
    return np.concatenate([np.asarray(c.flatten()) for c in column.chunks]).reshape(-1, length)


def best_matches(vectors: DataFrame, is_query: Column, search: Search, k: int, score_type: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest scores of each query, ties to the smaller id.

    ``vectors`` has columns ``id`` and ``v``.  ``search`` sees one block of
    queries and one of candidates of equal vector length and returns at least the
    best ``k`` pairs of each query; a row is never matched with itself.
    """
    ship_package(vectors.sparkSession)
    total = max(1, vectors.count())
    query_blocks, candidate_blocks = -(-total // QUERY_BLOCK), -(-total // CANDIDATE_BLOCK)
    queries = vectors.filter(is_query)
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    length = F.size("v").alias("length")

    def dealt(rows: DataFrame, own: int, other: int, own_name: str, other_name: str, role: bool) -> DataFrame:
        return rows.select("id", "v", length, F.pmod(F.xxhash64("id"), F.lit(own)).cast("int").alias(own_name),
                           F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(other_name),
                           F.lit(role).alias("is_query"))

    pairs = dealt(queries, query_blocks, candidate_blocks, "qb", "cb", True).unionByName(
        dealt(vectors, candidate_blocks, query_blocks, "cb", "qb", False))

    def search_pair(table: pa.Table) -> pa.Table:
        role = np.asarray(table["is_query"])
        sides = []
        for side in (role, ~role):
            part = table.filter(pa.array(side)).sort_by("id")
            sides.append((np.asarray(part["id"]), part["v"]))
        (query_ids, query_column), (ids, column) = sides
        out = {"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64),
               "score": np.empty(0, np.int64 if score_type == "long" else np.float64)}
        if len(query_ids) and len(ids):
            width = table["length"][0].as_py()
            q, c, scores = search(_matrix(query_column, width), _matrix(column, width), query_ids, ids)
            out = {"query_id": query_ids[q], "vec_id": ids[c], "score": scores}
        return pa.table(out)

    found = pairs.groupBy("qb", "cb", "length").applyInArrow(
        search_pair, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
