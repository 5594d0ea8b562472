"""Nearest neighbours by a blocked matrix join of quantised vectors.

Vectors are rounded to 8-bit steps of their own largest component.  Products of
whole tiles of such vectors give every inner product up to an error that follows
from the rounding errors of both sides.  Only pairs that may still be among a
query's best are computed from the original vectors, and a heap per query merges
the tiles.  As the error bounds are strict, no neighbour is missed.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .vector_blocks import best_matches, pair_products, usable_vectors

NEIGHBOURS = 20
QUERY_STEP = 20
# Rows of a tile of queries and of a tile of candidates.
QUERY_TILE = 256
CANDIDATE_TILE = 4096


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit steps, size of a step and length of the rounding error of each vector."""
    steps = np.maximum(np.abs(vectors).max(1), 1e-300) / 127
    codes = np.rint(vectors / steps[:, None]).astype(np.int8)
    errors = np.linalg.norm(vectors - codes * steps[:, None], axis=1)
    return codes, steps, errors


def search_block(queries: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, ids: np.ndarray,
                 k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs with the ``k`` largest inner products of each query in one block; candidates are sorted by id.

    With q = q' + e and c = c' + f, where q' and c' are the rounded vectors, the
    product q.c differs from q'.c' by at most |e| |c| + |q'| |f|.
    """
    q_codes, q_steps, q_errors = quantise(queries)
    c_codes, c_steps, c_errors = quantise(candidates)
    c_lengths = np.linalg.norm(candidates, axis=1)
    q_lengths = np.linalg.norm(queries, axis=1) + q_errors
    # Products of codes are whole numbers below 2^24 in tiles of up to 1,040 dimensions, exact in single precision.
    kind = np.float32 if queries.shape[1] <= 1040 else np.float64
    heaps: list[list[tuple[float, int]]] = [[] for _ in range(len(queries))]
    floors = np.full(len(queries), -np.inf)
    for c0 in range(0, len(candidates), CANDIDATE_TILE):
        c = slice(c0, c0 + CANDIDATE_TILE)
        right = c_codes[c].astype(kind).T
        for q0 in range(0, len(queries), QUERY_TILE):
            q = slice(q0, q0 + QUERY_TILE)
            products = (q_codes[q].astype(kind) @ right).astype(np.float64) * q_steps[q, None] * c_steps[c]
            slack = (q_errors[q, None] * c_lengths[c] + q_lengths[q, None] * c_errors[c]) * (1 + 1e-9) + 1e-300
            products[query_ids[q, None] == ids[c]] = -np.inf
            if products.shape[1] > k:
                # k products of this tile are at least as large as the k-th lower bound.
                sure = np.partition(products - slack, -k, axis=1)[:, -k]
                floors[q] = np.maximum(floors[q], sure)
            rows, columns = np.nonzero((products + slack >= floors[q, None]) & (products > -np.inf))
            scores = pair_products(queries, candidates, rows + q0, columns + c0)
            for row, column, score in zip((rows + q0).tolist(), (columns + c0).tolist(), scores.tolist(), strict=True):
                heap = heaps[row]
                # The negated position makes the larger id leave first among equal scores.
                if len(heap) < k:
                    heapq.heappush(heap, (score, -column))
                else:
                    heapq.heappushpop(heap, (score, -column))
            for row in np.unique(rows + q0).tolist():
                if len(heaps[row]) == k:
                    floors[row] = max(floors[row], heaps[row][0][0])
    found = [(row, -column, score) for row, heap in enumerate(heaps) for score, column in heap]
    rows, columns, scores = zip(*found, strict=True) if found else ((), (), ())
    return np.array(rows, int), np.array(columns, int), np.array(scores, np.float64)


def nearest(vectors: DataFrame, key: str, vector: str, query_step: int, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows, by inner product in double precision, of every ``query_step``-th id.

    Columns: ``query_id, rank, vec_id, score``; ties go to the smaller id.  Null
    and zero vectors and those holding null or non-finite components take no
    part, vectors of other lengths than the query's are not compared, a repeated
    id counts once, and an empty table gives an empty result.
    """
    def search(queries, candidates, query_ids, ids):
        return search_block(queries, candidates, query_ids, ids, k)

    return best_matches(usable_vectors(vectors, key, vector, nonzero=True), F.col("id") % query_step == 0,
                        search, k, "double")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return nearest(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", QUERY_STEP)
