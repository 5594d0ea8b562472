"""Exact top-k search with multi-resolution segment statistics.

A vector is cut into equal segments, and of each segment the mean and the
deviation are kept.  For two vectors these give a lower bound of their distance:

    distance^2 >= sum over segments of n * ((mean - mean')^2 + (dev - dev')^2)

and, as their lengths are known, an upper bound of their inner product.  Bounds
are taken over few long segments first, then over shorter ones, each time only
for the pairs that may still be among a query's best k.  What survives the finest
level is computed exactly, so the result is that of a full comparison.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .vector_blocks import best_matches, pair_products, usable_vectors

NEIGHBOURS = 20
QUERY_STEP = 20
SCALE = 64
# Numbers of segments per vector, coarse to fine.
LEVELS = (4, 16, 32)
# Queries bounded at once: their matrix of bounds against a candidate block takes about 8 MB.
QUERIES_AT_ONCE = 64


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled by the root of the segment length.

    The Euclidean distance of two such rows is the lower bound of the distance of
    the vectors.  Segments are as equal as the vector length allows.
    """
    edges = np.linspace(0, vectors.shape[1], segments + 1).astype(int)[:-1]
    sizes = np.diff(np.append(edges, vectors.shape[1]))
    sums = np.add.reduceat(vectors, edges, axis=1)
    squares = np.add.reduceat(vectors * vectors, edges, axis=1)
    means = sums / sizes
    deviations = np.sqrt(np.maximum(squares / sizes - means * means, 0))
    return np.hstack([means, deviations]) * np.sqrt(np.tile(sizes, 2))


def search_block(queries: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, ids: np.ndarray,
                 k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs with the ``k`` largest inner products of each query in one block of candidates.

    Vectors hold whole numbers; candidates are sorted by id.  Returns positions
    of queries and candidates and int64 scores.
    """
    wide = queries.shape[1] * float(np.abs(queries).max()) * float(np.abs(candidates).max()) >= 2.0 ** 53
    exact_q, exact_c = (queries.astype(np.int64), candidates.astype(np.int64)) if wide else (queries, candidates)
    if len(ids) <= k:
        # Too few to rule any out: all are among the best, except a query itself.
        q, c = np.nonzero(query_ids[:, None] != ids)
        return q, c, pair_products(exact_q, exact_c, q, c).astype(np.int64)
    levels = sorted({min(n, queries.shape[1]) for n in LEVELS})
    statistics = [(segment_statistics(queries, n), segment_statistics(candidates, n)) for n in levels]
    q_squares, c_squares = (queries ** 2).sum(1), (candidates ** 2).sum(1)
    found = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        rows = slice(start, start + QUERIES_AT_ONCE)
        own_q, own_ids = exact_q[rows], query_ids[rows]
        lengths = q_squares[rows, None] + c_squares
        # Rounding of the bounds stays far below this margin.
        margin = 1e-9 * (1 + lengths)

        def upper(level: int) -> np.ndarray:
            a, b = statistics[level]
            a = a[rows]
            distance = (a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T
            return (lengths - distance) / 2 + margin

        bound = upper(0)
        bound[own_ids[:, None] == ids] = -np.inf
        # The k candidates with the best coarse bounds give a first floor for each query.
        first = np.argpartition(-bound, k - 1, axis=1)[:, :k]
        q = np.repeat(np.arange(len(own_q)), k)
        floor = pair_products(own_q, exact_c, q, first.ravel()).reshape(-1, k).min(1)
        alive = bound >= floor[:, None]
        for level in range(1, len(levels)):
            bound = np.where(alive, upper(level), -np.inf)
            best = np.argpartition(-bound, k - 1, axis=1)[:, :k]
            sure = pair_products(own_q, exact_c, q, best.ravel()).reshape(-1, k).min(1)
            # A pick that an earlier level ruled out scores below the floor and doesn't raise it.
            floor = np.maximum(floor, sure)
            alive &= bound >= floor[:, None]
        # One matrix product serves all candidates that any query of the tile still needs.
        needed = np.flatnonzero(alive.any(0))
        products = own_q @ exact_c[needed].T
        pair_q, pair_c = np.nonzero(alive[:, needed] & (products >= floor[:, None]))
        scores, pair_c = products[pair_q, pair_c], needed[pair_c]
        order = np.lexsort((pair_c, -scores, pair_q))
        pair_q, pair_c, scores = pair_q[order], pair_c[order], scores[order]
        place = np.arange(len(pair_q)) - np.searchsorted(pair_q, pair_q)
        keep = place < k
        found.append((pair_q[keep] + start, pair_c[keep], scores[keep].astype(np.int64)))
    if not found:
        return np.empty(0, int), np.empty(0, int), np.empty(0, np.int64)
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def top_matches(vectors: DataFrame, key: str, vector: str, query_step: int, k: int = NEIGHBOURS,
                scale: float = SCALE) -> DataFrame:
    """The ``k`` largest integer inner products of every ``query_step``-th id with all other rows.

    Components become ``floor(scale * x)``.  Columns: ``query_id, rank, vec_id,
    score``; ties go to the smaller id.  Null vectors and those holding null or
    non-finite components take no part, vectors of other lengths than the query's are not
    compared, a repeated id counts once, and an empty table gives an empty result.
    """
    usable = usable_vectors(vectors, key, vector, nonzero=False)
    whole = usable.select("id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v"))

    def search(queries, candidates, query_ids, ids):
        return search_block(queries, candidates, query_ids, ids, k)

    return best_matches(whole, F.col("id") % query_step == 0, search, k, "long")


def embedding_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others, in whole numbers."""
    return top_matches(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", QUERY_STEP)
