"""Join helpers: broadcast a side only behind a checked size bound."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast.  Callers pass narrow
# projections, so this bounds the broadcast to a few tens of megabytes.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The size is measured (a count over the narrow projection the caller passes),
    not assumed.  Beyond the bound the frame is returned unchanged, so the planner
    uses a shuffle join, and adaptive execution splits skewed partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def semi_join_in_place(big: DataFrame, keys: DataFrame, key: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``big`` whose ``key`` is in ``keys``, without ever shuffling ``big``.

    For rows that carry whole files.  The keys are broadcast in slices of about
    ``max_rows``; each slice reads ``big`` once more, which costs less than
    moving the files' bytes.
    """
    wanted = keys.select(key).distinct()
    slices = max(1, -(-wanted.count() // max_rows))
    if slices == 1:
        return big.join(F.broadcast(wanted), key, "left_semi")
    parts = [big.join(F.broadcast(wanted.filter(F.pmod(F.xxhash64(key), F.lit(slices)) == i)), key, "left_semi")
             for i in range(slices)]
    return reduce(DataFrame.unionByName, parts)


def hot_keys(df: DataFrame, key: str, share: float = 0.01, fraction: float = 0.01,
             seed: int = 17, max_keys: int = 1000) -> list:
    """Keys that hold more than ``share`` of the rows, estimated from a sample.

    The sample only finds candidates; no row is dropped from any result.  At most
    ``max_keys`` keys can exceed a 1 % share, so the list stays small.
    """
    sample = df.select(key).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).count()
    total = sample.count()
    if total == 0:
        return []
    rows = (counts.filter(F.col("count") > share * total).orderBy(F.col("count").desc())
            .limit(max_keys).collect())
    return [r[key] for r in rows if r[key] is not None]


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner", salts: int = 32,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``key`` without a hot reducer.

    A ``small`` side under the row bound is broadcast.  Otherwise rows of
    ``big`` whose key is hot get a salt, hashed from the row, in ``[0, salts)`` and the matching
    rows of ``small`` are repeated once per salt, so a key holding a third of
    ``big`` is spread over ``salts`` tasks; other keys join with salt 0.
    ``how`` is 'inner' or 'left' (``big`` preserved).
    """
    if small.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), key, how)
    hot = hot_keys(big, key)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    salted_big = big.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(*big.columns), F.lit(salts)).cast("int")).otherwise(F.lit(0)))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("_salt", F.explode(copies))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
