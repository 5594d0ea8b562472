"""Exact quantiles with linear interpolation, without an unbounded task.

A global ``percentile`` aggregate keeps every distinct value of a column in the
one task that merges it.  Here values are counted first (partial aggregation,
so a value holding a third of the rows is one row per map task), and each
distinct value learns the range of ranks ``[start, end)`` it covers:

* when the widest column has at most ``max_in_task`` distinct values (checked
  on the counts), one running sum per column orders them;
* otherwise the distinct values are cut into buckets of similar size with
  ``percentile_approx`` and numbered bucket by bucket in parallel, with a small
  table of per-bucket totals supplying each bucket's offset.

The wanted ranks are then picked in one aggregate.  For ``n`` sorted values and
quantile ``q``, ``h = (n - 1) * q`` and the result is
``v[floor h] + (h - floor h) * (v[ceil h] - v[floor h])``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

DEFAULT_BUCKETS = 64
# Most distinct values one task orders when a column is numbered in one piece.
MAX_IN_TASK = 2_000_000


def _ranks_in_one_piece(counts: DataFrame, keys: list[str]) -> DataFrame:
    running = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("_end", F.sum("_c").over(running))
            .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))))


def _ranks_in_buckets(counts: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    key_cols = [F.col(k) for k in keys]
    cut_probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy(*key_cols).agg(F.percentile_approx("_v", cut_probs, 10 * buckets).alias("_cuts"))
    # One row of (buckets - 1) cut points per column: bounded by the column count.
    bucketed = (counts.join(F.broadcast(cuts), keys)
                .withColumn("_b", F.size(F.filter("_cuts", lambda x: x < F.col("_v"))))
                .drop("_cuts"))
    per_bucket = bucketed.groupBy(*key_cols, "_b").agg(F.sum("_c").alias("_bn"))
    by_column = Window.partitionBy(*keys)
    offsets = (per_bucket
               .withColumn("_off", F.coalesce(F.sum("_bn").over(
                   by_column.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_n", F.sum("_bn").over(by_column))
               .drop("_bn"))
    # offsets holds at most columns x buckets rows.
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    return (bucketed.join(F.broadcast(offsets), keys + ["_b"])
            .withColumn("_end", F.col("_off") + F.sum("_c").over(in_bucket))
            .drop("_b", "_off"))


def exact_quantiles(long_df: DataFrame, keys: list[str], value: str, probs: list[float],
                    buckets: int = DEFAULT_BUCKETS, max_in_task: int = MAX_IN_TASK) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``.

    ``long_df`` holds one row per observation with nulls already removed.
    Returns ``keys..., n (bigint), quantiles (array<double>, in probs order)``.
    """
    checkpoint_root(long_df.sparkSession)
    counts = (long_df.groupBy(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c"))
              .checkpoint(eager=True))
    widest = counts.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if widest <= max_in_task:
        ranked = _ranks_in_one_piece(counts, keys)
    else:
        ranked = _ranks_in_buckets(counts, keys, buckets)
    start, end, n = F.col("_end") - F.col("_c"), F.col("_end"), F.col("_n")
    picks = []
    for i, q in enumerate(probs):
        h = (n - 1).cast("double") * F.lit(float(q))
        lo, hi = F.floor(h), F.ceil(h)
        picks += [F.max(F.when((start <= lo) & (lo < end), F.col("_v"))).alias(f"_lo{i}"),
                  F.max(F.when((start <= hi) & (hi < end), F.col("_v"))).alias(f"_hi{i}")]
    picked = ranked.groupBy(*keys).agg(F.max("_n").alias("n"), *picks)
    values = []
    for i, q in enumerate(probs):
        h = (F.col("n") - 1).cast("double") * F.lit(float(q))
        frac = h - F.floor(h)
        values.append(F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
    return picked.select(*keys, F.col("n").cast("bigint").alias("n"), F.array(*values).alias("quantiles"))
