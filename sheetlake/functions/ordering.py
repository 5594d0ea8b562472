"""Global row positions without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Instead the
order key is cut into buckets of similar size (approximate quantiles, fixed once
as literals), each bucket is numbered in parallel, and a small table of
per-bucket counts turns local numbers into global positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions


def row_index(df: DataFrame, key: str, name: str = "idx", buckets: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ascending ``key`` order.

    ``key`` is a numeric column; null keys sort first.  Rows with equal keys get
    consecutive positions in an unspecified order.
    """
    spark = df.sparkSession
    buckets = buckets or max(2, shuffle_partitions(spark))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(F.col(key).cast("double"), probs, 10 * buckets)).first()[0] or []
    cut_list = sorted(set(cuts))
    k = F.col(key).cast("double")
    bucket = F.when(k.isNull(), F.lit(-1)).otherwise(
        F.size(F.filter(F.array(*[F.lit(c) for c in cut_list]).cast("array<double>"), lambda x: x < k))
        if cut_list else F.lit(0))
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    # counts has at most buckets + 1 rows.
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_cnt")
    local = Window.partitionBy("_bucket").orderBy(F.col(key).asc_nulls_first())
    return (tagged.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, F.col("_off") + F.row_number().over(local) - 1)
            .drop("_bucket", "_off"))
