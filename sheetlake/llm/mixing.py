"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the output divided by
its share of the input.  Each document is then repeated as often as a Poisson
variable with that mean says, drawn from a hash of the document and a seed.  So
the mix needs no counters and no coordination: any task can draw for its own
rows, and a run can be repeated exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from ..sources.tables import read_table

SEED = 20260106
# Exponent applied to source sizes: 1 keeps the natural mix, 0 gives every source the same share.
SIZE_EXPONENT = 0.5
# Most sources whose rates are broadcast; beyond it the join shuffles.
MAX_BROADCAST_SOURCES = 100_000


def poisson_count(uniform: Column, mean: Column) -> Column:
    """The Poisson variable with this mean whose distribution function first exceeds ``uniform``.

    Terms are summed up in logarithms, so large means don't underflow.  The sum
    runs to mean + 12 deviations + 40, beyond which a double can't hold a tail.
    """
    last = F.ceil(mean + 12 * F.sqrt(mean) + 40).cast("int")
    start = F.struct((-mean).alias("log_term"), F.exp(-mean).alias("total"), F.lit(0).alias("count"))

    def add(state: Column, k: Column) -> Column:
        log_term = state["log_term"] + F.log(mean) - F.log(k.cast("double"))
        return F.struct(log_term.alias("log_term"), (state["total"] + F.exp(log_term)).alias("total"),
                        (state["count"] + F.when(state["total"] <= uniform, 1).otherwise(0)).alias("count"))

    drawn = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["count"])
    return F.when(mean > 0, drawn).otherwise(F.lit(0))


def tempered_rates(df: DataFrame, source: str, exponent: float = SIZE_EXPONENT) -> DataFrame:
    """Columns ``source`` and ``rate``: repetition rates for target shares of size to the power ``exponent``.

    The expected number of rows stays that of the input.  Null is a source too.
    """
    sizes = df.groupBy(F.col(source).alias("source")).agg(F.count("*").cast("double").alias("n"))
    total = sizes.agg(F.sum("n").alias("rows"), F.sum(F.pow("n", F.lit(exponent))).alias("weights")).first()
    scale = (total["rows"] or 0.0) / (total["weights"] or 1.0)
    return sizes.select("source", (F.pow("n", F.lit(exponent - 1)) * scale).alias("rate"))


def mix(df: DataFrame, rates: DataFrame, source: str, key: list[str], seed: int = SEED) -> DataFrame:
    """Repeat every row by a Poisson draw with its source's rate and shuffle all copies globally.

    ``rates`` has one row per source (``source``, ``rate``); a source that it
    lacks, or whose rate is null, negative, infinite or not a number, is left out.  The
    draw depends on ``key`` and the seed: rows with equal keys are repeated
    equally often.  The result has the input's columns and ``copy`` (from 0;
    an input column of that name is replaced), in random order across and within
    partitions.  An empty table gives an empty result.
    """
    rows = df.drop("copy")
    names = rows.columns
    wrapped = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    known = broadcast_if_small(rates.filter((F.col("rate") > 0) & (F.col("rate") < float("inf")))
                               .select(F.col("source").alias("rate_source"), "rate"), MAX_BROADCAST_SOURCES)
    rated = wrapped.join(known, F.col(f"row.`{source}`").eqNullSafe(F.col("rate_source")))
    drawn = F.xxhash64(F.lit(seed), *[F.col(f"row.`{c}`") for c in key])
    # The upper 53 bits of the hash as a number in [0, 1).
    uniform = F.shiftrightunsigned(drawn, 11) / F.lit(float(1 << 53))
    counted = rated.select("row", poisson_count(uniform, F.col("rate")).alias("times")).filter("times > 0")
    copies = counted.select("row", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), F.col("copy"), *[F.col(f"row.`{c}`") for c in key])
    shuffled = copies.withColumn("order", order).repartition("order").sortWithinPartitions("order")
    return shuffled.select(*[F.col(f"row.`{c}`").alias(c) for c in names], "copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that large sources weigh less than their size: shares of size to the power 0.5."""
    documents = read_table(spark, data_dir, "documents")
    return mix(documents, tempered_rates(documents, "source"), "source", ["doc_id"])
