"""Reproducible global shuffle of a dataset into shards.

Rows get global numbers 0..n-1 in key order; a keyed Feistel permutation of
0..n-1 then says where each row goes: position ``p`` lies in shard ``p mod
shards`` at slot ``p div shards``.  Anyone who knows the row number, the row
count and the seed can compute a row's shard and slot without looking at data,
and shard sizes differ by at most one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import staged, utf8_bytes

SHARDS = 24
SEED = 20260105
ROUNDS = 6
# Steps of the cycle walk done in one expression; rows that need more take another pass.
WALK_STEPS = 4


def _quotient(number: Column, divisor: int) -> Column:
    return ((number - number % divisor) / divisor).cast("long")


def _feistel(position: Column, left_size: int, right_size: int, seed: int) -> Column:
    """A keyed bijection of ``0 .. left_size * right_size - 1``.

    The position is split into a left and a right half; rounds alternately add a
    hash of one half to the other, which can always be undone.
    """
    halves = F.struct(_quotient(position, right_size).alias("l"), (position % right_size).alias("r"))

    def mix(state: Column, number: Column) -> Column:
        left = F.pmod(state["l"] + F.pmod(F.xxhash64(F.lit(seed), number, state["r"]), F.lit(left_size)),
                      F.lit(left_size))
        right = F.pmod(state["r"] + F.pmod(F.xxhash64(F.lit(seed), number, state["l"]), F.lit(right_size)),
                       F.lit(right_size))
        return F.when(number % 2 == 0, F.struct(left.alias("l"), state["r"].alias("r"))).otherwise(
            F.struct(state["l"].alias("l"), right.alias("r")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, mix,
                       lambda state: state["l"] * right_size + state["r"])


def permute(df: DataFrame, number: str, rows: int, seed: int = SEED) -> DataFrame:
    """Replace ``number``, a numbering 0..rows-1, by its place in a keyed permutation.

    The halves of the Feistel network multiply to slightly more than ``rows``.
    A position that falls beyond the last row walks on along its cycle until it
    is inside again, which keeps the mapping one-to-one.
    """
    if rows < 2:
        return df
    left = math.isqrt(rows - 1) + 1
    right = -(-rows // left)

    def step(position: Column) -> Column:
        return _feistel(position, left, right, seed)

    def walk(position: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(WALK_STEPS)), position,
                           lambda p, _: F.when(p >= rows, step(p)).otherwise(p))

    placed = df.withColumn(number, step(F.col(number)))
    placed = placed.withColumn(number, walk(F.col(number)))
    while placed.filter(F.col(number) >= rows).limit(1).count():
        placed = placed.withColumn(number, walk(F.col(number)))
    return placed


def number_rows(df: DataFrame, order: list[str], number: str) -> DataFrame:
    """Add ``number``: consecutive row numbers from 0 in the order of ``order``.

    The frame is dealt out by ranges of the order columns and sorted there; a
    table of rows per partition, one line each, turns places within a partition
    into global numbers.  Rows equal in all order columns may swap numbers; a
    row counter is the last range column, so even they spread over partitions.
    """
    before = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    keyed = df.select(before.alias("row"), F.monotonically_increasing_id().alias("tie"))
    keys = [F.col(f"row.`{c}`").asc_nulls_first() for c in order] + [F.col("tie")]
    sorted_rows = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    local = staged(sorted_rows.select("row", F.monotonically_increasing_id().alias("at")), "numbered")
    part = F.shiftright("at", 33)
    sizes = {r["part"]: r["n"] for r in local.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    starts, total = [], 0
    for key in sorted(sizes):
        starts.append((key, total))
        total += sizes[key]
    offsets = df.sparkSession.createDataFrame(starts, "part long, start long")
    # One line per partition of the sorted frame, so the broadcast stays small.
    numbered = local.withColumn("part", part).join(F.broadcast(offsets), "part")
    place = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    kept = [F.col(f"row.`{c}`").alias(c) for c in df.columns if c != number]
    return numbered.select(*kept, place.alias(number))


def shuffle_into_shards(df: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (int, 0..shards-1) and ``slot`` (long, gapless from 0 in each shard).

    Depends only on the rows, ``order``, ``shards`` and ``seed``, not on how the
    input is partitioned.  Every row is placed, whatever is null in it; repeated
    rows take one place each; an empty table gives an empty result.  Input
    columns named ``shard`` or ``slot`` are replaced.
    """
    numbered = number_rows(df.drop("slot"), order, "shard")
    placed = permute(numbered, "shard", numbered.count(), seed)
    return (placed.withColumn("slot", _quotient(F.col("shard"), shards))
            .withColumn("shard", (F.col("shard") % shards).cast("int")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with row counts equal to within one.

    ``size`` is what a document takes in a shard file: its UTF-8 bytes and an
    8-byte length.  Only these narrow facts are shuffled, not the texts.
    """
    documents = read_table(spark, data_dir, "documents")
    facts = documents.select(
        "doc_id", (utf8_bytes("text") + 8).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    placed = shuffle_into_shards(staged(facts, "document-facts"), ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
