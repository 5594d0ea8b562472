"""Packing tokenised documents into sequences of fixed length with little padding.

Documents are cut into pieces of one full sequence and a rest.  Full pieces are
sequences already.  The rests are dealt at random into groups of a few thousand,
and each group is packed on its own by first-fit decreasing: the longest piece
goes first, each into the first sequence that still has room, which a tournament
tree over the free room of all sequences finds in logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .staging import staged
from .word_encoding import encoder_of

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
SEED = 20260107
# Pieces packed together; enough for full sequences, small enough for one task's memory.
GROUP_PIECES = 4096
# Texts tokenised before their pieces are handed on.
TEXTS_AT_ONCE = 1000


def token_pieces(df: DataFrame, text: str, keep: list[str], tokenizer_path: str, length: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut every document's token ids into pieces of ``length`` and a rest.

    Columns: ``keep``, then ``start`` (ids before the piece), ``length``, ``ids``
    (binary: little-endian unsigned 32-bit ids) and ``doc_tokens``.  Each document
    ends with ``end_id``, so a null or empty text is one piece of one id.  Kept
    columns with the name of a result column are replaced.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # one vocabulary: a few MB
    kept = [c for c in keep if c not in ("start", "length", "ids", "doc_tokens")]
    narrow = df.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("row"),
                       F.col(text).alias("text"))
    end, size = end_id.to_bytes(4, "little"), 4 * length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                rows, starts, ids, totals = [], [], [], []
                for i, t in enumerate(part["text"].to_pylist()):
                    encoded = (encoder.encode(t) if t else b"") + end
                    for at in range(0, len(encoded), size):
                        rows.append(i)
                        starts.append(at // 4)
                        ids.append(encoded[at:at + size])
                        totals.append(len(encoded) // 4)
                yield pa.RecordBatch.from_arrays(
                    [part["row"].take(pa.array(rows, pa.int32())), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(totals, pa.int64())],
                    names=["row", "start", "length", "ids", "doc_tokens"])

    number, binary = F.lit(0).cast("long"), F.lit("").cast("binary")
    schema = narrow.select("row", number.alias("start"), number.alias("length"), binary.alias("ids"),
                           number.alias("doc_tokens")).schema
    return narrow.mapInArrow(cut, schema).select(
        *[F.col(f"row.`{c}`").alias(c) for c in kept], "start", "length", "ids", "doc_tokens")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the first bin with room."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, length: str, capacity: int = SEQUENCE_TOKENS, seed: int = SEED) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies, sequences filled without gaps from 0.

    ``pieces`` may carry any other columns, such as the ids.  ``length`` must be
    from 1 to ``capacity``.  Columns named ``sequence_id`` or ``offset`` are
    replaced; an empty table gives an empty result.
    """
    ship_package(pieces.sparkSession)
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = staged(pieces.select(*[F.col(f"`{c}`") for c in names]), "pieces").select(
        F.struct("*").alias("row"), F.col(length).cast("long").alias("length"),
        F.monotonically_increasing_id().alias("number"))
    rests = rows.filter(F.col("length") < capacity)
    groups = max(1, -(-rests.count() // GROUP_PIECES))

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        bins, offsets = first_fit_decreasing(np.asarray(table["length"]), capacity)
        group = table["group"][0].as_py()
        return pa.table({"row": table["row"], "sequence_id": (group << 32) + bins, "offset": offsets})

    schema = rests.select("row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    packed = (rests.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "number"), F.lit(groups)))
              .groupBy("group").applyInArrow(pack_group, schema))
    # Full pieces are sequences of their own, numbered apart from those of the groups.
    full = rows.filter(F.col("length") >= capacity).select(
        "row", (F.col("number") + (1 << 62)).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full).select(*[F.col(f"row.`{c}`").alias(c) for c in names], "sequence_id", "offset")


def packed_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) and give each piece's place and the checksum of its ids."""
    pieces = token_pieces(documents, "text", ["doc_id"], tokenizer_path)
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(digests, "length")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packed_documents(read_table(spark, data_dir, "documents"), path)
