"""Removing long strings that occur more than once in a corpus.

Every byte covered by a string of 200 bytes that also starts anywhere else goes,
in the same or in another text.  Suffix arrays find such strings exactly, but
sorting every suffix of a corpus costs more than all else, and most recur nowhere.
So candidates are narrowed down first, by steps that lose none:

1. In each 200-byte string the smallest hash of its 100-byte substrings is its
   anchor.  Equal strings have equal anchors.  Consecutive starts with the same
   anchor form a stretch; a stretch whose anchor occurs nowhere else is unique.
2. Stretches with equal bytes recur as a whole, which a hash of the stretch shows.
3. What remains are the edges of repeated passages: stretches with the same
   anchor but other bytes.  They are dealt to shards by anchor, so equal strings meet,
   and each shard's suffix array with common prefix lengths tells which starts recur.
4. An anchor with more different stretches than a shard should hold is resolved
   by digests of its 200-byte strings, which spread evenly.

Texts are handled once per distinct text, named by a 64-bit hash, or by a second one
where different texts share the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .shingles import scrambled
from .staging import staged
from .suffix_arrays import recurring

LENGTH = 200
# Length of the substrings that serve as anchors.
ANCHOR = 100
# Starts handled at once, and bytes of stretches per suffix array.
STARTS_AT_ONCE = 1 << 20
SHARD_BYTES = 1 << 19
# Texts taken from an Arrow batch at once.
TEXTS_AT_ONCE = 500
# Different stretches of one anchor that a shard takes: about half a megabyte.
MAX_STRETCHES = 2000
# Most spans (16 bytes each) that are broadcast to the texts; beyond it texts and spans are shuffled.
MAX_BROADCAST_SPANS = 1_000_000

_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = scrambled(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Hasher:
    """Hashes of substrings from running sums, for up to STARTS_AT_ONCE + LENGTH bytes."""

    def __init__(self) -> None:
        self.up = _powers(_BASE, STARTS_AT_ONCE + LENGTH)
        self.down = _powers(_INVERSE, STARTS_AT_ONCE + LENGTH)

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.append(np.uint64(0), np.cumsum(_VALUES[data] * self.up[:len(data)], dtype=np.uint64))

    def between(self, sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (sums[ends] - sums[starts]) * self.down[starts]


def stretches(data: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """Anchor, hash of the bytes, first start, number of starts and unit of each stretch of a text piece.

    In a periodic text, equal stretches follow each other.  They come as one, whose
    first ``unit`` starts stand for all.
    """
    sums = hasher.sums(data)
    last = len(data) - ANCHOR + 1
    hashes = least = hasher.between(sums, slice(0, last), slice(ANCHOR, ANCHOR + last))
    width, window = 1, LENGTH - ANCHOR + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:len(least) - (window - width)], least[window - width:])
    # An anchor serves until a smaller hash comes in or the string no longer holds it; the leftmost counts.
    left = hashes[:len(least) - 1] == least[:-1]
    first = np.flatnonzero(np.append(True, left | (least[1:] != least[:-1])))
    count = np.diff(np.append(first, len(least)))
    whole = scrambled(hasher.between(sums, first, first + count + LENGTH - 1) + count.astype(np.uint64))
    new = np.flatnonzero(np.append(True, whole[1:] != whole[:-1]))
    return scrambled(least[first[new]]), whole[new], first[new], np.add.reduceat(count, new), count[new]


def _all_stretches(texts: DataFrame) -> DataFrame:
    """``anchor, whole, text_key, start, starts, unit`` of every stretch; copies of a text close together count once."""
    names = ("anchor", "whole", "text_key", "start", "starts", "unit")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            column = pc.cast(batch["text"], pa.large_binary())
            offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
            found, held, seen = [], 0, set()
            for i, key in enumerate(batch["text_key"].to_pylist()):
                begin, end = int(offsets[i]), int(offsets[i + 1])
                if key in seen:
                    continue
                seen.add(key)
                for at in range(begin, end - LENGTH + 1, STARTS_AT_ONCE):
                    anchor, whole, first, count, unit = stretches(data[at:min(end, at + STARTS_AT_ONCE + LENGTH - 1)], hasher)
                    found.append((anchor.view(np.int64), whole.view(np.int64), np.full(len(first), key),
                                  first + (at - begin), count, unit))
                    held += len(first)
                if held > 100_000:
                    yield _batch(found, names)
                    found, held = [], 0
            if found:
                yield _batch(found, names)

    return texts.mapInArrow(cut, ", ".join(f"{name} long" for name in names))


def _batch(parts: list[tuple[np.ndarray, ...]], names: tuple[str, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts, strict=True)],
                                      names=list(names))


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _resolve_shard(table: pa.Table) -> pa.Table:
    """Starts that recur among the stretches of one shard, as runs ``text_key, start, starts``."""
    pieces = [np.frombuffer(x.as_buffer(), np.uint8) for x in table["bytes"]]
    sizes = np.array([len(p) + 1 for p in pieces])
    begins = np.cumsum(sizes) - sizes
    # Bytes count from 1; 0 separates the stretches.
    symbols = np.zeros(int(sizes.sum()), np.int16)
    for begin, piece in zip(begins.tolist(), pieces, strict=True):
        symbols[begin:begin + len(piece)] = piece.astype(np.int16) + 1
    again = recurring(symbols, LENGTH)
    is_start = np.zeros(len(symbols) + 1, np.int8)
    starts = np.asarray(table["starts"])
    is_start[begins] = 1
    np.add.at(is_start, begins + starts, -1)
    again &= np.cumsum(is_start[:-1]).astype(bool)
    first, end = _runs(again)
    owner = np.searchsorted(begins, first, side="right") - 1
    return pa.table({"text_key": np.asarray(table["text_key"])[owner],
                     "start": np.asarray(table["start"])[owner] + first - begins[owner], "starts": end - first})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each 200-byte string of the stretches."""
    hasher = Hasher()
    for batch in batches:
        for i in range(batch.num_rows):
            data, count = np.frombuffer(batch["bytes"][i].as_buffer(), np.uint8), batch["starts"][i].as_py()
            place, sums = np.arange(count), hasher.sums(data)
            digest = scrambled(hasher.between(sums, slice(0, count), slice(LENGTH, LENGTH + count))).view(np.int64)
            check = np.array([hash_of(data[p:p + LENGTH]) for p in range(count)], np.int64)
            yield _batch([(digest, check, np.full(count, batch["text_key"][i].as_py()), place + batch["start"][i].as_py())],
                         ("digest", "check", "text_key", "start"))


def hash_of(data: np.ndarray) -> int:
    """A second, independent 64-bit hash."""
    import hashlib

    return int.from_bytes(hashlib.blake2b(data.tobytes(), digest_size=8).digest(), "little", signed=True)


def _first_name(text: str) -> Column:
    return F.xxhash64(F.lit(LENGTH), F.col(text))


def _second_name(text: str) -> Column:
    return F.xxhash64(F.lit("other"), F.col(text))


def _text_key(text: str, clashing: list[int]) -> Column:
    """The first name of a text, or the second if other texts have the same first name."""
    return F.when(_first_name(text).isin(*clashing), _second_name(text)).otherwise(_first_name(text)) if clashing else _first_name(text)


def _copied_texts(texts: DataFrame) -> DataFrame:
    """``text_key, spans, low, high`` of texts that occur twice: the whole text, and the range of its second names."""
    whole = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.max(F.octet_length("text")).cast("long").alias("to")))
    return staged(texts.groupBy("text_key").agg(
        F.count("*").alias("n"), whole.alias("spans"), F.min(_second_name("text")).alias("low"),
        F.max(_second_name("text")).alias("high")).filter("n > 1").drop("n"), "copied-texts")


def repeated_starts(texts: DataFrame) -> DataFrame:
    """``text_key, start, starts``: runs of positions whose 200 bytes also start elsewhere.

    ``texts`` has ``text_key`` and ``text``, with at least 200 bytes.  Copies of
    a whole text don't make it recur here.
    """
    by_anchor, by_bytes = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    dealt = _all_stretches(texts).repartition("anchor").dropDuplicates(["anchor", "whole", "text_key", "start"])
    shared = (dealt.withColumn("copies", F.count("*").over(by_bytes))
              .withColumn("turn", F.row_number().over(by_bytes.orderBy("text_key", "start")))
              .withColumn("different", F.sum(F.when(F.col("turn") == 1, 1).otherwise(0)).over(by_anchor))
              .filter("copies > 1 or different > 1 or starts > unit"))
    found = staged(shared, "shared-stretches")
    whole = found.filter("copies > 1 or starts > unit").select("text_key", "start", "starts")

    wanted = found.filter("different > 1 and turn = 1").select("anchor", "text_key", "start", F.col("unit").alias("starts"), "different")
    per_text = staged(wanted.groupBy("text_key").agg(F.collect_list(
        F.struct("anchor", "start", "starts", "different")).alias("wanted")), "wanted-stretches")
    joined = texts.join(small_side(per_text, "wanted"), "text_key")
    piece = F.substring(F.col("text").cast("binary"), (F.col("w.start") + 1).cast("int"),
                        (F.col("w.starts") + LENGTH - 1).cast("int"))
    edges = staged(joined.select("text_key", "text", F.explode("wanted").alias("w"))
                   .select("text_key", "w.*", piece.alias("bytes")).dropDuplicates(["text_key", "start"]), "edges")
    total = edges.agg(F.sum(F.length("bytes"))).first()[0] or 0
    shard = F.pmod("anchor", F.lit(-(-total // SHARD_BYTES) or 1))
    resolved = (edges.filter(F.col("different") <= MAX_STRETCHES)
                .select("text_key", "start", "starts", "bytes", shard.alias("shard")).groupBy("shard")
                .applyInArrow(_resolve_shard, "text_key long, start long, starts long"))
    digests = edges.filter(F.col("different") > MAX_STRETCHES).select("text_key", "start", "starts", "bytes").mapInArrow(
        _digests, "digest long, check long, text_key long, start long")
    common = (digests.withColumn("n", F.count("*").over(Window.partitionBy("digest", "check"))).filter("n > 1")
              .select("text_key", "start", F.lit(1).cast("long").alias("starts")))
    return whole.union(resolved).union(common)


def small_side(df: DataFrame, column: str) -> DataFrame:
    """``df`` marked for broadcast if its arrays ``column`` have at most MAX_BROADCAST_SPANS entries in all."""
    entries = df.agg(F.sum(F.size(column))).first()[0] or 0
    return F.broadcast(df) if entries <= MAX_BROADCAST_SPANS else df


def _merged_spans(starts: DataFrame) -> DataFrame:
    """``text_key, spans``: what the repeated strings cover, as sorted, disjoint and not touching ``from``-``to`` pairs."""
    covered = starts.select("text_key", F.col("start").alias("from"),
                            (F.col("start") + F.col("starts") + LENGTH - 1).alias("to"))
    in_order = Window.partitionBy("text_key").orderBy("from", "to")
    reached = F.max("to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = (covered.withColumn("new", F.when(F.col("from") <= reached, 0).otherwise(1))
                .withColumn("span", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    spans = numbered.groupBy("text_key", "span").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    return spans.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("spans"))


def remove_repeats(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``n_bytes``, ``spans`` and ``kept`` of every row.

    ``spans`` are the removed runs of bytes as an array of ``from`` and ``to``
    (exclusive), ``kept`` is what is left, as bytes, since a cut may fall within
    a character.  All is judged on the input.  A text of 200 bytes or more that
    occurs twice goes whole, in every row.  Null and empty texts stay empty.
    Kept columns with the name of a result column are replaced; an empty table
    gives an empty result.
    """
    ship_package(df.sparkSession)
    size = F.octet_length(F.col(text))
    long_texts = df.filter(size >= LENGTH).select(F.col(text).alias("text"))
    keyed = long_texts.select(_text_key("text", []).alias("text_key"), "text")
    copied = _copied_texts(keyed)
    # Two different texts share a 64-bit name about once in n * n / 2^65, so these are few however many texts there are.
    clashing = [r["text_key"] for r in copied.filter("low < high").select("text_key").collect()]
    if clashing:
        keyed = long_texts.select(_text_key("text", clashing).alias("text_key"), "text")
        copied = _copied_texts(keyed)
    copied = copied.select("text_key", "spans")
    parts = _merged_spans(repeated_starts(keyed)).join(copied, "text_key", "left_anti")
    spans = small_side(staged(parts.unionByName(copied), "repeated-spans"), "spans")

    kept_names = [c for c in keep if c not in ("n_bytes", "spans", "kept")]
    rows = df.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept_names]).alias("row"),
                     F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.when(F.octet_length("text") >= LENGTH, _text_key("text", clashing)))
    data = F.col("text").cast("binary")
    # What is left lies between the end of one span and the start of the next.
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s["to"]))
    begins = F.concat(F.transform("spans", lambda s: s["from"]), F.array(F.octet_length("text").cast("long")))
    between = F.zip_with(ends, begins, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")))
    kept = F.aggregate(between, F.lit("").cast("binary"), lambda all_, part: F.concat(all_, part))
    return rows.join(spans, "text_key", "left").select(
        *[F.col(f"row.`{c}`").alias(c) for c in kept_names], F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array().cast("array<struct<from:bigint,to:bigint>>")).alias("spans"),
        F.when(F.col("spans").isNull(), data).otherwise(kept).alias("kept"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a checksum of what remains."""
    result = remove_repeats(read_table(spark, data_dir, "documents"), "text", ["doc_id"])
    return result.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                         F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
