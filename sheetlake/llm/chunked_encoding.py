"""Encoding and decoding texts with a pair-merging tokenizer, reusing the ids of repeated passages.

A rolling hash of the last bytes decides where a text is cut, so a passage that
several documents share falls into the same chunks in each of them.  A chunk is
encoded once and then kept.  Cuts fall anywhere, also within words.  Around each
join the text from the last whole word before it to the first whole word after it is
encoded anew, and the result is taken if it agrees with both chunks on those two words.
Otherwise the join takes in more chunks until it does.
"""

from __future__ import annotations

import bisect
import functools
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .shingles import scrambled
from .word_encoding import WordEncoder

TOKENIZER_FILE = "word_bpe_49k.json"
# One byte in this many ends a chunk, on average; no chunk but the last is shorter than LEAST_CHUNK.
MEAN_CHUNK = 1024
LEAST_CHUNK = 128
# Bytes that the rolling hash covers: two to this power.
HASHED_POWER = 4
# Bytes of chunks with their ids that a worker keeps. Beyond it the store starts afresh.
MAX_KEPT_BYTES = 64 << 20
# Bytes that a kept chunk takes besides, and the longest chunk that is kept.
CHUNK_BYTES = 600
LONGEST_KEPT = 32 * MEAN_CHUNK
# Bytes of text whose ids are handed on together.
BYTES_AT_ONCE = 4 << 20

_BYTE_VALUES = scrambled(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end; depends on the bytes just before each end only, but for the shortest length."""
    data = np.frombuffer(text, np.uint8)
    rolled = _BYTE_VALUES[data]
    for power in range(HASHED_POWER):
        width = 1 << power
        rolled[width:] = rolled[width:] + rolled[:-width] * np.uint32(pow(0x9E3779B1, width, 1 << 32))
    ends = np.flatnonzero(rolled < np.uint32((1 << 32) // MEAN_CHUNK)) + 1
    # No cut within a character.
    ends = ends[ends < len(data)]
    ends = ends[(data[ends] & 0xC0) != 0x80].tolist()
    chosen, at = [], 0
    while (at := bisect.bisect_left(ends, (chosen[-1] if chosen else 0) + LEAST_CHUNK, at)) < len(ends):
        chosen.append(ends[at])
    return [*chosen, len(data)]


class Chunk(NamedTuple):
    """Ids of the whole words of a chunk, and its first and last whole word as places in the chunk and ids."""

    ids: bytes
    first_end: int
    first_ids: bytes
    last_start: int
    last_ids: bytes


class ChunkEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        self.words = WordEncoder(definition)
        self.chunks: dict[bytes, Chunk | None] = {}
        self.kept_bytes = 0

    def _chunk(self, text: bytes) -> Chunk | None:
        """The encoded chunk, or none if no word lies wholly within it."""
        if text in self.chunks:
            return self.chunks[text]
        plain = text.replace(b"\n", b" ")
        start, end = plain.find(b" "), plain.rfind(b" ")
        inner = plain[start:end].strip(b" ") if start >= 0 else b""
        chunk = None
        if inner:
            encode = self.words.encode
            first_start = start + len(plain[start:end]) - len(plain[start:end].lstrip(b" "))
            last_end = first_start + len(inner)
            first, last = inner.split(b" ", 1)[0], inner.rsplit(b" ", 1)[-1]
            chunk = Chunk(encode(inner.decode()), first_start + len(first), encode(first.decode()),
                          last_end - len(last), encode(last.decode()))
        if self.kept_bytes > MAX_KEPT_BYTES:
            self.chunks.clear()
            self.kept_bytes = 0
        if len(text) <= LONGEST_KEPT:
            self.chunks[text] = chunk
            self.kept_bytes += len(text) + (len(chunk.ids) if chunk else 0) + CHUNK_BYTES
        return chunk

    def encode(self, text: bytes) -> bytes:
        ends = chunk_ends(text)
        # Accepted chunks: the start and ids of the last word, then the ids since the chunk before.
        done: list[tuple[int, bytes, bytes]] = [(0, b"", b"")]
        nothing = Chunk(b"", 0, b"", 0, b"")
        for start, end in zip([0, *ends], [*ends, None], strict=True):
            # After the last chunk comes the end of the text, with which every join agrees.
            chunk = self._chunk(text[start:end]) if end is not None else nothing
            if chunk is None:
                continue
            while True:
                before, last_ids, _ = done[-1]
                joined = self.words.direct(text[before:start + chunk.first_end].decode())
                if joined.startswith(last_ids):
                    break
                done.pop()
            if joined.endswith(chunk.first_ids) and len(joined) >= len(last_ids) + len(chunk.first_ids):
                between = joined[len(last_ids):len(joined) - len(chunk.first_ids)]
                done.append((start + chunk.last_start, chunk.last_ids, between + chunk.ids))
        return b"".join(ids for _, _, ids in done)

    def decode(self, ids: np.ndarray) -> str:
        return self.words.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@functools.lru_cache(maxsize=2)
def encoder_of(definition: str) -> ChunkEncoder:
    return ChunkEncoder(definition)


def encode_texts(df: DataFrame, text: str, keep: list[str], tokenizer_path: str) -> DataFrame:
    """The columns ``keep`` with ``n_tokens``, ``ids`` (array<int>) and ``decoded`` (string) of each whole text.

    Special strings within a text become special tokens; none are added.  Null and
    empty texts have no ids and decode to an empty string.  Repeated rows are
    all returned, an empty table gives an empty result, and a kept column that has the name of a
    result column is replaced by it.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # one vocabulary: a few MB
    kept = [c for c in keep if c not in ("n_tokens", "ids", "decoded")]
    narrow = df.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("row"),
                       F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).cast("binary").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        for batch in batches:
            start, size, found = 0, 0, []
            for i, text in enumerate(batch["text"]):
                raw = text.as_py()
                found.append(np.frombuffer(encoder.encode(raw), "<u4").astype(np.int32))
                size += len(raw)
                if size > BYTES_AT_ONCE or i + 1 == batch.num_rows:
                    bounds = np.cumsum([0, *map(len, found)])
                    ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(found), pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [batch["row"].slice(start, len(found)), ids, pa.array(map(encoder.decode, found), pa.string())],
                        names=["row", "ids", "decoded"])
                    start, size, found = i + 1, 0, []

    schema = narrow.select("row", F.array(F.lit(0)).alias("ids"), F.lit("").alias("decoded")).schema
    return narrow.mapInArrow(encode, schema).select(
        *[F.col(f"row.`{c}`").alias(c) for c in kept], F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoded = encode_texts(read_table(spark, data_dir, "documents"), "text", ["doc_id"], path)
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", "n_tokens", F.sha2(written, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
