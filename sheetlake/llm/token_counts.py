"""Token counts of byte-level pair-merging tokenizers, without producing tokens.

A word starts as its UTF-8 bytes.  A heap holds the mergeable neighbours by
rank, and a linked list the symbols that are left; the pair of lowest rank is
merged until none is left.  The count is the number of bytes minus the number of
merges.  Words repeat a lot, so each worker keeps the counts of those it has seen.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .staging import utf8_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# The split pattern that byte-level tokenizer files imply.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words whose counts a worker keeps: about 250 MB. Beyond it the store starts afresh.
MAX_KEPT_WORDS = 1_600_000


def byte_characters() -> list[str]:
    """The character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left after all merges, lowest rank and then leftmost first."""
    count = len(symbols)
    following = list(range(1, count + 1))
    previous = list(range(-1, count - 1))
    heap = []
    for i in range(count - 1):
        rank = ranks.get((symbols[i], symbols[i + 1]))
        if rank is not None:
            heap.append((rank, i, symbols[i], symbols[i + 1]))
    heapq.heapify(heap)
    end, left = count, count
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = following[i]
        # An entry is stale if either symbol has been merged since.
        if symbols[i] != a or j == end or symbols[j] != b:
            continue
        symbols[i], symbols[j] = a + b, ""
        following[i] = after = following[j]
        left -= 1
        if after != end:
            previous[after] = i
            rank = ranks.get((symbols[i], symbols[after]))
            if rank is not None:
                heapq.heappush(heap, (rank, i, symbols[i], symbols[after]))
        before = previous[i]
        if before >= 0:
            rank = ranks.get((symbols[before], symbols[i]))
            if rank is not None:
                heapq.heappush(heap, (rank, before, symbols[before], symbols[i]))
    return left


class TokenCounter:
    """Counts tokens of whole texts for one tokenizer definition (the JSON of the tokenizers library)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if (spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel"
                or spec["normalizer"] or spec["pre_tokenizer"]["add_prefix_space"]):
            raise ValueError("only byte-level pair merging without normalisation is supported")
        added = spec["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        merges = spec["model"]["merges"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(merges)}
        self.characters = byte_characters()
        self.split = regex.compile(WORD_PATTERN).findall
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, names))) if names else None
        # A space before more white space or the end does not begin a word.
        self.loose_space = regex.compile(r" (?=\s|\Z)")
        # Counts of words without, and of what follows a space together with that space.
        self.words: dict[str, int] = {}
        self.spaced: dict[str, int] = {}

    def _word(self, word: str) -> int:
        known, key = (self.spaced, word[1:]) if word[0] == " " else (self.words, word)
        count = known.get(key)
        if count is None:
            count = merged_length([self.characters[b] for b in word.encode()], self.ranks)
            if len(word) <= 64:
                known[key] = count
        return count

    def _plain(self, text: str) -> int:
        if self.loose_space.search(text):
            return sum(map(self._word, self.split(text)))
        # Otherwise every space begins a new word, so the text can be cut there first.
        head, *rest = text.split(" ")
        first, known = sum(map(self._word, self.split(head))), self.spaced
        try:
            return first + sum(map(known.__getitem__, rest))
        except KeyError:
            for part in set(rest).difference(known):
                known[part] = sum(map(self._word, self.split(" " + part)))
            return first + sum(map(known.__getitem__, rest))

    def count(self, text: str) -> int:
        if len(self.spaced) + len(self.words) > MAX_KEPT_WORDS:
            self.spaced.clear()
            self.words.clear()
        if self.added is None or not self.added.search(text):
            return self._plain(text)
        # A special string inside a text is one token of its own.
        return len(self.added.findall(text)) + sum(map(self._plain, self.added.split(text)))


@functools.lru_cache(maxsize=2)
def counter_of(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(df: DataFrame, text: str, keep: list[str], tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """The columns ``keep`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` of each whole text.

    Null and empty texts have no bytes and no tokens.  Repeated rows are counted
    one by one, an empty table gives an empty result, and a kept column that has
    the name of a result column is replaced by it.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # one vocabulary: a few MB
    kept = [c for c in keep if c not in ("n_bytes", "n_tokens", "over_limit")]
    narrow = df.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("row"),
                       utf8_bytes(text).alias("n_bytes"), F.col(text).alias("text"))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(definition.value)
        for batch in batches:
            counts = [counter.count(t) if t else 0 for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             names=["row", "n_bytes", "n_tokens"])

    schema = narrow.select("row", "n_bytes", F.lit(0).cast("long").alias("n_tokens")).schema
    counted = narrow.mapInArrow(count_batches, schema)
    return counted.select(*[F.col(f"row.`{c}`").alias(c) for c in kept], "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than 512 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), "text", ["doc_id"], path)
