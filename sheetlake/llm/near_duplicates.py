"""Exact Jaccard similarity join of documents on word shingles.

Two sets with a Jaccard similarity of at least t differ in few shingles: at most
H = (1 - t) / (1 + t) * (|a| + |b|).  So the shingles are dealt by hash into more
than H segments, and at least one segment must be equal on both sides.  Sets are
handled in bands of similar size, as H grows with size:

* Of somewhat more than H + 1 segments, a set indexes the H + 1 with the most
  shingles.  Which segment costs most candidates is judged by its content alone,
  so both sides of a pair leave out the same ones, and an equal one remains.
* Short sets have so few shingles that a common phrase fills a segment.  They
  use half as many segments, twice as large, and index each also with any one
  shingle deleted: one pair of segments then differs in at most one shingle.

Sets that share an index entry are candidates.  Within an entry all sets are
compared with one of them, then those that this leaves in other components with another one.  Only sets that are still in different components
are compared with each other, so a large group of near copies costs
no more than a few links per document.  Entries that the same sets share, such as
those of one long passage, are compared once.  A pair is compared in full only if the
sizes and bitmaps of both sets don't rule out a link: first small ones, then larger
ones that grow with the set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from ..session import ship_package
from ..sources.tables import read_table
from .components import connected_components
from .shingles import scrambled, shingle_sets
from .staging import staged

# Linked: 100 * shared >= PERCENT * united.
PERCENT = 80
# Bands are a factor of 1.25 apart, so linked sets lie in the same or in neighbouring bands.
BAND_FACTOR = PERCENT / 100
# Largest sets that index segments with one shingle deleted.
DELETION_SIZE = 24
# Segments beyond the H + 1 that are indexed, as a share of them.
SPARE_SEGMENTS = 0.15
# Sets that are compared first within an index entry, chosen by the entry.
LEADERS = 4
# Rounds in which open entries get another leader, before all that is left is compared.
MORE_ROUNDS = 1
# Least bits per shingle of the larger bitmap.
BITS_PER_SHINGLE = 2
TEXTS_AT_ONCE = 500
# 64-bit words of the bitmap that is looked at first; the larger one grows with the set.
BITMAP_WORDS = 8
# Most sets whose sizes and small bitmaps (about 100 bytes each) are broadcast.
MAX_BROADCAST_MARKS = 200_000
# Classes of index entries of which a set notes the least.
ENTRY_CLASSES = 16


def band_edges(largest: int) -> list[int]:
    """Largest size of each band, until ``largest`` is covered."""
    edges = [1]
    while edges[-1] < largest:
        edges.append(max(edges[-1] + 1, int(edges[-1] / BAND_FACTOR)))
    return edges


def most_differences(size: int) -> int:
    """Most shingles in which a set of up to this size differs from a linked one that is no smaller."""
    partner = size * 100 // PERCENT
    return (100 - PERCENT) * (size + partner) // (100 + PERCENT)


def index_entries(shingles: np.ndarray, band: int, largest: int) -> np.ndarray:
    """The index entries of one set in a band whose smaller sets have up to ``largest`` shingles."""
    differences = most_differences(largest)
    deletions = largest <= DELETION_SIZE
    wanted = differences // 2 + 1 if deletions else differences + 1
    segments = wanted if deletions else wanted + int(wanted * SPARE_SEGMENTS)
    # Sorted hashes fall into segments in order.
    segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
    values = scrambled(shingles)
    sums, filled = np.add.reduceat(values, starts), segment[starts]
    counts = np.diff(np.append(starts, len(shingles)))
    if len(starts) < wanted or deletions:
        empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), filled)
        sums, filled = np.append(sums, np.zeros(len(empty), np.uint64)), np.append(filled, empty)
        counts = np.append(counts, np.zeros(len(empty), counts.dtype))
    salt = np.uint64((band << 32) + 1)
    entries = scrambled(sums + scrambled(filled + salt))
    if deletions:
        owner = np.repeat(np.arange(len(starts)), counts[:len(starts)])
        return np.append(entries, scrambled(sums[owner] - values + scrambled(segment + salt)))
    if len(entries) > wanted:
        # The fullest segments; ties are decided by the entries themselves.
        order = np.lexsort((entries, -counts))
        entries = entries[order[:wanted]]
    return entries


def _set_names(shingles: np.ndarray) -> tuple[int, int]:
    """Two independent names for the whole set: equal sets share both."""
    names = [np.add.reduce(scrambled(shingles + np.uint64(salt))) + np.uint64(len(shingles)) for salt in (7, 0x51ED2701)]
    key, check = scrambled(np.array(names, np.uint64)).view(np.int64).tolist()
    return key, check


def _set_key(shingles: np.ndarray, clashing: frozenset[int]) -> int:
    """The first name of a set, or the second if other sets have the same first name."""
    key, check = _set_names(shingles)
    return check if key in clashing else key


def _facts(texts: DataFrame) -> tuple[DataFrame, frozenset[int]]:
    """``id, handle, n_shingles, set_key`` of every row (``id, handle, text``), and first names that several sets share.

    The key of an empty set is null.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, checks = [], [], []
            for shingles in shingle_sets(batch["text"]):
                key, check = _set_names(shingles) if len(shingles) else (None, None)
                sizes.append(len(shingles))
                keys.append(key)
                checks.append(check)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["handle"], *(pa.array(x, pa.int64()) for x in (sizes, keys, checks))],
                names=["id", "handle", "n_shingles", "set_key", "check"])

    facts = staged(texts.mapInArrow(measure, "id long, handle long, n_shingles long, set_key long, check long"), "shingle-facts")
    # Two different sets share a 64-bit name about once in n * n / 2^65, so these are few however many sets there are.
    shared = facts.groupBy("set_key").agg(F.min("check").alias("low"), F.max("check").alias("high")).filter("low < high")
    clashing = frozenset(r["set_key"] for r in shared.select("set_key").collect())
    if clashing:
        facts = facts.withColumn("set_key", F.when(F.col("set_key").isin(*clashing), F.col("check")).otherwise(F.col("set_key")))
    return facts.drop("check"), clashing


def _entries(texts: DataFrame, clashing: frozenset[int]) -> DataFrame:
    """``entry, set_key`` for all index entries of all sets; copies within a batch count once."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = band_edges(1 << 40)
        for batch in batches:
            seen: set[int] = set()
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                found, keys, counts = [np.empty(0, np.uint64)], [], []
                for shingles in shingle_sets(batch["text"].slice(first, TEXTS_AT_ONCE)):
                    # Sets of up to three shingles are linked with their copies only.
                    if not len(shingles) or not most_differences(len(shingles)):
                        continue
                    key = _set_key(shingles, clashing)
                    if key in seen:
                        continue
                    seen.add(key)
                    band = int(np.searchsorted(edges, len(shingles)))
                    # In its own band a set may be the smaller or the larger of a pair, in the one below the larger.
                    parts = [index_entries(shingles, b, edges[b]) for b in (band, band - 1)]
                    found += parts
                    keys.append(key)
                    counts.append(sum(map(len, parts)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)),
                     pa.array(np.repeat(np.array(keys, np.int64), np.array(counts, np.int64)))],
                    names=["entry", "set_key"])

    return texts.select("text").mapInArrow(index, "entry long, set_key long")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, each compared in full."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(x) > len(y):
                    x, y = y, x
                shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Most sets have been ruled out by now; only those still in question are moved.
    pairs = staged(pairs, "pairs")
    first, second = (sets.select(F.col("set_key").alias(side), F.col("shingles").alias(f"set_{side}")).join(
        broadcast_if_small(pairs.select(side).distinct()), side, "left_semi") for side in ("a", "b"))
    both = pairs.join(first, "a").join(second, "b")
    return both.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def _bitmap(shingles: np.ndarray, words: int) -> np.ndarray:
    """Every shingle flips one bit, so two bitmaps differ in no more bits than the sets in shingles."""
    bits = np.bincount((shingles & np.uint64(64 * words - 1)).astype(np.intp), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64)


def _bitmap_words(size: int) -> int:
    """Words of the larger bitmap of a set: a power of two."""
    return max(BITMAP_WORDS, 1 << ((BITS_PER_SHINGLE * size - 1) // 64).bit_length())


def _may_link(a: str, b: str) -> Column:
    """Whether two sets, given as structs of size ``n`` and bitmap words ``w0``, ``w1``..., can be similar enough."""
    sizes = F.col(f"{a}.n") + F.col(f"{b}.n")
    flipped = sum((F.bit_count(F.col(f"{a}.w{i}").bitwiseXOR(F.col(f"{b}.w{i}"))) for i in range(BITMAP_WORDS)), F.lit(0))
    close = 100 * F.least(f"{a}.n", f"{b}.n") >= PERCENT * F.greatest(f"{a}.n", f"{b}.n")
    return close & ((100 + PERCENT) * flipped <= (100 - PERCENT) * sizes)


def _bitmaps_allow(a: str, b: str) -> Column:
    """Whether the larger bitmaps ``bits`` of two sets of similar size leave a link possible."""
    def folded(one: str, other: str) -> Column:
        # One bitmap is at most twice as long; its halves together make the shorter one.
        bits, half = F.col(f"{one}.bits"), F.size(f"{other}.bits")
        return F.when(F.size(bits) > half, F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half),
                                                      lambda x, y: x.bitwiseXOR(y))).otherwise(bits)

    flipped = F.aggregate(F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                          F.lit(0), lambda total, x: total + x)
    return (100 + PERCENT) * flipped <= (100 - PERCENT) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _still_possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of sets of similar size that their larger bitmaps don't rule out."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_key").alias(side), F.struct("n", "bits").alias(f"mark_{side}")), side)
    return pairs.filter(_bitmaps_allow("mark_a", "mark_b")).select("a", "b")


def _sets(texts: DataFrame, clashing: frozenset[int]) -> DataFrame:
    """``set_key, n, shingles, first_bits, bits`` of each wanted set: size, sorted hashes as bytes, and bitmaps."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                found = {}
                wanted = batch["set_key"].slice(first, TEXTS_AT_ONCE).to_pylist()
                for key, shingles in zip(wanted, shingle_sets(batch["text"].slice(first, TEXTS_AT_ONCE)), strict=True):
                    if len(shingles) and _set_key(shingles, clashing) == key:
                        found[key] = shingles
                sets = found.values()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.int64()), pa.array(map(len, sets), pa.int64()),
                     pa.array([x.tobytes() for x in sets], pa.binary()),
                     pa.array([_bitmap(x, BITMAP_WORDS) for x in sets], pa.list_(pa.int64())),
                     pa.array([_bitmap(x, _bitmap_words(len(x))) for x in sets], pa.list_(pa.int64()))],
                    names=["set_key", "n", "shingles", "first_bits", "bits"])

    return texts.select("set_key", "text").mapInArrow(
        write, "set_key long, n long, shingles binary, first_bits array<long>, bits array<long>")


def _compared_once(entries: DataFrame) -> DataFrame:
    """Of all entries that exactly the same sets share, only one; columns ``entry, set_key`` and others."""
    # Equal sums of two hashes and equal counts: 128 bits tell the groups of sets apart.
    sums = [F.sum(F.xxhash64(F.lit(salt), "set_key").cast("decimal(20,0)")).alias(f"members_{salt}") for salt in (1, 2)]
    groups = entries.groupBy("entry").agg(F.count("*").alias("members"), *sums)
    chosen = groups.groupBy("members", "members_1", "members_2").agg(F.min("entry").alias("entry")).select("entry")
    return entries.join(chosen, "entry", "left_semi")


def near_duplicate_components(df: DataFrame, key: str, text: str) -> DataFrame:
    """``id, n_shingles, component_id`` for every row of ``df``.

    Rows are linked when the Jaccard similarity of their sets of five-word
    shingles is 0.8 or more; ``component_id`` is the smallest id that links
    reach, or the row's own.  Null texts and texts without words have an empty
    set and no links; shorter texts have one shingle.  Rows with equal texts or
    repeated ids are all returned, and rows without an id have no component id
    unless they are linked to one.  An empty table gives an empty result.
    """
    ship_package(df.sparkSession)
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    # Rows without an id are found again by their text.
    texts = texts.select("id", F.coalesce("id", F.xxhash64("text")).alias("handle"), "text")
    facts, clashing = _facts(texts)
    classes = facts.filter("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.coalesce(F.min("id"), F.min("handle")).alias("handle"),
        F.max("n_shingles").alias("n"))

    by_entry = Window.partitionBy("entry")
    # Of each entry the set that comes first in one of a few random orders leads.
    rank = F.xxhash64(F.pmod("entry", F.lit(LEADERS)), "set_key")
    shared = staged(_entries(texts, clashing).select("entry", "set_key", F.struct(rank, "set_key").alias("rank"))
                    .withColumn("leader", F.min("rank").over(by_entry)["set_key"])
                    .withColumn("others", F.max(F.col("set_key") != F.col("leader")).over(by_entry))
                    .filter("others").select("entry", "set_key", "leader"), "shared-entries")

    involved = shared.select("set_key").distinct()
    chosen = classes.join(involved, "set_key").select("set_key", "handle", "n")
    # Repeated ids may have other texts, so the set's own key is matched as well.
    keyed = facts.select("handle", "set_key").join(chosen, ["handle", "set_key"]).distinct()
    wanted = texts.drop("id").join(broadcast_if_small(keyed), "handle")
    if classes.filter("first_id is null").limit(1).count():
        # Copies without an id share their handle; one of them is enough.
        wanted = wanted.dropDuplicates(["set_key", "text"])
    sets = staged(_sets(wanted, clashing), "shingle-sets")
    words = [F.col("first_bits")[i].alias(f"w{i}") for i in range(BITMAP_WORDS)]
    marks = broadcast_if_small(sets.select("set_key", F.struct("n", *words).alias("mark")), MAX_BROADCAST_MARKS)

    def compare_with_leaders(rows: DataFrame, tried: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """Pairs of a set and its leader that haven't been tried, and the links among them."""
        pairs = rows.select(F.least("set_key", "leader").alias("a"), F.greatest("set_key", "leader").alias("b")).distinct()
        pairs = (pairs.join(marks.toDF("a", "mark_a"), "a").join(marks.toDF("b", "mark_b"), "b")
                 .filter(_may_link("mark_a", "mark_b")).select("a", "b"))
        pairs = _still_possible(pairs, sets)
        pairs = staged(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "candidates")
        return pairs, staged(_verified(pairs, sets), "links")

    def still_open(rows: DataFrame, links: DataFrame) -> DataFrame:
        """Entries whose sets lie in different components."""
        grouped = connected_components(links, "a", "b").withColumnRenamed("node", "set_key")
        return (rows.select("entry", "set_key").join(grouped, "set_key", "left")
                .select("entry", "set_key", F.coalesce("component", "set_key").alias("component"))
                .withColumn("low", F.min("component").over(by_entry)).withColumn("high", F.max("component").over(by_entry))
                .filter("low < high").select("entry", "set_key", "component"))

    tried, links = compare_with_leaders(shared.filter("set_key != leader"), None)
    # A leader has been compared with all others of its entry; what is left are pairs among those.
    left = staged(still_open(shared.filter("set_key != leader"), links), "open-entries")
    left = staged(_compared_once(left), "open-entries")
    for number in range(MORE_ROUNDS):
        first = F.min(F.struct(F.xxhash64(F.lit(number), "set_key"), "set_key", "component")).over(by_entry)
        led = (left.withColumn("first", first).filter("component != first.component")
               .select("set_key", F.col("first.set_key").alias("leader")))
        pairs, found = compare_with_leaders(led, tried)
        tried = tried.union(pairs)
        if found.isEmpty():
            break
        links = links.union(found)
        left = staged(still_open(left, links), "open-entries")

    # Long texts that share a passage share many entries.  Each set notes the least entry of a few classes; where
    # two sets note the same one, only that entry gives the pair.
    least = [F.min(F.when(F.pmod("entry", F.lit(ENTRY_CLASSES)) == i, F.col("entry"))).alias(f"e{i}") for i in range(ENTRY_CLASSES)]
    noted = left.groupBy("set_key").agg(F.struct(*least).alias("least"))
    marked = staged(left.join(noted.join(marks, "set_key"), "set_key"), "marked-entries")
    one, other = (marked.select("entry", *[F.col(c).alias(f"{c}_{side}") for c in ("set_key", "component", "mark", "least")])
                  for side in ("a", "b"))
    same = F.coalesce(*[F.when(F.col(f"least_a.e{i}") == F.col(f"least_b.e{i}"), F.col(f"least_a.e{i}"))
                        for i in range(ENTRY_CLASSES)], F.col("entry"))
    across = one.join(other, "entry").filter(F.expr("set_key_a < set_key_b and component_a != component_b")
                                            & (same == F.col("entry")) & _may_link("mark_a", "mark_b"))
    across = across.select(F.col("set_key_a").alias("a"), F.col("set_key_b").alias("b"))
    more = _still_possible(across.distinct().join(tried, ["a", "b"], "left_anti"), sets)
    links = links.union(_verified(more, sets))
    final = connected_components(links, "a", "b")

    smallest = (classes.join(final.withColumnRenamed("node", "set_key"), "set_key", "left")
                .select("set_key", "first_id", F.coalesce("component", "set_key").alias("component")))
    lowest = smallest.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = smallest.join(lowest, "component").select("set_key", "component_id")
    return (facts.join(named, "set_key", "left")
            .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_components(documents, "doc_id", "text").withColumnRenamed("id", "doc_id")
