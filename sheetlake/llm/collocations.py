"""Word pairs, triples and quadruples that belong together, per language.

Every word starts one window of four words, padded where its piece of text ends.
Only these longest windows are counted.  A phrase of any length is the beginning
of windows, so a ROLLUP over the window's words gives the counts of all phrases
at once, instead of counting pairs, triples and quadruples one by one.

Most windows are rare.  Windows that begin with the same two words are counted in
one group, so a window's tail can be padded there, before the ROLLUP, as soon as
no phrase that reaches into it is frequent enough.  A pair with very many
windows is spread over several groups by its third word.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.joins import salted_join
from ..session import ship_package
from ..sources.tables import read_table
from .shingles import scrambled
from .staging import staged

LONGEST = 4
LEAST_COUNT = 30
TOP_PHRASES = 2000
# A phrase is dropped if a longer one around it has this share of its occurrences, in percent.
COVERED_PERCENT = 80
# Bytes of text whose windows a worker counts at once; work arrays take about 40 times as much.
BYTES_AT_ONCE = 4 << 20
# Bytes of text whose windows make up a group.
GROUP_BYTES = 4 << 20
# Share of the windows beyond which a pair is spread over groups.
HOT_SHARE = 0.002
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]

# Ends of pieces become full stops, tabs spaces, and A-Z lower case.
_PLAIN = bytearray(range(256))
_PLAIN[0x41:0x5B] = range(0x61, 0x7B)
_PLAIN[0x09] = 0x20
for _mark in b".,;:!?\n\x0b\x0c\r":
    _PLAIN[_mark] = 0x2E
_PLAIN = bytes(_PLAIN)


def _codes(words: pa.Array) -> tuple[np.ndarray, pa.Array, int]:
    """A number for each word, the distinct words, and the number of the full stop (-1 if there is none)."""
    encoded = words.dictionary_encode()
    return np.asarray(encoded.indices).astype(np.int64), encoded.dictionary, pc.index(encoded.dictionary, ".").as_py()


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start."""
    changed = np.zeros(max(0, len(columns[0]) - 1), bool)
    for column in columns:
        changed |= column[1:] != column[:-1]
    return np.flatnonzero(np.append(True, changed)) if len(columns[0]) else np.empty(0, np.int64)


def _counted(windows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows (rows of ``LONGEST`` numbers) in order, with the sums of their counts."""
    order = np.lexsort(((windows[:, 2] << 32) + windows[:, 3], (windows[:, 0] << 32) + windows[:, 1]))
    windows = windows[order]
    starts = _starts(*windows.T)
    return windows[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def text_windows(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Distinct windows, their counts and the words that their numbers stand for, some text at a time.

    After the end of a piece a window holds full stops only.
    """
    data, start, carried = b".".join(texts), 0, b""
    while start < len(data):
        end = data.find(b" ", start + BYTES_AT_ONCE)
        end = end if end >= 0 else len(data)
        plain = carried + data[start:end].translate(_PLAIN).replace(b".", b" . ")
        start = end
        if start >= len(data):
            plain += b" ." * (LONGEST - 1)
        words = pc.split_pattern(pa.array([plain], pa.string()), " ").flatten()
        codes, known, stop = _codes(words.filter(pc.not_equal(words, "")))
        # The last words start windows once the next ones are known.
        carried = b"".join(known[i].as_py().encode() + b" " for i in codes[max(0, len(codes) - LONGEST + 1):].tolist())
        if len(codes) < LONGEST:
            continue
        windows = np.lib.stride_tricks.sliding_window_view(codes, LONGEST)
        windows = windows[windows[:, 0] != stop].copy()
        for i in range(2, LONGEST):
            windows[windows[:, i - 1] == stop, i] = stop
        yield *_counted(windows, np.ones(len(windows), np.int64)), known


def _texts_by_group(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    for lang in batch["lang"].unique().to_pylist():
        yield lang, batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()


def hot_pairs(rows: DataFrame, share: float) -> set[tuple[str, str, str]]:
    """``lang, word, word`` of pairs that hold more than ``share`` of the distinct windows of ``rows``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in _texts_by_group(batch):
                for windows, _, known in text_windows(texts):
                    starts = _starts(windows[:, 0], windows[:, 1])
                    sizes = np.diff(np.append(starts, len(windows)))
                    # At most 1 / share pairs of each part, and one row for the size of the part.
                    large = sizes > share * len(windows)
                    first, second = (known.take(pa.array(windows[starts[large], i])) for i in (0, 1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * (len(first) + 1)), pa.array(["", *first.to_pylist()]),
                         pa.array(["", *second.to_pylist()]), pa.array([len(windows), *sizes[large].tolist()])],
                        names=["lang", "a", "b", "n"])

    found = rows.mapInArrow(count, "lang string, a string, b string, n long").groupBy("lang", "a", "b").agg(F.sum("n").alias("n"))
    sizes = found.filter("a = ''").agg(F.sum("n")).first()[0] or 0
    limit = int(1 / share) + 1
    return {(r["lang"], r["a"], r["b"]) for r in found.filter((F.col("a") != "") & (F.col("n") > share * sizes))
            .orderBy(F.col("n").desc()).limit(limit).collect()}


def grouped_windows(rows: DataFrame, groups: int, hot: set[tuple[str, str, str]]) -> DataFrame:
    """``lang, place, words, counts``: windows as their words in a row, put together by where they are counted.

    Places of pairs that are spread over several groups are negative.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in _texts_by_group(batch):
                for windows, counts, known in text_windows(texts):
                    if not len(windows):
                        continue
                    hashes = np.array([crc32(w.as_buffer()) for w in known.cast(pa.binary())], np.uint64)
                    mixed = scrambled(hashes[windows[:, 0]] + (hashes[windows[:, 1]] << np.uint64(32)))
                    place = (mixed % np.uint64(groups)).astype(np.int64)
                    for _, first, second in (pair for pair in hot if pair[0] == lang):
                        a, b = pc.index(known, first).as_py(), pc.index(known, second).as_py()
                        here = slice(*np.searchsorted((windows[:, 0] << 32) + windows[:, 1], [(a << 32) + b, (a << 32) + b + 1]))
                        if a >= 0 and b >= 0:
                            third = scrambled(mixed[here] + hashes[windows[here, 2]])
                            place[here] = -1 - (third % np.uint64(groups)).astype(np.int64)
                    order = np.argsort(place, kind="stable")
                    place = place[order]
                    starts = _starts(place)
                    bounds = np.append(starts, len(place))
                    words = known.take(pa.array(windows[order].ravel()))
                    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds * LONGEST, pa.int32()), words), " ")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(starts), pa.string()), pa.array(place[starts]), joined,
                         pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(counts[order], pa.int32()))],
                        names=["lang", "place", "words", "counts"])

    return rows.mapInArrow(count, "lang string, place long, words string, counts array<int>")


def padded_windows(table: pa.Table, least: int) -> pa.Table:
    """``lang, w1...w4, n``: the windows of one group, padded with empty words beyond any frequent phrase."""
    words = pc.split_pattern(table["words"].combine_chunks(), " ").flatten()
    codes, known, _ = _codes(words)
    counts = np.asarray(table["counts"].combine_chunks().flatten()).astype(np.int64)
    windows, n = _counted(codes.reshape(-1, LONGEST), counts)
    depth = np.ones(len(n), np.int64)
    for size in range(2, LONGEST + 1):
        starts = _starts(*windows[:, :size].T)
        frequent = np.add.reduceat(n, starts) >= least
        if size == 2 and table["place"][0].as_py() < 0:
            # Only a part of a spread pair's windows is here.
            frequent[:] = True
        depth[np.repeat(frequent, np.diff(np.append(starts, len(n))))] = size
    parts = []
    for size in range(1, LONGEST + 1):
        these = depth == size
        if these.any():
            chosen = windows[these]
            starts = _starts(*chosen[:, :size].T)
            columns = [known.take(pa.array(chosen[starts, i])) if i < size
                       else pa.array([""] * len(starts)) for i in range(LONGEST)]
            parts.append(pa.table([pa.array([table["lang"][0].as_py()] * len(starts)), *columns,
                                   pa.array(np.add.reduceat(n[these], starts))], names=["lang", *WORDS, "n"]))
    return pa.concat_tables(parts)


def phrase_counts(df: DataFrame, text: str, group: str, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, words, phrase, f`` of every phrase of up to four words that occurs at least ``least`` times.

    One more row per language, with ``words`` 0 and no phrase, counts all its words.
    """
    rows = df.select(F.coalesce(F.col(f"`{group}`").cast("string"), F.lit("und")).alias("lang"),
                     F.col(f"`{text}`").cast("string").cast("binary").alias("text")).filter("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A small sample of texts finds the pairs with most windows; it decides only where these are counted.
    hot = hot_pairs(rows.sample(0.01, seed=5), HOT_SHARE)
    windows = grouped_windows(rows, max(1, -(-size // GROUP_BYTES)), hot)
    padded = windows.groupBy("lang", "place").applyInArrow(
        lambda table: padded_windows(table, least), ", ".join(["lang string", *(f"{w} string" for w in WORDS), "n long"]))
    padded = padded.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    totals = padded.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("level"))
    # Full stops and empty words stand for what lies beyond the end of a piece or of a frequent phrase.
    real = ~F.exists(F.array(*WORDS), lambda w: F.coalesce(w.isin("", "."), F.lit(False)))
    size = F.lit(LONGEST) - F.bit_count("level")
    return (totals.filter(F.col("lang").isNotNull() & real & ((F.col("f") >= least) | (size == 0)))
            .select("lang", size.alias("words"), F.concat_ws(" ", *WORDS).alias("phrase"), "f"))


def _part(first: str, length: str) -> str:
    """SQL for the words of ``w`` from ``first`` on, up to ``length`` of them."""
    return f"array_join(slice(w, {first}, {length}), ' ')"


def collocations(df: DataFrame, text: str, group: str, least: int = LEAST_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language whose words belong together.

    A phrase has two to four words of one piece of text and occurs ``a`` times, at
    least ``least``.  It is cut in two where that gives the lowest score
    ``floor(2000000 * a / (l + r))``, ``l`` and ``r`` being the counts of both
    parts.  Phrases that mostly occur within a longer one are dropped.  ``n`` is
    the number of words of the language.  Null texts are empty, rows without a
    language count as ``und``, repeated rows count each time, and an empty table gives an empty result.
    """
    ship_package(df.sparkSession)
    counts = staged(phrase_counts(df, text, group, least), "phrase-counts")
    key = F.concat_ws("\t", "lang", "phrase")
    phrases = counts.filter("words > 1").select("lang", "phrase", F.col("f").alias("a"), "words",
                                                F.split("phrase", " ").alias("w"))
    known = counts.filter(f"words between 1 and {LONGEST - 1}").select(key.alias("key"), "f")

    cuts = phrases.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k",
                       F.expr(f"lang || '\t' || {_part('1', 'k')}").alias("left"),
                       F.expr(f"lang || '\t' || {_part('k + 1', 'size(w)')}").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = salted_join(cuts, known.select(F.col("key").alias(side), F.col("f").alias(count)), side)
    # Products may pass 64 bits; decimals keep them exact.
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (l + r)")
    best = (cuts.withColumn("cut", F.struct(score.alias("score"), "k", "l", "r"))
            .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min("cut").alias("cut")))

    inner = F.expr(f"""flatten(transform(sequence(2, words - 1), m ->
        transform(sequence(1, words - m + 1), i -> {_part('i', 'm')})))""")
    around = (phrases.filter("words > 2").select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("outer")))
    kept = best.join(around, ["lang", "phrase"], "left").filter(
        F.col("outer").isNull() | (F.lit(100).cast("decimal(3,0)") * F.col("outer")
                                   < F.lit(COVERED_PERCENT).cast("decimal(3,0)") * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    sizes = counts.filter("words = 0").select("lang", F.col("f").alias("n"))
    return (ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language of the documents whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"), "text", "lang")
