"""From raw documents to packed training sequences.

``run(spark, data_dir)`` takes ``documents`` through the stages below.  Each stage
is a function of ``(spark, docs, data_dir)``; its result is written as Parquet
and read back as the next stage's documents, so a lost executor never costs more
than the stage at hand.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.functions.joins import broadcast_if_small
from sheetlake.llm import language, mixing, near_duplicates, packing, repeats
from sheetlake.llm.staging import staged
from sheetlake.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language (no text or no letter) and fill in missing languages.

    Without labelled documents nothing can be learned; then every text with a letter stays as it is.
    """
    network = language.fit(docs, "doc_id", "text", "lang", F.lit(True))
    if not network.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = language.predict(docs, "text", docs.columns, network)
    return (labelled.filter(F.col("lang_pred") != language.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents only the one with the smallest id stays.

    Rows are told apart by a hash of id and text, so texts that share an id, or have none, are
    judged one by one.  A document without an id stays only if no other of its group has one.
    """
    rows = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicate_components(rows, "row_key", "text").select(
        F.col("id").alias("row_key"), "component_id").distinct()
    named = rows.groupBy("row_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "rows")).alias("first")
    chosen = staged(groups.join(named, "row_key").groupBy("component_id").agg(first).select("first.row_key", "first.rows"),
                    "chosen-documents")
    kept = rows.join(broadcast_if_small(chosen.select("row_key")), "row_key", "left_semi")
    if chosen.filter("rows > 1").limit(1).count():
        # A second hash keeps different rows apart that happen to share the first.
        kept = kept.withColumn("row_check", F.xxhash64("text", "doc_id")).dropDuplicates(["row_key", "row_check"])
    return kept.select(*docs.columns)


def _without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the byte ranges ``spans`` (``from``, ``to``) and the characters that they cut into."""
    data, size = text.cast("binary"), F.octet_length(text)

    def matched_bytes(start: Column, length: Column, pattern: str) -> Column:
        """How many of the ``length`` bytes from ``start`` on match a pattern of hexadecimal digits."""
        digits = F.hex(F.substring(data, (start + 1).cast("int"), length.cast("int")))
        return F.length(F.regexp_extract(digits, pattern, 0)) / 2

    def tail(at: Column) -> Column:
        """Bytes from ``at`` on that continue a character begun before."""
        return matched_bytes(at, F.lit(3), "^(?:[89AB].)*").cast("int")

    def head(at: Column) -> Column:
        """Bytes before ``at`` of a character that goes on there."""
        before = F.least(at, F.lit(3))
        return F.when(tail(at) > 0, matched_bytes(at - before, before, "[C-F].(?:[89AB].)*$").cast("int")).otherwise(0)

    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["to"] + tail(s["to"])))
    ends = F.concat(F.transform(spans, lambda s: s["from"] - head(s["from"])), F.array(size.cast("long")))
    between = F.zip_with(begins, ends, lambda a, b: F.substring(
        data, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int")).cast("string"))
    return F.array_join(between, "")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that recur; documents of which nothing is left go.

    A cut can fall within a character, whose remaining bytes are dropped too.
    """
    left = repeats.remove_repeats(docs, "text", docs.columns)
    text = F.when(F.size("spans") > 0, _without_spans(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return (left.withColumn("text", text).filter((F.size("spans") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that large sources weigh less than their size, and shuffle them."""
    return mixing.mix(docs, mixing.tempered_rates(docs, "source"), "source", ["doc_id"]).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4,096 tokens."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
