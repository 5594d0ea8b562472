"""Word search over the text cells of many workbooks.

The index has one row per word and workbook.  It is stored sorted by word, so a later
search reads only the row groups that can hold its words and opens no workbook.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words_of(text: Column) -> Column:
    """The distinct lower-case words of a text: its longest runs of letters and digits."""
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_distinct(F.transform(words, F.lower))


def word_index(cells: DataFrame) -> DataFrame:
    """``word, path, cells, first_row`` of staged cells: in how many cells of a workbook a word occurs, and the first row."""
    words = cells.filter("kind = 'text'").select("path", "sheet_row", F.explode(words_of(F.col("text"))).alias("word"))
    return words.groupBy("word", "path").agg(F.count("*").alias("cells"), F.min("sheet_row").alias("first_row"))


def store_index(index: DataFrame, folder: str) -> DataFrame:
    """Write the index to a new folder and read it back; a word found in very many workbooks spans several files."""
    index.repartitionByRange("word", "path").sortWithinPartitions("word", "path").write.parquet(folder)
    return index.sparkSession.read.schema(index.schema).parquet(folder)


def find_workbooks(index: DataFrame, text: str) -> DataFrame:
    """``path, cells, first_row`` of the workbooks that contain every word of ``text``, those with most such cells first.

    ``cells`` is the sum over the words.  A text without words finds nothing.
    """
    words = index.sparkSession.range(1).select(words_of(F.lit(text))).first()[0]
    found = index.filter(F.col("word").isin(*words)).groupBy("path").agg(
        F.count("*").alias("words"), F.sum("cells").alias("cells"), F.min("first_row").alias("first_row"))
    return found.filter(F.col("words") == len(words)).select("path", "cells", "first_row").orderBy(F.desc("cells"), "path")
