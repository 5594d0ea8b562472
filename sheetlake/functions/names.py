"""Name rules: clean column names from headers and lake table names from file names.

Both are Column expressions so that they run on executors over a whole listing or
cell table.  Regexes use ``(?U)`` so that ``\\s`` covers Unicode white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions of workbooks, compared ignoring case.
WORKBOOK_EXTENSIONS = ("xlsx", "xlsm", "xls", "xlsb")
# Extensions the decoder reads (zip packages of XML parts).
DECODABLE_EXTENSIONS = ("xlsx", "xlsm")
# Extensions that are workbooks but have no decoder here.
UNSUPPORTED_EXTENSIONS = ("xls", "xlsb")
# Prefix of the lock files spreadsheet programs leave next to an open workbook.
LOCK_PREFIX = "~$"

_WORKBOOK_RE = r"(?i)\.(" + "|".join(WORKBOOK_EXTENSIONS) + r")$"


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def extension(name: Column) -> Column:
    """Lower-case text after the last '.', or '' when there is none."""
    return F.lower(F.regexp_extract(name, r"\.([^./]*)$", 1))


def is_workbook_name(name: Column) -> Column:
    """A workbook file name: workbook extension (any case) and not a lock file."""
    return name.rlike(_WORKBOOK_RE) & ~name.startswith(LOCK_PREFIX)


def clean_header(header: Column) -> Column:
    """Strip; each char not a letter, digit, '_' or white space becomes '_'; white runs become '_'.

    Case and non-ASCII letters stay and runs of '_' are kept, so 'Price (€)'
    gives 'Price____' and ' Order ID ' gives 'Order_ID'.
    """
    stripped = F.regexp_replace(header, r"(?U)^\s+|\s+$", "")
    symbols = F.regexp_replace(stripped, r"(?U)[^\p{L}\p{N}_\s]", "_")
    return F.regexp_replace(symbols, r"(?U)\s+", "_")


def base_table_name(name: Column) -> Column:
    """Lake table name of a file: stem, lower case, spaces to '_', keep letters, digits, '_'.

    Prefixed 'table_' unless it starts with a letter; null when nothing is left.
    """
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    lowered = F.regexp_replace(F.lower(stem), " ", "_")
    kept = F.regexp_replace(lowered, r"[^\p{L}\p{N}_]", "")
    prefixed = F.when(kept.rlike(r"^\p{L}"), kept).otherwise(F.concat(F.lit("table_"), kept))
    return F.when(kept != "", prefixed)


def path_suffix(path: Column) -> Column:
    """First 8 hex characters of the MD5 of the path, used to split name clashes."""
    return F.substring(F.md5(F.encode(path, "UTF-8")), 1, 8)
