"""sheetlake: a Spark-native spreadsheet-to-lake analytics library.

Folders of workbooks become a versioned Parquet lake with an ingest ledger; tables
are cleaned, profiled, charted, queried with SQL or document-style filters and
exported.  Every job is a Spark DataFrame plan; see the README for the map.
"""

__all__ = ["session"]
