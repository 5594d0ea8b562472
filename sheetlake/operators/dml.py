"""UPDATE and DELETE on lake tables, as copy-on-write versions.

Parquet files are immutable, so a change reads the current version, rewrites it
with the change applied into a new version folder and publishes that folder in
one step.  The number of affected rows is counted while the new version is
written (``observe``), not by a second pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..sinks import lake


@dataclass
class Change:
    table: DataFrame
    affected_rows: int
    version: str


def _next_version(spark: SparkSession, root: str, name: str) -> str:
    """The number after that of a numbered version, else a name from the time."""
    current = lake.current_version(spark, f"{root}/{name}")
    label = current.rsplit("/v", 1)[-1] if current else "0"
    return f"{int(label) + 1:08d}" if label.isdigit() else f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"


def update(spark: SparkSession, root: str, name: str, where: Column, assignments: dict[str, Column]) -> Change:
    """Set columns where ``where`` is true; rows where it is false or null are unchanged."""
    current = lake.read_current(spark, root, name)
    hit = F.coalesce(where, F.lit(False))
    changed = current.select(*[(F.when(hit, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
                               for c in current.columns],
                             hit.alias("_hit"))
    obs = Observation("update")
    observed = changed.observe(obs, F.count_if(F.col("_hit")).alias("affected")).drop("_hit")
    version = _next_version(spark, root, name)
    lake.replace_table(spark, observed, root, name, version)
    return Change(lake.read_current(spark, root, name), int(obs.get["affected"]), version)


def delete(spark: SparkSession, root: str, name: str, where: Column) -> Change:
    """Remove rows where ``where`` is true; a null predicate keeps the row."""
    current = lake.read_current(spark, root, name)
    hit = F.coalesce(where, F.lit(False))
    obs = Observation("delete")
    observed = current.withColumn("_hit", hit).observe(obs, F.count_if(F.col("_hit")).alias("affected"))
    version = _next_version(spark, root, name)
    lake.replace_table(spark, observed.filter(~F.col("_hit")).drop("_hit"), root, name, version)
    return Change(lake.read_current(spark, root, name), int(obs.get["affected"]), version)
