"""Table writes that become visible all at once.

A *table set* is a folder whose runs each write their tables under
``<root>/runs/<run_id>/<table>``.  A run becomes visible only when its commit
record, a one-line JSON file under ``<root>/_commits``, has been written, and
that happens after every table of the run is complete.  Readers take the
newest committed run (for snapshots) or every committed run (for appends), so
a run that failed or was stopped half-way leaves no mix of old and new rows.
Commit records are tiny metadata, so reading them on the driver is cheap.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing whatever was at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


@dataclass(frozen=True)
class Commit:
    sequence: int
    run_id: str
    info: dict


class TableSet:
    """A folder of tables that are replaced or appended to atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> list[Commit]:
        try:
            rows = self.spark.read.text(f"{self.commits_path}/*").collect()
        except AnalysisException:
            return []
        return sorted((self._parsed(r.value) for r in rows if r.value.strip()), key=lambda c: c.sequence)

    @staticmethod
    def _parsed(record: str) -> Commit:
        fields = json.loads(record)
        return Commit(int(fields["sequence"]), fields["run_id"], fields.get("info", {}))

    def latest(self) -> Commit | None:
        """The newest commit; only its record reaches the driver."""
        try:
            row = self.spark.read.text(f"{self.commits_path}/*").agg(F.max_by("value", "_metadata.file_path")).first()
        except AnalysisException:
            return None
        return self._parsed(row[0]) if row[0] else None

    def new_run(self) -> str:
        return f"{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"

    def table_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def write(self, run_id: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        path = self.table_path(run_id, table)
        write_table(df, path, partition_by)
        return path

    def commit(self, run_id: str, **info) -> Commit:
        latest = self.latest()
        sequence = (latest.sequence + 1) if latest else 1
        record = json.dumps({"sequence": sequence, "run_id": run_id, "info": info}, sort_keys=True)
        (self.spark.createDataFrame([(record,)], "value string").coalesce(1)
         .write.mode("overwrite").text(f"{self.commits_path}/{sequence:012d}-{run_id}"))
        return Commit(sequence, run_id, info)

    def read_latest(self, table: str) -> DataFrame | None:
        latest = self.latest()
        if latest is None:
            return None
        return self.spark.read.parquet(self.table_path(latest.run_id, table))

    def read_all(self, table: str, schema=None) -> DataFrame | None:
        """Union of ``table`` over every committed run (an append-only table)."""
        paths = [self.table_path(c.run_id, table) for c in self.commits() if table in c.info.get("tables", [table])]
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)


def row_count_table(counts: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, computed by Spark."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
