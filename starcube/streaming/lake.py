"""Streaming ingest of the lake into the current-lake table.

Each micro-batch is cleaned; rejected rows go to a quarantine, and clean
rows are merged into the current table keyed by filename, the latest
``received_at`` winning.  The merge writes a new version of the table and
commits it together with the batch id, so:

* a replayed batch (after a restart) is recognised by its id and skipped;
* a late record with an older ``received_at`` never replaces a newer one,
  because the merge keeps the maximum;
* the final table does not depend on how the input was split into batches.

The current table is stored in buckets by a hash of the filename.  A batch
rewrites only the buckets its files fall in; the commit record carries the
manifest that names, for every bucket, the run holding its current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcube.operators.cleaning import tag_lake
from starcube.operators.lake_reports import latest_record_per_file
from starcube.sources.schemas import LAKE, LAKE_COLUMNS
from starcube.sources.store import TableSet
from pyspark.sql import functions as F


BUCKETS = 64


def bucket_of(filename):
    return F.pmod(F.xxhash64(filename), F.lit(BUCKETS)).cast("int")


def read_current(store: TableSet) -> DataFrame | None:
    """The current-lake table named by the latest commit's bucket manifest."""
    latest = store.latest()
    if latest is None or not latest.info.get("buckets"):
        return None
    paths = [f"{store.table_path(run, 'current')}/bucket={bucket}" for bucket, run in latest.info["buckets"].items()]
    return store.spark.read.schema(LAKE).parquet(*paths)


def upsert_batch(store: TableSet, batch: DataFrame, batch_id: int, stream: str = "") -> None:
    """Merge one micro-batch into the current-lake table set, bucket by bucket.

    ``stream`` tells streams apart, as each numbers its batches from 0.
    """
    spark = batch.sparkSession
    latest = store.latest()
    done = dict(latest.info.get("batches", {})) if latest is not None else {}
    if done.get(stream, -1) >= batch_id:
        return
    manifest = dict(latest.info.get("buckets", {})) if latest is not None else {}
    tagged = tag_lake(batch).persist()
    try:
        clean = tagged.filter(F.col("reason").isNull()).select(*LAKE_COLUMNS)
        touched = sorted(r.bucket for r in clean.select(bucket_of(F.col("filename")).alias("bucket")).distinct()
                         .collect())
        run = store.new_run()
        if touched:
            stored = [f"{store.table_path(manifest[str(b)], 'current')}/bucket={b}" for b in touched
                      if str(b) in manifest]
            previous = (spark.read.schema(LAKE).parquet(*stored) if stored
                        else spark.createDataFrame([], LAKE))
            merged = latest_record_per_file(previous.unionByName(clean))
            (merged.withColumn("bucket", bucket_of(F.col("filename"))).write.mode("overwrite")
             .partitionBy("bucket").parquet(store.table_path(run, "current")))
            manifest.update({str(b): run for b in touched})
        store.write(run, "quarantine", tagged.filter(F.col("reason").isNotNull()).drop("start_ts", "end_ts"))
        store.commit(run, batches=done | {stream: batch_id}, buckets=manifest, tables=["quarantine"])
    finally:
        tagged.unpersist()


def run_lake_ingest(spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str) -> TableSet:
    """Process everything available in ``stream`` and stop; restartable from ``checkpoint``."""
    store = TableSet(spark, table_root)
    query = (stream.writeStream.foreachBatch(lambda df, batch_id: upsert_batch(store, df, batch_id, checkpoint))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return store
