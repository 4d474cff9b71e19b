"""Streaming loads give the batch result whatever the batch split, and restarts add nothing."""

import shutil
import tempfile

from pyspark.sql import functions as F

from starcube.operators import cleaning, lake_reports
from starcube.operators.fact import core_fact, kept_pairs, matched_pairs
from starcube.sources import schemas, tables
from starcube.sources.store import TableSet
from starcube.streaming import fact as fact_stream
from starcube.streaming import lake as lake_stream
from tests.compare import as_multiset


def _landing(spark, data_dir, parts=4):
    landing = tempfile.mkdtemp(prefix="landing-")
    raw = tables.read_lake_raw(spark, data_dir)
    for i in range(parts):
        part = raw.filter(F.pmod(F.xxhash64("filename", "received_at"), F.lit(parts)) == i)
        part.coalesce(1).write.parquet(f"{landing}/stage{i}")
        for path in spark.read.parquet(f"{landing}/stage{i}").inputFiles():
            name = path.split("/")[-1]
            shutil.copy(path.replace("file:", ""), f"{landing}/metadatalake-{i}-{name}")
    return landing


def test_lake_ingest_equals_batch_and_restart_adds_nothing(spark, small_dir):
    landing = _landing(spark, small_dir)
    root = tempfile.mkdtemp(prefix="ingest-")
    stream = tables.lake_stream(spark, landing)
    store = lake_stream.run_lake_ingest(spark, stream, f"{root}/table", f"{root}/ck")
    first = store.latest()
    store = lake_stream.run_lake_ingest(spark, tables.lake_stream(spark, landing), f"{root}/table", f"{root}/ck")
    assert store.latest() == first
    want = lake_reports.latest_record_per_file(cleaning.clean_lake(tables.read_lake_raw(spark, small_dir)))
    got = lake_stream.read_current(store)
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_fact_stream_equals_batch(spark, small_dir):
    landing = _landing(spark, small_dir)
    root = tempfile.mkdtemp(prefix="factstream-")
    registry = cleaning.clean_registry(tables.read_registry_raw(spark, small_dir))
    fact_stream.run_fact_stream(spark, tables.lake_stream(spark, landing), registry, f"{root}/out", f"{root}/ck")
    fact_stream.run_fact_stream(spark, tables.lake_stream(spark, landing), registry, f"{root}/out", f"{root}/ck")
    lake = cleaning.clean_lake(tables.read_lake_raw(spark, small_dir))
    want = core_fact(kept_pairs(matched_pairs(lake, registry)))
    got = fact_stream.read_output(spark, f"{root}/out")
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_a_new_checkpoint_on_an_existing_table_adds_its_batches(spark):
    # Made-up lake rows: each stream numbers its first batch 0.
    store = TableSet(spark, tempfile.mkdtemp(prefix="two-streams-"))
    for stream, name in (("first", "N.A.1"), ("second", "N.A.2"), ("second", "N.A.3")):
        batch = spark.createDataFrame([(name,)], "filename string").select(
            *[F.col("filename") if f.name == "filename" else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.LAKE_RAW.fields])
        batch = batch.withColumns({"starttime": F.lit("2021-01-01 00:00:00+00:00"), "endtime": F.lit("2021-01-01 01:00:00+00:00")})
        lake_stream.upsert_batch(store, batch, 0, stream)
    assert {r.filename for r in lake_stream.read_current(store).collect()} == {"N.A.1", "N.A.2"}  # a repeated batch adds nothing


def test_a_second_stream_keeps_the_fact_rows_of_the_first(spark, small_dir):
    root = tempfile.mkdtemp(prefix="two-fact-streams-")
    registry = cleaning.clean_registry(tables.read_registry_raw(spark, small_dir))
    batch = tables.read_lake_raw(spark, small_dir)
    for stream in ("first", "second", "second"):
        fact_stream.write_batch(batch, 0, registry, root, stream)
    rows = core_fact(kept_pairs(matched_pairs(cleaning.clean_lake(batch), registry))).count()
    assert fact_stream.read_output(spark, root).count() == 2 * rows > 0
