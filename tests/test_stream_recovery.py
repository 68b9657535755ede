"""Streams after a lost commit, after a promotion, and over deliveries in several part files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ratingwatch.plans import jobs
from ratingwatch.session import new_work_dir
from ratingwatch.sources.store import Store
from ratingwatch.streaming import jobs as streams


def test_drift_stream_replays_a_lost_commit_and_goes_on_after_a_promotion(spark, sf001):
    store = Store(spark, new_work_dir(spark, "replay"), base=sf001)
    baseline = store.stage(store.read("ratings").filter("data_split = 'train'"))
    source = streams.file_glob(f"{sf001}/ratings_buffer.parquet")
    first = streams.checkpoint_for(store, store.root, "drift")
    before = store.read("drift_alerts").count()
    streams.stream_drift(spark, source, baseline, store, first)
    for name in ("0", ".0.crc"):
        os.remove(f"{first.removeprefix('file://')}/commits/{name}")
    streams.stream_drift(spark, source, baseline, store, first)
    assert store.read("drift_alerts").count() == before + 3
    jobs.promote_buffer(store, dt.datetime(2024, 7, 25))
    streams.stream_drift(spark, source, baseline, store, streams.checkpoint_for(store, store.root, "drift"))
    assert store.read("drift_alerts").count() == before + 6


def test_delivery_in_parts_is_loaded_whole(spark, sf0001):
    store = Store(spark, new_work_dir(spark, "parts"), base=sf0001)
    rows = store.read("incoming_ratings").filter("file_name = 'batch_w9.parquet'").withColumn("file_name", F.lit(None).cast("string"))
    folder = new_work_dir(spark, "delivery")
    rows.repartition(4).write.parquet(f"{folder}/batch_w9.parquet")
    streams.stream_ingest(spark, f"{folder}/*", store, f"{store.root}/_ckpt")
    assert streams.ingested_rows(store).count() == rows.count()


def test_a_table_of_batch_files_in_parts_is_loaded_whole_and_each_batch_once(spark, sf0001, monkeypatch):
    store = Store(spark, new_work_dir(spark, "table"), base=sf0001)
    rows, folder = store.read("incoming_ratings"), new_work_dir(spark, "incoming")
    loads, load = [], jobs.ingest_rows
    monkeypatch.setattr(jobs, "ingest_rows", lambda store, rows, n, as_of: loads.append(n) or load(store, rows, n, as_of))
    first, later = rows.randomSplit([0.7, 0.3], 1)
    first.repartition(5).write.parquet(folder)
    streams.stream_ingest(spark, folder, store, f"{store.root}/_ckpt")
    assert loads == [4, 9, 10]
    later.write.mode("append").parquet(folder)
    streams.stream_ingest(spark, folder, store, f"{store.root}/_ckpt")
    got = streams.ingested_rows(store).groupBy("batch_id").count().collect()
    whole = Store(spark, new_work_dir(spark, "whole"), base=sf0001)
    assert {r[0]: r[1] for r in got} == {f"batch_w{n}": jobs.ingest_batch(whole, n, dt.datetime(2024, 7, 25)).rows.count() for n in (4, 9, 10)}


def test_corrected_file_clears_its_quarantine(spark, sf0001):
    store = Store(spark, new_work_dir(spark, "corrected"), base=sf0001)
    as_of = dt.datetime(2024, 7, 25)
    rows = store.read("incoming_ratings").filter("file_name = 'batch_w10.parquet'")
    assert jobs.ingest_rows(store, rows.withColumn("batch_id", F.lit("batch_w9")), 10, as_of).quarantined > 0
    jobs.ingest_rows(store, rows.withColumn("batch_id", F.lit(None).cast("string")), 10, as_of)
    assert store.read("quarantine").count() == 0


def test_scoring_stream_over_its_own_buffer_counts_each_row_once(spark, sf001):
    store = Store(spark, new_work_dir(spark, "own_buffer"), base=sf001)
    store.replace("ratings_buffer", store.read("ratings_buffer"))
    expected = store.read("ratings_buffer").filter("batch_id = 'batch_w6'").count()

    def files():
        return sorted(store.read("ratings_buffer").inputFiles())

    seen = [files()]
    for _ in range(3):
        streams.stream_score(spark, store.location("ratings_buffer"), store.read("score_replies"), store, f"{store.root}/_ckpt", ["batch_w6"])
        assert [r.n_rows for r in streams.batch_metrics(store).collect()] == [expected]
        seen.append(files())
    assert seen[0] != seen[1] == seen[2] == seen[3]
