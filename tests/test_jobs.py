"""Jobs that write: repeat-safety, retries, streams against their batch form, files, models."""

import datetime as dt
import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingwatch import schemas
from ratingwatch.functions import as_of_literal
from ratingwatch.operators import features, profiles
from ratingwatch.plans import jobs, queries, runs
from ratingwatch.session import new_work_dir
from ratingwatch.sources.store import Store
from ratingwatch.streaming import jobs as streams

AS_OF = dt.datetime(2024, 7, 25)


def fresh(spark, data_dir, label="t"):
    return Store(spark, new_work_dir(spark, label), base=data_dir)


def bag(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_ingest_twice_changes_nothing(spark, sf0001):
    store = fresh(spark, sf0001)
    first = jobs.ingest_batch(store, 4, AS_OF)
    buffer_once, log_once = bag(store.read("ratings_buffer")), bag(store.read("ingestion_metadata"))
    assert first.verify.first().matches
    jobs.ingest_batch(store, 4, AS_OF)
    assert bag(store.read("ratings_buffer")) == buffer_once
    assert bag(store.read("ingestion_metadata")) == log_once
    assert store.read("quarantine").count() == first.quarantined


def test_ingest_of_foreign_file_quarantines_everything(spark, sf0001):
    store = fresh(spark, sf0001)
    incoming = store.read("incoming_ratings").filter("file_name = 'batch_w10.parquet'")
    claims = incoming.filter(F.col("batch_id").isNotNull()).count()
    result = jobs.ingest_batch(store, 10, AS_OF)
    if claims:
        assert result.rows.count() == 0 and result.quarantined == incoming.count()


@pytest.mark.parametrize("stopped_at", ["before", "after"])
def test_promote_retry_adds_rows_once(spark, sf0001, monkeypatch, stopped_at):
    store = fresh(spark, sf0001)
    before = store.read("ratings").count()
    buffer_rows = store.read("ratings_buffer").count()
    clear = Store.clear

    def stop(self, name):
        if stopped_at == "after":
            clear(self, name)
        raise RuntimeError("stopped")

    monkeypatch.setattr(Store, "clear", stop)
    with pytest.raises(RuntimeError):
        jobs.promote_buffer(store, AS_OF)
    monkeypatch.undo()
    after = jobs.promote_buffer(store, AS_OF)
    assert after.count() == before + buffer_rows
    assert store.read("ratings_buffer").count() == 0
    # The next load is promoted too, even at the same time.
    loaded = jobs.ingest_batch(store, 9, AS_OF).rows.count()
    assert loaded and jobs.promote_buffer(store, AS_OF).count() == before + buffer_rows + loaded
    assert [r.n_rows for r in store.read("promotions").orderBy("load_tag").collect()] == [buffer_rows, loaded]


def test_absent_file_keeps_the_batch(spark, sf0001):
    store = fresh(spark, sf0001)
    before = bag(store.read("ratings_buffer"))
    with pytest.raises(FileNotFoundError):
        jobs.ingest_batch(store, 7, AS_OF)
    assert bag(store.read("ratings_buffer")) == before


def test_interrupted_replacement_leaves_the_old_table(spark, sf0001, monkeypatch):
    store = fresh(spark, sf0001)
    store.replace("raw_movies", store.read("raw_movies"))
    before = bag(store.read("raw_movies"))
    monkeypatch.setattr(Store, "_set", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.replace("raw_movies", store.read("raw_movies").limit(1))
    assert bag(store.read("raw_movies")) == before


def test_archive_twice(spark, sf0001):
    store = fresh(spark, sf0001)
    total = store.read("drift_alerts").count()
    archived = jobs.archive_alerts(store, AS_OF, 30).count()
    assert archived + store.read("drift_alerts").count() == total
    assert jobs.archive_alerts(store, AS_OF, 30).count() == 0
    assert store.read("drift_alerts_archive").count() == archived


def test_initial_load_replaces(spark, sf0001):
    store = fresh(spark, sf0001)
    raw, movies = store.read("raw_ratings"), store.read("raw_movies")
    once = bag(jobs.initial_load(store, raw, movies, AS_OF))
    assert bag(jobs.initial_load(store, raw, movies, AS_OF)) == once
    assert store.read("ratings_buffer").count() == 0
    assert store.read("ingestion_metadata").count() > 0


def test_init_tables_on_empty_root(spark, tmp_path):
    store = Store(spark, str(tmp_path / "wh"))
    out = {r.table_name: (r.n_rows, r.n_columns) for r in jobs.init_tables(store).collect()}
    assert out == {"ratings_buffer": (0, 7), "ingestion_metadata": (0, 6), "model_metrics": (0, 8),
                   "drift_alerts": (0, 7), "retraining_decisions": (0, 7)}
    assert store.read("ratings_buffer").columns == schemas.RATINGS_BUFFER.fieldNames()


def test_delete_then_reload(spark, sf0001):
    store = fresh(spark, sf0001)
    out = jobs.delete_batch(store, "batch_w3").first()
    assert out.log_rows_removed == 1 and out.buffer_rows_removed > 0
    assert store.read("ratings_buffer").filter("batch_id = 'batch_w3'").count() == 0
    assert jobs.delete_batch(store, "batch_w3").first().buffer_rows_removed == 0
    # Once the buffer is stored, the other batches' files stay as they are, and the batch can come back.
    files, rest = set(store.read("ratings_buffer").inputFiles()), bag(store.read("ratings_buffer").filter("batch_id != 'batch_w2'"))
    jobs.delete_batch(store, "batch_w2")
    assert set(store.read("ratings_buffer").inputFiles()) == files and bag(store.read("ratings_buffer").filter("batch_id is not null")) == rest
    rows = spark.createDataFrame([(1, 2, 3.5, 4, None, None)], schemas.BATCH_FILE).withColumn("file_name", F.lit("batch_w2.parquet"))
    assert jobs.ingest_rows(store, rows, 2, AS_OF).rows.count() == 1


def test_export_alerts_csv_file(spark, sf0001):
    store = fresh(spark, sf0001)
    rows, path = jobs.export_alerts_csv(store, f"{store.root}/out", AS_OF)
    assert path.endswith("drift_log_20240725")
    parts = glob.glob(os.path.join(path.replace("file:", ""), "part-*.csv"))
    assert len(parts) == 1
    header = open(parts[0]).readline().strip()
    assert header == "alert_date,feature_name,drift_score,threshold,status,notes"


def test_slices_written_per_batch(spark, sf0001):
    store = fresh(spark, sf0001)
    out = jobs.write_slices(store.read("ratings"), f"{store.root}/slices", k=5)
    sizes = {r.batch_id: r["count"] for r in out.groupBy("batch_id").count().collect()}
    assert sorted(sizes) == [f"batch_w{i}" for i in range(1, 6)] and len(set(sizes.values())) == 1
    loaded = jobs.ingest_file(store, f"{store.root}/slices/batch_w2.parquet", AS_OF)
    kept = schemas.RATING_COLS
    assert bag(loaded.rows.select(*kept)) == bag(out.filter("batch_id = 'batch_w2'").select(*kept)) and loaded.quarantined == 0
    with pytest.raises(FileNotFoundError):
        jobs.ingest_file(store, f"{store.root}/slices/batch_w6.parquet", AS_OF)


def test_a_repeated_decision_is_logged_once(spark, sf0001):
    store = fresh(spark, sf0001)
    before = {name: store.read(name).count() for name in ("retraining_decisions", "model_metrics")}
    first = jobs.decide_and_retrain(store, AS_OF, f"{store.root}/work", hours=1e5, min_rows=1).collect()
    assert [r.decision for r in first] == ["trigger_actual"]
    assert jobs.decide_and_retrain(store, AS_OF, f"{store.root}/work", hours=1e5, min_rows=1).collect() == first
    assert {name: store.read(name).count() - n for name, n in before.items()} == {"retraining_decisions": 1, "model_metrics": 1}


def test_export_training_sets_counts(spark, sf0001):
    store = fresh(spark, sf0001)
    report, paths = jobs.export_training_sets(store, f"{store.root}/sets")
    counts = {r.set_name: r.row_count for r in report.collect()}
    assert counts["combined"] == counts["train"] + counts["buffer"]
    back = spark.read.parquet(paths["train"])
    assert back.columns == schemas.RATING_COLS and back.count() == counts["train"]


def test_stream_ingest_equals_batch_and_survives_restart(spark, sf0001):
    store = fresh(spark, sf0001, "stream")
    source = streams.file_glob(f"{sf0001}/incoming_ratings.parquet")
    checkpoint = f"{store.root}/_ckpt"
    streams.stream_ingest(spark, source, store, checkpoint)
    once = bag(streams.ingested_rows(store).drop("ingested_at"))
    streams.stream_ingest(spark, source, store, checkpoint)
    assert bag(streams.ingested_rows(store).drop("ingested_at")) == once
    batch = fresh(spark, sf0001, "batch")
    expected = []
    for n in (4, 9, 10):
        expected += bag(jobs.ingest_batch(batch, n, AS_OF).rows.drop("ingested_at"))
    assert once == sorted(expected)


def test_stream_drift_equals_batch(spark, sf001):
    streamed = runs.stream_drift(spark, sf001)
    batch = queries.drift_alert_rows(spark, sf001).select(*streamed.columns)
    assert bag(streamed) == bag(batch)


def test_stream_score_equals_batch(spark, sf001):
    assert bag(runs.stream_score(spark, sf001)) == bag(runs.score_batch(spark, sf001))


def test_genre_pca_invariants(spark, sf0001):
    movies = spark.read.parquet(f"{sf0001}/raw_movies.parquet")
    hot = np.array([r.genre_flags for r in features.genre_multi_hot(movies).orderBy("movieId").collect()],
                   dtype=float)
    comps = features.genre_components(movies, 10)
    assert np.allclose(comps.T @ comps, np.eye(comps.shape[1]), atol=1e-8)
    centred = hot - hot.mean(axis=0)
    vals, vecs = np.linalg.eigh(centred.T @ centred)
    top = vecs[:, np.argsort(vals)[::-1][:comps.shape[1]]]
    for j in range(comps.shape[1]):
        assert min(np.abs(top[:, j] - comps[:, j]).max(), np.abs(top[:, j] + comps[:, j]).max()) < 1e-6
    pca = np.array([r.pca_features for r in features.genre_pca(movies, 10).orderBy("movieId").collect()])
    assert np.allclose(pca.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(pca, centred @ comps, atol=1e-8)


def test_approx_overview_within_five_percent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_ratings.parquet")
    exact = profiles.dataset_overview(raw).first()
    approx = profiles.approx_dataset_overview(raw).first()
    assert approx.n_ratings == exact.n_ratings
    assert approx.mean_rating == pytest.approx(exact.mean_rating, rel=1e-9)
    for col in ("n_users", "n_movies", "n_pairs"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col]


def test_stream_drift_restart_adds_nothing(spark, sf001):
    store = fresh(spark, sf001, "drift_restart")
    baseline = store.read("ratings").filter("data_split = 'train'")
    source = streams.file_glob(f"{sf001}/ratings_buffer.parquet")
    checkpoint = f"{store.root}/_ckpt"
    before = store.read("drift_alerts").count()
    streams.stream_drift(spark, source, baseline, store, checkpoint)
    after_first = store.read("drift_alerts").count()
    assert after_first == before + 3
    streams.stream_drift(spark, source, baseline, store, checkpoint)
    assert store.read("drift_alerts").count() == after_first
    assert streams.last_checks(store).count() == 3


def test_stream_score_restart_writes_nothing_twice(spark, sf001):
    store = fresh(spark, sf001, "score_restart")
    source = streams.file_glob(f"{sf001}/ratings_buffer.parquet")
    checkpoint = f"{store.root}/_ckpt"
    ids = ["batch_w6", "batch_w7", "batch_w8"]
    streams.stream_score(spark, source, store.read("score_replies"), store, checkpoint, ids)
    once = bag(streams.batch_metrics(store))
    buffer_once = bag(store.read("ratings_buffer"))
    streams.stream_score(spark, source, store.read("score_replies"), store, checkpoint, ids)
    assert bag(streams.batch_metrics(store)) == once
    assert bag(store.read("ratings_buffer")) == buffer_once


def test_promotion_starts_new_stream_generation(spark, sf0001):
    store = fresh(spark, sf0001, "generation")
    before = streams.checkpoint_for(store, f"{store.root}/ckpt", "drift")
    jobs.promote_buffer(store, AS_OF)
    after = streams.checkpoint_for(store, f"{store.root}/ckpt", "drift")
    assert before.endswith("drift-initial") and after != before
    jobs.promote_buffer(store, AS_OF)
    assert store.read("promotions").count() == 1


def test_archive_cutoff_is_strict(spark, tmp_path):
    store = Store(spark, str(tmp_path / "wh"))
    cutoff = AS_OF - dt.timedelta(days=30)
    store.replace("drift_alerts", spark.createDataFrame(
        [(1, cutoff - dt.timedelta(seconds=1), "rating_mean", 0.1, 0.1, False, "n"),
         (2, cutoff, "rating_mean", 0.1, 0.1, False, "n")], schemas.DRIFT_ALERTS))
    assert [r.id for r in jobs.archive_alerts(store, AS_OF, 30).collect()] == [1]
    assert [r.id for r in store.read("drift_alerts").collect()] == [2]
