"""Entry points of the jobs that write: each runs on a fresh store over a data folder.

``(spark, data_dir)`` functions like those in :mod:`ratingwatch.plans.queries`,
but the job's writes go to a new folder under the session's shared
checkpoint folder, layered over ``data_dir``, which is never modified.
Each returns the job's result read back from that store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingwatch.operators import logs, profiles, recommender, shares
from ratingwatch.plans import jobs
from ratingwatch.plans.queries import AS_OF, LOAD_AS_OF
from ratingwatch.session import apply_settings, new_work_dir
from ratingwatch.sources.store import Store

SCORED_BATCHES = ["batch_w6", "batch_w7", "batch_w8"]


def work_store(spark: SparkSession, data_dir: str, label: str) -> Store:
    apply_settings(spark)
    return Store(spark, new_work_dir(spark, label), base=data_dir)


def init_tables(spark, data_dir):
    return jobs.init_tables(work_store(spark, data_dir, "init_tables"))


def initial_load(spark, data_dir):
    store = work_store(spark, data_dir, "initial_load")
    return jobs.initial_load(store, store.read("raw_ratings"), store.read("raw_movies"), LOAD_AS_OF)


def slice_batches(spark, data_dir):
    store = work_store(spark, data_dir, "slice_batches")
    return jobs.write_slices(store.read("ratings"), f"{store.root}/slices", k=5)


def ingest_batch(spark, data_dir, n: int = 4):
    return jobs.ingest_batch(work_store(spark, data_dir, "ingest_batch"), n, LOAD_AS_OF).rows


def ingest_next_batch(spark, data_dir):
    return jobs.ingest_next_batch(work_store(spark, data_dir, "ingest_next_batch"), LOAD_AS_OF)[1]


def upsert_ingestion_log(spark, data_dir):
    return jobs.upsert_ingestion_log(work_store(spark, data_dir, "upsert_log"), LOAD_AS_OF)


def delete_batch(spark, data_dir, batch_id: str = "batch_w3"):
    return jobs.delete_batch(work_store(spark, data_dir, "delete_batch"), batch_id)


def score_batch(spark, data_dir):
    return jobs.score_batches(work_store(spark, data_dir, "score_batch"), SCORED_BATCHES).metrics


def write_back_predictions(spark, data_dir, batch_id: str = "batch_w6"):
    store = work_store(spark, data_dir, "write_back")
    jobs.score_batches(store, [batch_id])
    return store.read("ratings_buffer")


def monitor_drift(spark, data_dir):
    return jobs.monitor_drift(work_store(spark, data_dir, "monitor_drift"), AS_OF).alerts


def decide_and_retrain(spark, data_dir):
    store = work_store(spark, data_dir, "decide_and_retrain")
    return jobs.decide_and_retrain(store, AS_OF, f"{store.root}/run")


def export_training_sets(spark, data_dir):
    store = work_store(spark, data_dir, "export_sets")
    return jobs.export_training_sets(store, f"{store.root}/training_sets")[0]


def promote_buffer(spark, data_dir):
    return jobs.promote_buffer(work_store(spark, data_dir, "promote_buffer"), AS_OF)


def archive_alerts(spark, data_dir):
    return jobs.archive_alerts(work_store(spark, data_dir, "archive_alerts"), AS_OF, 30)


def export_alerts_csv(spark, data_dir):
    store = work_store(spark, data_dir, "export_alerts")
    return jobs.export_alerts_csv(store, f"{store.root}/exports", AS_OF)[0]


def evaluate_model(spark, data_dir):
    return jobs.evaluate_and_log(work_store(spark, data_dir, "evaluate_model"), "candidate", AS_OF)


def train_recommender(spark, data_dir):
    store = work_store(spark, data_dir, "train_recommender")
    _, summary = recommender.train_recommender(store.read("ratings"), store.read("ratings_buffer"),
                                               path=f"{store.root}/model")
    return summary


def dashboard_refresh(spark, data_dir):
    """The dashboard's five result sets as (result_set, payload JSON) rows, in one DataFrame."""
    apply_settings(spark)
    t = Store(spark, data_dir)
    ratings = t.read("ratings")
    buffer = t.read("ratings_buffer").select("userId", "movieId", "rating", "timestamp", "batch_id",
                                             "ingested_at")
    alerts, decisions = t.read("drift_alerts"), t.read("retraining_decisions")
    sets = {
        "system_overview": profiles.system_stats(ratings, buffer),
        "latest_alerts": logs.latest_alerts(alerts, 10),
        "batch_statistics": profiles.batch_stats(buffer),
        "latest_decisions": logs.recent_decisions(decisions, 5),
        "rating_counts_by_source": shares.distribution_by_source(
            ratings.filter(F.col("data_split") == "train"), buffer),
    }
    out: DataFrame | None = None
    for name, df in sets.items():
        rows = df.select(F.lit(name).alias("result_set"),
                         F.to_json(F.struct(*df.columns)).alias("payload"))
        out = rows if out is None else out.unionByName(rows)
    return out


def repair_buffer(spark, data_dir):
    return jobs.repair_buffer(work_store(spark, data_dir, "repair_buffer")).rows


def prepare_dataset(spark, data_dir):
    store = work_store(spark, data_dir, "prepare_dataset")
    return jobs.prepare_dataset(store.read("raw_ratings"), store.read("raw_movies"), f"{store.root}/prepared")[0]


def compare_models(spark, data_dir):
    store = work_store(spark, data_dir, "compare_models")
    return recommender.compare_models(store.read("ratings"), store.read("ratings_buffer"), f"{store.root}/model")


def tune_recommender(spark, data_dir):
    store = work_store(spark, data_dir, "tune_recommender")
    return recommender.tune_recommender(store.read("ratings"), f"{store.root}/model")


def weekly_simulation(spark, data_dir):
    """Replay the test split week by week in a store of its own, whose buffer and logs start empty."""
    ratings = work_store(spark, data_dir, "replay").read("ratings")
    return jobs.replay_weeks(ratings, Store(spark, new_work_dir(spark, "replay")), LOAD_AS_OF)


# ---- streams ------------------------------------------------------------

def stream_ingest(spark, data_dir):
    """Stream the arrived batch files into a fresh buffer store; the rows of every loaded batch."""
    from ratingwatch.streaming import jobs as streams
    store = work_store(spark, data_dir, "stream_ingest")
    source = streams.file_glob(f"{data_dir}/incoming_ratings.parquet")
    checkpoint = streams.checkpoint_for(store, f"{store.root}/_checkpoints", "ingest")
    streams.stream_ingest(spark, source, store, checkpoint)
    return streams.ingested_rows(store)


def stream_drift(spark, data_dir):
    """Stream the buffer through the running drift check; the check rows of the last trigger."""
    from ratingwatch.streaming import jobs as streams
    store = work_store(spark, data_dir, "stream_drift")
    baseline = store.read("ratings").filter(F.col("data_split") == "train")
    source = streams.file_glob(f"{data_dir}/ratings_buffer.parquet")
    checkpoint = streams.checkpoint_for(store, f"{store.root}/_checkpoints", "drift")
    streams.stream_drift(spark, source, baseline, store, checkpoint)
    return streams.last_checks(store)


def stream_score(spark, data_dir):
    """Stream the scored weeks of the buffer; per-batch errors and degradation."""
    from ratingwatch.streaming import jobs as streams
    store = work_store(spark, data_dir, "stream_score")
    source = streams.file_glob(f"{data_dir}/ratings_buffer.parquet")
    streams.stream_score(spark, source, store.read("score_replies"), store,
                         streams.checkpoint_for(store, f"{store.root}/_checkpoints", "score"), SCORED_BATCHES)
    return streams.batch_metrics(store)
