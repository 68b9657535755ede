"""Read-only queries over a folder of tables, one function per query.

Each function takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet
table per name (``ratings.parquet``, ``ratings_buffer.parquet``, ...).  The
functions read what they need under the declared schemas, apply the
operator with its standard parameters and return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingwatch.operators import (decisions, drift, drift_study, features, history, ingest, logs, ordering, profiles,
                                   quality, scoring, shares)
from ratingwatch.session import apply_settings
from ratingwatch.sources.store import Store

# Fixed "now" of the monitoring runs: the end of the week the drift
# checks are read back for.  Jobs take it as a parameter; these queries use
# it so that their results repeat.
AS_OF = _dt.datetime(2024, 7, 25, 0, 0, 0)
# Fixed "now" for questions about the load log (a week after the last load).
LOAD_AS_OF = _dt.datetime(2024, 6, 5, 0, 0, 0)

MONITORED_TABLES = ["raw_ratings", "raw_movies", "ratings", "ratings_buffer", "incoming_ratings",
                    "score_replies", "ingestion_metadata", "drift_alerts", "retraining_decisions",
                    "model_metrics"]


def tables(spark: SparkSession, data_dir: str) -> Store:
    apply_settings(spark)
    return Store(spark, data_dir)


def _train(t: Store) -> DataFrame:
    return t.read("ratings").filter(F.col("data_split") == "train")


# ---- statistics ---------------------------------------------------------

def rating_profile(spark, data_dir):
    t = tables(spark, data_dir)
    return profiles.rating_profile(_train(t), t.read("ratings_buffer"))


def rating_distribution(spark, data_dir):
    return profiles.rating_distribution(tables(spark, data_dir).read("ratings_buffer"))


def split_counts(spark, data_dir):
    return profiles.split_counts(tables(spark, data_dir).read("ratings"))


def split_stats(spark, data_dir):
    return profiles.split_stats(tables(spark, data_dir).read("ratings"))


def buffer_status(spark, data_dir):
    return profiles.buffer_status(tables(spark, data_dir).read("ratings_buffer"))


def verify_batch(spark, data_dir):
    t = tables(spark, data_dir)
    return profiles.verify_batch(t.read("ratings_buffer"), t.read("ingestion_metadata"))


def batch_stats(spark, data_dir):
    return profiles.batch_stats(tables(spark, data_dir).read("ratings_buffer"))


def batch_profile(spark, data_dir):
    return profiles.batch_profile(tables(spark, data_dir).read("ratings_buffer"), "batch_w7")


def system_stats(spark, data_dir):
    t = tables(spark, data_dir)
    return profiles.system_stats(t.read("ratings"), t.read("ratings_buffer"))


def alert_summary(spark, data_dir):
    return profiles.alert_summary(tables(spark, data_dir).read("drift_alerts"))


def daily_drift_trend(spark, data_dir):
    return profiles.daily_drift_trend(tables(spark, data_dir).read("drift_alerts"))


def decision_summary(spark, data_dir):
    return profiles.decision_summary(tables(spark, data_dir).read("retraining_decisions"))


def total_ingested(spark, data_dir):
    return profiles.total_ingested(tables(spark, data_dir).read("ingestion_metadata"))


def genre_counts(spark, data_dir):
    return profiles.genre_counts(tables(spark, data_dir).read("raw_movies"), 10)


def dataset_overview(spark, data_dir):
    return profiles.dataset_overview(tables(spark, data_dir).read("raw_ratings"))


def approx_dataset_overview(spark, data_dir):
    return profiles.approx_dataset_overview(tables(spark, data_dir).read("raw_ratings"))


def activity_distribution(spark, data_dir):
    return profiles.activity_distribution(tables(spark, data_dir).read("raw_ratings"))


def ratings_over_time(spark, data_dir):
    return profiles.ratings_over_time(tables(spark, data_dir).read("raw_ratings"))


def table_counts(spark, data_dir):
    t = tables(spark, data_dir)
    return profiles.table_counts({name: t.read(name) for name in MONITORED_TABLES})


def data_freshness(spark, data_dir):
    return profiles.data_freshness(tables(spark, data_dir).read("ratings_buffer"), AS_OF)


def system_status(spark, data_dir):
    return profiles.system_status(tables(spark, data_dir).read("drift_alerts"))


def latest_batch(spark, data_dir):
    return profiles.latest_batch(tables(spark, data_dir).read("ratings_buffer"))


# ---- drift --------------------------------------------------------------

def ks_two_sample(spark, data_dir):
    t = tables(spark, data_dir)
    return drift.ks_two_sample(_train(t), t.read("ratings_buffer"))


def mean_shift(spark, data_dir):
    t = tables(spark, data_dir)
    return drift.mean_shift(_train(t), t.read("ratings_buffer"))


def std_shift(spark, data_dir):
    t = tables(spark, data_dir)
    return drift.std_shift(_train(t), t.read("ratings_buffer"))


def drift_report(spark, data_dir):
    t = tables(spark, data_dir)
    return drift.drift_report(_train(t), t.read("ratings_buffer"))


def drift_alert_rows(spark, data_dir):
    t = tables(spark, data_dir)
    report = drift.drift_report(_train(t), t.read("ratings_buffer"), keep_moments=True)
    return drift.drift_alert_rows(report, t.read("drift_alerts"), AS_OF)


def drift_by_batch(spark, data_dir):
    t = tables(spark, data_dir)
    return drift.drift_by_batch(_train(t), t.read("ratings_buffer"), cumulative=True)


def drift_by_genre(spark, data_dir, min_count: int = 1_000):
    """The drift report per genre; ratings are pre-counted per (movie, value) before the genre join."""
    t = tables(spark, data_dir)
    movie_genres = (profiles.genre_entries(t.read("raw_movies")).distinct())
    train = _train(t).select("movieId", "rating")
    current = t.read("ratings_buffer").select("movieId", "rating")
    hist = (drift.value_histogram(train, current, "rating", ["movieId"])
            .join(movie_genres, "movieId")
            .groupBy("genre", "value").agg(F.sum("nb").alias("nb"), F.sum("nc").alias("nc")))
    stats = drift.histogram_statistics(hist, ["genre"])
    # Genres whose movies have no ratings on either side still get a row.
    every = movie_genres.select("genre").distinct()
    stats = every.join(stats, "genre", "left").fillna(0, ["rows_b", "rows_c", "n_b", "n_c"])
    report = drift.report_from_statistics(stats, ["genre"], min_count)
    return report.select("genre", "n_baseline", "n_current", "status", "ks_statistic", "mean_change",
                         "std_change", "drift_detected").orderBy("genre")


def retraining_decision(spark, data_dir):
    t = tables(spark, data_dir)
    return decisions.retraining_decision(t.read("drift_alerts"), t.read("ratings_buffer"), AS_OF)


def decision_row(spark, data_dir):
    t = tables(spark, data_dir)
    alerts = t.read("drift_alerts")
    decision = decisions.retraining_decision(alerts, t.read("ratings_buffer"), AS_OF)
    return decisions.decision_row(decision, alerts, t.read("retraining_decisions"), AS_OF,
                                  success=True)


def retraining_flag(spark, data_dir):
    return decisions.retraining_flag(tables(spark, data_dir).read("drift_alerts"), AS_OF)


# ---- selections and logs ------------------------------------------------

def select_split(spark, data_dir):
    return shares.select_split(tables(spark, data_dir).read("ratings"), "train")


def select_batch(spark, data_dir):
    return shares.select_batch(tables(spark, data_dir).read("ratings_buffer"), "batch_w3")


def stamp_batch(spark, data_dir, n: int = 10):
    incoming = tables(spark, data_dir).read("incoming_ratings")
    return ingest.stamp_batch(ingest.batch_file(incoming, n), n, LOAD_AS_OF)


def next_batch(spark, data_dir):
    return ingest.next_batch(tables(spark, data_dir).read("ratings_buffer"), 8)


def recent_alerts(spark, data_dir):
    return logs.recent_alerts(tables(spark, data_dir).read("drift_alerts"), AS_OF)


def filter_alerts(spark, data_dir):
    return logs.filter_alerts(tables(spark, data_dir).read("drift_alerts"))


def recent_ingestions(spark, data_dir):
    return logs.recent_ingestions(tables(spark, data_dir).read("ingestion_metadata"), LOAD_AS_OF)


def latest_per_feature(spark, data_dir):
    return logs.latest_per_feature(tables(spark, data_dir).read("drift_alerts"))


def latest_alerts(spark, data_dir):
    return logs.latest_alerts(tables(spark, data_dir).read("drift_alerts"), 5)


def recent_decisions(spark, data_dir):
    return logs.recent_decisions(tables(spark, data_dir).read("retraining_decisions"), 5)


def ingestion_history(spark, data_dir):
    return logs.ingestion_history(tables(spark, data_dir).read("ingestion_metadata"))


def best_model(spark, data_dir):
    return logs.best_model(tables(spark, data_dir).read("model_metrics"))


def drift_series(spark, data_dir):
    return logs.drift_series(tables(spark, data_dir).read("drift_alerts"))


def model_metric_deltas(spark, data_dir):
    return logs.model_metric_deltas(tables(spark, data_dir).read("model_metrics"))


def ingestion_rate(spark, data_dir):
    return logs.ingestion_rate(tables(spark, data_dir).read("ingestion_metadata"))


def format_decision_log(spark, data_dir):
    return logs.format_decision_log(tables(spark, data_dir).read("retraining_decisions"))


def format_batch_stats(spark, data_dir):
    return logs.format_batch_stats(profiles.batch_stats(tables(spark, data_dir).read("ratings_buffer")))


# ---- preparation and quality --------------------------------------------

def clean_ratings(spark, data_dir):
    return quality.clean_ratings(tables(spark, data_dir).read("raw_ratings"))


def filter_low_activity(spark, data_dir):
    raw = tables(spark, data_dir).read("raw_ratings")
    return quality.filter_low_activity(quality.clean_ratings(raw), 20, 5)


def most_recent_n(spark, data_dir):
    return ordering.most_recent_n(tables(spark, data_dir).read("raw_ratings"), 1_000_000)


def temporal_split(spark, data_dir):
    return ordering.temporal_split(tables(spark, data_dir).read("raw_ratings"), 0.7)


def null_counts(spark, data_dir):
    return quality.null_counts(tables(spark, data_dir).read("ratings"))


def range_check(spark, data_dir):
    return quality.range_check(tables(spark, data_dir).read("ratings_buffer"))


def duplicate_keys(spark, data_dir):
    return quality.duplicate_keys(tables(spark, data_dir).read("raw_ratings"))


def split_time_ranges(spark, data_dir):
    return quality.split_time_ranges(tables(spark, data_dir).read("ratings"))


def validate_schema(spark, data_dir):
    apply_settings(spark)
    ratings = spark.read.parquet(f"{data_dir}/ratings.parquet")
    return quality.validate_schema(ratings)


def sample_check(spark, data_dir):
    return quality.sample_check(tables(spark, data_dir).read("raw_ratings"), 1_000_000)


# ---- shares and comparisons ---------------------------------------------

def rating_share(spark, data_dir):
    return shares.rating_share(tables(spark, data_dir).read("ratings"))


def split_balance(spark, data_dir):
    return shares.split_balance(tables(spark, data_dir).read("ratings"))


def batch_share(spark, data_dir):
    return shares.batch_share(tables(spark, data_dir).read("ratings_buffer"))


def compare_distributions(spark, data_dir):
    t = tables(spark, data_dir)
    return shares.compare_distributions(_train(t), t.read("ratings_buffer"))


def distribution_by_source(spark, data_dir):
    t = tables(spark, data_dir)
    return shares.distribution_by_source(_train(t), t.read("ratings_buffer"))


def retraining_set(spark, data_dir):
    t = tables(spark, data_dir)
    return shares.retraining_set(t.read("ratings"), t.read("ratings_buffer"))


def popular_movies(spark, data_dir):
    t = tables(spark, data_dir)
    return shares.popular_movies(t.read("ratings"), t.read("raw_movies"), 10)


# ---- scoring ------------------------------------------------------------

def attach_predictions(spark, data_dir):
    t = tables(spark, data_dir)
    return scoring.attach_predictions(t.read("ratings_buffer"), t.read("score_replies"), "batch_w6")


def prediction_errors(spark, data_dir):
    return scoring.prediction_errors(tables(spark, data_dir).read("ratings_buffer"), ["batch_id"])


def model_degradation(spark, data_dir):
    errors = scoring.prediction_errors(tables(spark, data_dir).read("ratings_buffer"), ["batch_id"])
    return scoring.model_degradation(errors).orderBy("batch_id")


def score_with(spark, data_dir):
    """Score the buffer's distinct pairs with the mean train rating of their movies."""
    t = tables(spark, data_dir)
    pairs = t.read("ratings_buffer").select("userId", "movieId").distinct()
    return scoring.score_with(scoring.with_movie_mean(pairs, _train(t)), lambda rows: rows["movie_mean"], features=["movie_mean"])


# ---- features and the recommender ---------------------------------------

def genre_multi_hot(spark, data_dir):
    return features.genre_multi_hot(tables(spark, data_dir).read("raw_movies"))


def genre_pca(spark, data_dir):
    return features.genre_pca(tables(spark, data_dir).read("raw_movies"), 10)


def drift_check(spark, data_dir, min_count: int = 1_000):
    """The three drift-log rows of a check with a lowered size gate (for small samples)."""
    t = tables(spark, data_dir)
    report = drift.drift_report(_train(t), t.read("ratings_buffer"), min_count=min_count,
                                keep_moments=True)
    return drift.drift_alert_rows(report, t.read("drift_alerts"), AS_OF)


def drift_per_batch(spark, data_dir):
    """The drift report of each numbered batch on its own rows (not cumulative)."""
    t = tables(spark, data_dir)
    return drift.drift_by_batch(_train(t), t.read("ratings_buffer"), cumulative=False)


def most_active(spark, data_dir):
    """The user and the movie with the most rows in the raw export (lowest id on ties)."""
    raw = tables(spark, data_dir).read("raw_ratings")
    users = profiles.most_active(raw, "userId").select(F.lit("user").alias("entity"),
                                                       F.col("userId").alias("key"), "n_ratings")
    movies = profiles.most_active(raw, "movieId").select(F.lit("movie").alias("entity"),
                                                         F.col("movieId").alias("key"), "n_ratings")
    return users.unionByName(movies)


def incoming_preview(spark, data_dir):
    """What loading each arrived batch file would keep, stamp and set aside."""
    return ingest.incoming_preview(tables(spark, data_dir).read("incoming_ratings"))


def audience_trends(spark, data_dir):
    return profiles.audience_trends(tables(spark, data_dir).read("raw_ratings"))


def audit_decisions(spark, data_dir):
    t = tables(spark, data_dir)
    return decisions.audit_decisions(t.read("retraining_decisions"), t.read("drift_alerts"))


def drift_false_alarms(spark, data_dir):
    return drift_study.drift_false_alarms(_train(tables(spark, data_dir)))


def explain_drift(spark, data_dir):
    t = tables(spark, data_dir)
    return drift_study.explain_drift(_train(t), t.read("ratings_buffer"))


def behaviour_drift(spark, data_dir):
    t = tables(spark, data_dir)
    return drift_study.behaviour_drift(_train(t), t.read("ratings_buffer"), t.read("raw_movies"))


def training_features(spark, data_dir):
    t = tables(spark, data_dir)
    return history.training_features(t.read("ratings"), t.read("ratings_buffer"), t.read("raw_movies"))
