"""Declared schemas of every table the jobs read or write.

Integers are BIGINT, ratings and scores DOUBLE, event times Unix seconds
(BIGINT) and audit times TIMESTAMP_NTZ (UTC wall clock).
"""

from __future__ import annotations

from pyspark.sql import types as T

RATING_COLS = ["userId", "movieId", "rating", "timestamp"]

RAW_RATINGS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

RAW_MOVIES = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType(RAW_RATINGS.fields + [
    T.StructField("data_split", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

RATINGS_BUFFER = T.StructType(RAW_RATINGS.fields + [
    T.StructField("batch_id", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("predicted_rating", T.DoubleType()),
])

BATCH_FILE = T.StructType(RAW_RATINGS.fields + [
    T.StructField("batch_id", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

INCOMING_RATINGS = T.StructType(BATCH_FILE.fields + [
    T.StructField("file_name", T.StringType()),
])

SCORE_REPLIES = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])

INGESTION_METADATA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("ingestion_date", T.TimestampNTZType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("notes", T.StringType()),
])

MODEL_METRICS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("training_date", T.TimestampNTZType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("precision_at_10", T.DoubleType()),
    T.StructField("data_size", T.LongType()),
    T.StructField("notes", T.StringType()),
])

DRIFT_ALERTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("alert_date", T.TimestampNTZType()),
    T.StructField("feature_name", T.StringType()),
    T.StructField("drift_score", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("alert_triggered", T.BooleanType()),
    T.StructField("notes", T.StringType()),
])

RETRAINING_DECISIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("decision_date", T.TimestampNTZType()),
    T.StructField("decision", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("buffer_size", T.LongType()),
    T.StructField("drift_score", T.DoubleType()),
    T.StructField("notes", T.StringType()),
])

QUARANTINE = T.StructType(BATCH_FILE.fields + [
    T.StructField("file_name", T.StringType()),
])

BATCH_METRICS = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_scored", T.LongType()),
    T.StructField("n_missing", T.LongType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae_change_pct", T.DoubleType()),
    T.StructField("rmse_change_pct", T.DoubleType()),
    T.StructField("degraded", T.BooleanType()),
])

STREAM_CHECKS = T.StructType([T.StructField("epoch", T.LongType())] + DRIFT_ALERTS.fields)

STREAM_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
])

PROMOTIONS = T.StructType([
    T.StructField("load_tag", T.StringType()),
    T.StructField("promoted_at", T.TimestampNTZType()),
    T.StructField("n_rows", T.LongType()),
])

# Every table the store knows, by name.
TABLES: dict[str, T.StructType] = {
    "raw_ratings": RAW_RATINGS,
    "raw_movies": RAW_MOVIES,
    "ratings": RATINGS,
    "ratings_buffer": RATINGS_BUFFER,
    "incoming_ratings": INCOMING_RATINGS,
    "score_replies": SCORE_REPLIES,
    "ingestion_metadata": INGESTION_METADATA,
    "model_metrics": MODEL_METRICS,
    "drift_alerts": DRIFT_ALERTS,
    "drift_alerts_archive": DRIFT_ALERTS,
    "retraining_decisions": RETRAINING_DECISIONS,
    "movies": RAW_MOVIES,
    "quarantine": QUARANTINE,
    "batch_metrics": BATCH_METRICS,
    "stream_checks": STREAM_CHECKS,
    "stream_files": STREAM_FILES,
    "promotions": PROMOTIONS,
}

# The buffer and the four logs that init_tables creates when absent.
LOG_TABLES = ["ratings_buffer", "ingestion_metadata", "model_metrics", "drift_alerts",
              "retraining_decisions"]


def schema_of(name: str) -> T.StructType:
    return TABLES[name]
