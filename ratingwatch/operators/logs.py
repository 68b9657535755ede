"""Queries and merges over the small audit logs: alerts, loads, decisions, models.

The logs grow by a few rows per run, so an ordered window over a whole log
is cheap; the per-feature and per-batch lookups still use grouped
aggregation so that they would scale with the log.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingwatch.functions import as_of_literal, batch_no, fmt_minute, fmt_thousands, is_valid
from ratingwatch.operators.drift import FEATURE_KS, FEATURE_MEAN, FEATURE_STD

ALL_FEATURES = [FEATURE_KS, FEATURE_MEAN, FEATURE_STD]


def _window(col: str, as_of, hours: float) -> F.Column:
    end = as_of_literal(as_of)
    start = F.timestamp_add("SECOND", F.lit(-int(round(hours * 3600))), end)
    return (F.col(col) > start) & (F.col(col) <= end)


def recent_alerts(alerts: DataFrame, as_of, hours: float = 168,
                  triggered_only: bool = False) -> DataFrame:
    """Checks with as_of - hours < alert_date <= as_of, newest first."""
    out = alerts.filter(_window("alert_date", as_of, hours))
    if triggered_only:
        out = out.filter(F.col("alert_triggered"))
    return out.orderBy(F.col("alert_date").desc(), F.col("id").desc())


def filter_alerts(alerts: DataFrame, features: list[str] | None = None, show_all: bool = False,
                  since: _dt.date | str | None = None) -> DataFrame:
    out = alerts.filter(F.col("feature_name").isin(features or ALL_FEATURES))
    if not show_all:
        out = out.filter(F.col("alert_triggered"))
    if since is not None:
        if isinstance(since, str):
            since = _dt.date.fromisoformat(since)
        start = _dt.datetime(since.year, since.month, since.day)
        out = out.filter(F.col("alert_date") >= as_of_literal(start))
    return out.orderBy(F.col("alert_date").desc(), F.col("id").desc())


def recent_ingestions(log: DataFrame, as_of, days: float = 7) -> DataFrame:
    return (log.filter(_window("ingestion_date", as_of, days * 24))
            .orderBy(F.col("ingestion_date").desc(), F.col("id").desc())
            .select("batch_id", "ingestion_date", "record_count", "status"))


def latest_per_feature(alerts: DataFrame) -> DataFrame:
    """The newest whole row of each feature (greatest alert_date, then id)."""
    cols = alerts.columns
    best = alerts.groupBy("feature_name").agg(
        F.max_by(F.struct(*cols), F.struct("alert_date", "id")).alias("r"))
    return best.select("r.*").orderBy("feature_name")


def _top(df: DataFrame, order: list, k: int | None) -> DataFrame:
    """The first k rows in ``order`` with a 1-based ``position``."""
    limited = df.orderBy(*order)
    if k is not None:
        limited = limited.limit(k)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return limited.select(pos.alias("position"), *df.columns).orderBy("position")


def latest_alerts(alerts: DataFrame, k: int | None = 5, triggered_only: bool = False) -> DataFrame:
    rows = alerts.filter(F.col("alert_triggered")) if triggered_only else alerts
    return _top(rows, [F.col("alert_date").desc(), F.col("id").desc()], k)


def recent_decisions(decisions: DataFrame, k: int | None = 5) -> DataFrame:
    return _top(decisions, [F.col("decision_date").desc(), F.col("id").desc()], k)


def ingestion_history(log: DataFrame, newest_first: bool = True) -> DataFrame:
    order = ([F.col("ingestion_date").desc(), F.col("id").desc()] if newest_first
             else [F.col("ingestion_date").asc(), F.col("id").asc()])
    rows = log.select("batch_id", "record_count", "status", "ingestion_date", "id")
    return _top(rows, order, None).drop("id")


def best_model(metrics: DataFrame) -> DataFrame:
    """The row with the smallest non-null RMSE, lowest id on ties; none without one."""
    return metrics.filter(is_valid("rmse")).orderBy("rmse", "id").limit(1)


def drift_series(alerts: DataFrame) -> DataFrame:
    return (alerts.select("id", "feature_name", "alert_date", F.to_date("alert_date").alias("day"),
                          "drift_score", "threshold", "alert_triggered")
            .orderBy("feature_name", "alert_date", "id"))


def model_metric_deltas(metrics: DataFrame) -> DataFrame:
    """RMSE change against the version trained just before (negative is better)."""
    prev = F.lag("rmse").over(Window.orderBy("training_date", "id"))
    return (metrics.select("id", "model_version", "training_date", "rmse",
                           prev.alias("previous_rmse"))
            .withColumn("delta", F.col("rmse") - F.col("previous_rmse"))
            .orderBy("training_date", "id"))


def ingestion_rate(log: DataFrame) -> DataFrame:
    """Records per second since the previous load (null for the first or zero elapsed)."""
    w = Window.orderBy("ingestion_date", "id")
    elapsed = F.timestamp_diff("MICROSECOND", F.lag("ingestion_date").over(w),
                               F.col("ingestion_date")) / 1e6
    return (log.select("batch_id", "ingestion_date", "record_count",
                       elapsed.cast("double").alias("elapsed_seconds"), "id")
            .withColumn("records_per_second",
                        F.when(F.col("elapsed_seconds") != 0,
                               F.col("record_count") / F.col("elapsed_seconds")))
            .orderBy("ingestion_date", "id").drop("id"))


def format_alert_log(alerts: DataFrame) -> DataFrame:
    """Alerts for people: minute-precision date, 4-place scores, ALERT or OK."""
    return alerts.select(
        "id", fmt_minute("alert_date").alias("alert_date"), "feature_name",
        F.bround("drift_score", 4).alias("drift_score"), F.bround("threshold", 4).alias("threshold"),
        F.when(F.col("alert_triggered"), "ALERT").otherwise("OK").alias("status"), "notes")


def format_decision_log(decisions: DataFrame) -> DataFrame:
    return (decisions.select(
        "id", fmt_minute("decision_date").alias("decision_date"), "decision", "reason",
        F.coalesce(fmt_thousands("buffer_size"), F.lit("N/A")).alias("buffer_size"),
        F.when(F.col("drift_score").isNotNull(), F.format_string("%.4f", F.col("drift_score")))
        .otherwise(F.lit("N/A")).alias("drift_score"),
        F.coalesce(F.col("drift_score"), F.lit(0.001)).alias("plot_score"), "notes")
        .orderBy("id"))


def format_batch_stats(stats: DataFrame) -> DataFrame:
    return stats.select(
        "batch_id", fmt_thousands("n_rows").alias("n_rows"),
        F.bround("mean", 2).alias("mean"), F.bround("std", 2).alias("std"),
        F.coalesce(fmt_minute("first_ingested_at"), F.lit("N/A")).alias("first_ingested_at"))


def next_ids(log: DataFrame, rows: DataFrame, order: list) -> DataFrame:
    """Give ``rows`` ids max(log.id) + 1, 2, ... in ``order`` (a few new rows per run)."""
    base = log.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    pos = F.row_number().over(Window.orderBy(*order))
    return rows.crossJoin(base).withColumn("id", (F.col("_base") + pos).cast("long")).drop("_base")


def upsert_ingestion_log(log: DataFrame, entries: DataFrame, as_of) -> DataFrame:
    """Merge load entries (batch_id, record_count, status) into the log by batch id.

    Known batches get the new count and status and ingestion_date = as_of,
    keeping id and notes; new batches get the next ids in batch-number order
    and a standard note.  Other rows stay as they are.
    """
    when = as_of_literal(as_of)
    e = entries.select("batch_id", F.col("record_count").alias("_count"),
                       F.col("status").alias("_status"), F.lit(True).alias("_entry"))
    merged = log.withColumn("_logged", F.lit(True)).join(e, "batch_id", "full")
    known = merged.filter(F.col("_logged").isNotNull()).select(
        "id", "batch_id",
        F.when(F.col("_entry").isNotNull(), when).otherwise(F.col("ingestion_date")).alias("ingestion_date"),
        F.when(F.col("_entry").isNotNull(), F.col("_count")).otherwise(F.col("record_count"))
        .cast("long").alias("record_count"),
        F.when(F.col("_entry").isNotNull(), F.col("_status")).otherwise(F.col("status")).alias("status"),
        "notes")
    fresh = merged.filter(F.col("_logged").isNull()).select(
        "batch_id", when.alias("ingestion_date"), F.col("_count").cast("long").alias("record_count"),
        F.col("_status").alias("status"),
        F.concat(F.lit("Weekly batch "), batch_no("batch_id").cast("string"),
                 F.lit(" ingested successfully")).alias("notes"))
    fresh = next_ids(log, fresh, [batch_no("batch_id").asc_nulls_last(), F.col("batch_id")])
    cols = ["id", "batch_id", "ingestion_date", "record_count", "status", "notes"]
    return known.select(cols).unionByName(fresh.select(cols)).orderBy("id")
