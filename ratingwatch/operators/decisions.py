"""Retraining criteria and the rows that log a decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingwatch.functions import as_of_literal, fmt_thousands

LOOKBACK_HOURS = 168
MIN_ALERTS = 1
MIN_ROWS = 50_000

RETRAIN_NEEDED = "🚨 RETRAINING NEEDED"
NO_ACTION_REQUIRED = "✅ NO ACTION REQUIRED"


def in_window(col: str, as_of, hours: float) -> F.Column:
    """as_of - hours < col <= as_of."""
    end = as_of_literal(as_of)
    start = F.timestamp_add("SECOND", F.lit(-int(round(hours * 3600))), end)
    return (F.col(col) > start) & (F.col(col) <= end)


def retraining_decision(alerts: DataFrame, buffer: DataFrame, as_of, hours: float = LOOKBACK_HOURS,
                        min_alerts: int = MIN_ALERTS, min_rows: int = MIN_ROWS) -> DataFrame:
    """Recent checks exist, enough of them fired, and the buffer is big enough."""
    recent = alerts.filter(in_window("alert_date", as_of, hours)).agg(
        F.count(F.lit(1)).alias("recent_checks"),
        F.count_if(F.col("alert_triggered")).alias("triggered_alerts"))
    size = buffer.agg(F.count(F.lit(1)).alias("buffer_rows"))
    out = recent.crossJoin(size)
    return out.select(
        "recent_checks", "triggered_alerts", "buffer_rows",
        (F.col("recent_checks") > 0).alias("has_recent_checks"),
        (F.col("triggered_alerts") >= min_alerts).alias("enough_alerts"),
        (F.col("buffer_rows") >= min_rows).alias("enough_rows"),
    ).withColumn("retrain", F.col("has_recent_checks") & F.col("enough_alerts") & F.col("enough_rows")) \
        .withColumn("rows_short", F.greatest(F.lit(0), F.lit(min_rows) - F.col("buffer_rows")).cast("long"))


def decision_row(decision: DataFrame, alerts: DataFrame, log: DataFrame, as_of, success: bool = True,
                 hours: float = LOOKBACK_HOURS) -> DataFrame:
    """The decision-log row for a decision and, when retraining, its outcome.

    The logged score is that of the newest fired alert in the window (latest
    alert_date, then highest id), not the highest score.
    """
    newest = (alerts.filter(in_window("alert_date", as_of, hours) & F.col("alert_triggered"))
              .agg(F.max_by(F.struct("drift_score", "feature_name"), F.struct("alert_date", "id"))
                   .alias("a")))
    next_id = log.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id"))
    feature = F.coalesce(F.col("a.feature_name"), F.lit("unknown"))
    outcome = "successful" if success else "failed"
    retrain = F.col("retrain")
    return decision.crossJoin(newest).crossJoin(next_id).select(
        F.col("id").cast("long").alias("id"), as_of_literal(as_of).alias("decision_date"),
        F.when(retrain, F.lit("trigger_actual" if success else "trigger_failed"))
        .otherwise("no_action").alias("decision"),
        F.when(retrain, "drift_detected").otherwise("criteria_not_met").alias("reason"),
        F.col("buffer_rows").cast("long").alias("buffer_size"),
        F.when(retrain, F.coalesce(F.col("a.drift_score"), F.lit(0.0))).alias("drift_score"),
        F.when(retrain, F.concat(F.lit(f"Actual retraining {outcome}. Feature: "), feature))
        .otherwise(F.concat(F.lit("No retraining needed. Triggered alerts: "),
                            F.col("triggered_alerts").cast("string"), F.lit(", Buffer: "),
                            fmt_thousands("buffer_rows"))).alias("notes"))


def retraining_flag(alerts: DataFrame, as_of, hours: float = 24) -> DataFrame:
    fired = alerts.filter(in_window("alert_date", as_of, hours) & F.col("alert_triggered")) \
        .agg(F.count(F.lit(1)).alias("fired"))
    return fired.withColumn("recommendation", F.when(F.col("fired") > 0, RETRAIN_NEEDED)
                            .otherwise(NO_ACTION_REQUIRED))


def audit_decisions(decisions: DataFrame, alerts: DataFrame, hours: int = LOOKBACK_HOURS, min_alerts: int = MIN_ALERTS,
                    min_rows: int = MIN_ROWS) -> DataFrame:
    """Hold every logged decision against the drift checks of the ``hours`` up to it: correct, missed or unneeded.

    Both logs meet day by day: a decision looks up the days that its window
    touches, so a range of times needs no comparison of all with all.
    """
    day = F.expr("interval 1 day")
    opens = F.col("decision_date") - F.expr(f"interval {int(hours)} hours")
    windows = decisions.select("id", "decision_date", opens.alias("opens")).withColumn(
        "day", F.explode(F.sequence(F.to_date("opens"), F.to_date("decision_date"), day)))
    checks = alerts.select(F.col("id").alias("alert_id"), "alert_date", "drift_score", F.coalesce("alert_triggered", F.lit(False)).alias("fired"),
                           F.to_date("alert_date").alias("day"))
    seen = (windows.join(checks, "day").filter("alert_date > opens and alert_date <= decision_date").groupBy("id")
            .agg(F.count("*").alias("recent_checks"), F.count_if("fired").alias("triggered_alerts"),
                 F.max(F.when(F.col("fired"), F.struct("alert_date", "alert_id", "drift_score"))).alias("newest")))
    rows = decisions.join(seen, "id", "left").fillna(0, ["recent_checks", "triggered_alerts"])
    should = (F.col("triggered_alerts") >= min_alerts) & F.coalesce(F.col("buffer_size") >= min_rows, F.lit(False))
    did = F.coalesce(F.lower("decision").contains("trigger"), F.lit(False))
    return rows.select(
        "id", "decision_date", "decision", "buffer_size", "recent_checks", "triggered_alerts", should.alias("should_retrain"), did.alias("did_retrain"),
        F.when(should, F.col("newest.drift_score")).alias("expected_score"),
        F.when(should == did, "correct").when(should, "missed").otherwise("unneeded").alias("verdict"))
