"""Scoring a batch: predictions from the scorer's replies, errors and degradation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingwatch.functions import clean_value, is_valid

# Errors the deployed model is expected to reach, and the tolerated excess.
EXPECTED_MAE = 0.79
EXPECTED_RMSE = 1.02
TOLERANCE = 0.10


def reply_predictions(replies: DataFrame, batch_ids: str | list[str]) -> DataFrame:
    """(batch_id, userId, movieId, prediction): the largest valid reply per pair of each batch."""
    ids = [batch_ids] if isinstance(batch_ids, str) else list(batch_ids)
    return (replies.filter(F.col("batch_id").isin(ids))
            .groupBy("batch_id", F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"))
            .agg(F.max(clean_value("rating")).alias("prediction"))
            .filter(F.col("prediction").isNotNull()))


def attach_predictions(buffer: DataFrame, replies: DataFrame, batch_id: str = "batch_w6") -> DataFrame:
    """Each buffer row of the batch with its pair's prediction (null if none) and actual rating."""
    rows = buffer.filter(F.col("batch_id") == batch_id)
    preds = reply_predictions(replies, batch_id)
    return rows.join(preds, ["batch_id", "userId", "movieId"], "left").select(
        "userId", "movieId", F.col("prediction").alias("predicted_rating"),
        F.col("rating").alias("actual_rating"))


def apply_predictions(batch_rows: DataFrame, replies: DataFrame, batch_ids: str | list[str]) -> DataFrame:
    """Buffer rows of the batches with predicted_rating replaced where a prediction exists.

    Adds ``_updated`` (true where a prediction was applied), ``_changed``
    (true where it differs from the stored one) and ``_reply`` (the reply's
    prediction alone, null without one) for measuring.
    """
    preds = reply_predictions(replies, batch_ids)
    cols = batch_rows.columns
    joined = batch_rows.join(preds, ["batch_id", "userId", "movieId"], "left")
    return joined.select(*[F.coalesce(F.col("prediction"), F.col("predicted_rating")).alias(c)
                           if c == "predicted_rating" else F.col(c) for c in cols],
                         F.col("prediction").isNotNull().alias("_updated"),
                         (F.col("prediction").isNotNull() & ~F.col("prediction").eqNullSafe(F.col("predicted_rating"))).alias("_changed"),
                         F.col("prediction").alias("_reply"))


def prediction_errors(scored: DataFrame, by: list[str] | None = None,
                      predicted: str = "predicted_rating", actual: str = "rating") -> DataFrame:
    """Rows, scored rows, missing, MAE and RMSE (null when nothing is scored)."""
    by = list(by or [])
    ok = is_valid(predicted) & is_valid(actual)
    e = F.when(ok, F.col(predicted) - F.col(actual))
    grouped = scored.groupBy(*by) if by else scored
    out = grouped.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(ok).alias("n_scored"),
                      F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))
    out = out.select(*by, "n_rows", "n_scored", (F.col("n_rows") - F.col("n_scored")).alias("n_missing"),
                     "mae", "rmse")
    return out.orderBy(*by) if by else out


def model_degradation(errors: DataFrame, expected_mae: float = EXPECTED_MAE,
                      expected_rmse: float = EXPECTED_RMSE, tol: float = TOLERANCE,
                      keep: list[str] | None = None) -> DataFrame:
    """Percent change against expected errors; degraded when either exceeds expected x (1 + tol)."""
    keep = keep if keep is not None else ["batch_id"]
    mae_limit = float(expected_mae) * (1.0 + float(tol))
    rmse_limit = float(expected_rmse) * (1.0 + float(tol))
    mae_bad = F.coalesce(F.col("mae") > mae_limit, F.lit(False))
    rmse_bad = F.coalesce(F.col("rmse") > rmse_limit, F.lit(False))
    return errors.select(
        *keep, "mae", "rmse",
        ((F.col("mae") / float(expected_mae) - 1) * 100).alias("mae_change_pct"),
        ((F.col("rmse") / float(expected_rmse) - 1) * 100).alias("rmse_change_pct"),
        mae_bad.alias("mae_degraded"), rmse_bad.alias("rmse_degraded"),
        (mae_bad | rmse_bad).alias("degraded"))


def score_batch(buffer: DataFrame, replies: DataFrame, batch_ids: list[str],
                expected_mae: float = EXPECTED_MAE, expected_rmse: float = EXPECTED_RMSE,
                tol: float = TOLERANCE) -> DataFrame:
    """Per batch: rows, scored, missing, MAE, RMSE, change percents and the degradation flag.

    All batches are scored in one pass: the replies are reduced to one
    prediction per (batch, user, movie) and joined on that key.  Stored
    predictions are ignored; only the replies count.
    """
    preds = reply_predictions(replies, batch_ids).withColumnRenamed("prediction", "_reply")
    rows = (buffer.filter(F.col("batch_id").isin(batch_ids)).select("batch_id", "userId", "movieId", "rating")
            .join(preds, ["batch_id", "userId", "movieId"], "left"))
    return batch_metrics(rows, batch_ids, expected_mae, expected_rmse, tol)


def batch_metrics(rows: DataFrame, batch_ids: list[str], expected_mae: float = EXPECTED_MAE,
                  expected_rmse: float = EXPECTED_RMSE, tol: float = TOLERANCE) -> DataFrame:
    """Metrics of rows carrying the reply's prediction in ``_reply``: one row per asked batch, with zero counts if it has no rows."""
    asked = rows.sparkSession.createDataFrame([(b,) for b in sorted(set(batch_ids))], "batch_id string")
    errors = (asked.join(prediction_errors(rows, ["batch_id"], predicted="_reply"), "batch_id", "left")
              .fillna(0, ["n_rows", "n_scored", "n_missing"]))
    degr = model_degradation(errors, expected_mae, expected_rmse, tol,
                             keep=["batch_id", "n_rows", "n_scored", "n_missing"])
    return degr.select("batch_id", "n_rows", "n_scored", "n_missing", "mae", "rmse",
                       "mae_change_pct", "rmse_change_pct", "degraded").orderBy("batch_id")


def score_with(pairs: DataFrame, fn: Callable[[pd.DataFrame], pd.Series | list],
               user_col: str = "userId", movie_col: str = "movieId", features: Sequence[str] = ()) -> DataFrame:
    """Run a caller's batch scorer over (user_id, movie_id) pairs, one call per Arrow batch.

    ``fn`` receives a pandas DataFrame with columns user_id, movie_id and
    those named in ``features``, and returns one rating per row.  A batch whose call fails, or returns the
    wrong number of ratings, yields null ratings for its rows.
    """
    def run(batches):
        for pdf in batches:
            req = pdf[["user_id", "movie_id"]].copy()
            try:
                out = pd.Series(fn(pdf), dtype="float64").reset_index(drop=True)
                if len(out) != len(req):
                    raise ValueError("scorer returned a different number of ratings")
            except Exception:
                out = pd.Series([None] * len(req), dtype="float64")
            yield req.assign(rating=out.to_numpy())

    return (pairs.select(F.col(user_col).alias("user_id"), F.col(movie_col).alias("movie_id"), *features)
            .mapInPandas(run, "user_id long, movie_id long, rating double"))


def with_movie_mean(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``movie_mean``: the movie's mean train rating, or the overall mean for movies without one."""
    valid = train.filter(is_valid("rating"))
    means = valid.groupBy("movieId").agg(F.avg("rating").alias("_mean"))
    return (pairs.join(means, "movieId", "left").crossJoin(valid.agg(F.avg("rating").alias("_overall")))
            .withColumn("movie_mean", F.coalesce("_mean", "_overall")).drop("_mean", "_overall"))
