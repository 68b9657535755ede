"""Small hand-built cases for the operators, including null, NaN and repeated rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ratingwatch import schemas
from ratingwatch.operators import (decisions, drift, ingest, logs, ordering, profiles, quality,
                                   scoring, shares)

AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def ratings_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "rating double")


def test_drift_small_case(spark):
    b = ratings_df(spark, [1.0, 2.0, 3.0, 4.0, 5.0])
    c = ratings_df(spark, [3.0, 4.0, 5.0, 5.0])
    ks = drift.ks_two_sample(b, c).first()
    assert ks.ks_statistic == pytest.approx(0.4)
    assert drift.mean_shift(b, c).first().change == pytest.approx(0.416667, abs=1e-6)
    assert drift.std_shift(b, c).first().change == pytest.approx(0.394470, abs=1e-6)


def test_ks_ignores_null_and_nan_and_is_symmetric(spark):
    b = ratings_df(spark, [1.0, 2.0, None, float("nan"), 3.0])
    c = ratings_df(spark, [2.0, 2.0, 4.0])
    one = drift.ks_two_sample(b, c).first()
    two = drift.ks_two_sample(c, b).first()
    assert one.n_baseline == 3 and one.n_current == 3
    assert one.ks_statistic == pytest.approx(two.ks_statistic)
    same = drift.ks_two_sample(b, b).first()
    assert same.ks_statistic == 0.0 and same.p_value == 1.0 and not same.drift


def test_ks_empty_side(spark):
    b = ratings_df(spark, [1.0, 2.0])
    c = ratings_df(spark, [None])
    row = drift.ks_two_sample(b, c).first()
    assert row.ks_statistic is None and row.p_value is None and row.drift is False


def test_constant_baseline_gives_null_std_change(spark):
    b = ratings_df(spark, [3.0, 3.0, 3.0])
    c = ratings_df(spark, [1.0, 5.0])
    row = drift.std_shift(b, c).first()
    assert row.change is None and row.drift is False


def test_size_gate_is_inclusive(spark):
    b = ratings_df(spark, [1.0, 2.0, 3.0])
    nine = ratings_df(spark, [4.0] * 9)
    ten = ratings_df(spark, [4.0] * 10)
    assert drift.drift_report(b, nine, min_count=10).first().status == "insufficient_data"
    tested = drift.drift_report(b, ten, min_count=10).first()
    assert tested.status == "tested" and tested.drift_detected
    assert tested.causes.startswith("Distribution shift")


def test_alert_rows_continue_ids(spark):
    b = ratings_df(spark, [1.0, 2.0, 3.0, 4.0, 5.0])
    c = ratings_df(spark, [3.0, 4.0, 5.0, 5.0])
    report = drift.drift_report(b, c, min_count=1, keep_moments=True)
    existing = spark.createDataFrame([(7, AS_OF, "x", 0.1, 0.1, False, "n")], schemas.DRIFT_ALERTS)
    rows = drift.drift_alert_rows(report, existing, AS_OF).orderBy("id").collect()
    assert [r.id for r in rows] == [8, 9, 10]
    assert [r.feature_name for r in rows] == ["rating_distribution_ks", "rating_mean", "rating_std"]
    assert rows[1].notes == "Baseline: 3.000, New: 4.250"
    skipped = drift.drift_report(b, c, min_count=100, keep_moments=True)
    assert drift.drift_alert_rows(skipped, existing, AS_OF).count() == 0


def test_temporal_split_cut_is_floor_in_double(spark):
    rows = [(i, i, 3.0, 1000 + i) for i in range(90)]
    df = spark.createDataFrame(rows, schemas.RAW_RATINGS)
    split = ordering.temporal_split(df)
    assert split.filter("data_split = 'train'").count() == 62
    ten = ordering.temporal_split(df.limit(10))
    assert ten.filter("data_split = 'train'").count() == 7


def test_slice_batches_drops_remainder(spark):
    df = spark.createDataFrame([(i, i, 3.0, 100 + i) for i in range(13)], schemas.RAW_RATINGS)
    out = ordering.slice_batches(df, 5).groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [(r.batch_id, r["count"]) for r in out] == [(f"batch_w{i}", 2) for i in range(1, 6)]


def test_positions_do_not_depend_on_partitioning(spark):
    # Made-up rows with ties, nulls and repeats.
    rows = [(i % 7, i % 5, float(i % 3), (i * 37) % 11) for i in range(200)] + [(None, 1, None, 3)] * 3
    df = spark.createDataFrame(rows, schemas.RAW_RATINGS)
    a = ordering.with_positions(df, num_partitions=1).select("position", *ordering.TIME_ORDER)
    b = ordering.with_positions(df.repartition(16), num_partitions=13).select("position", *ordering.TIME_ORDER)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(r.position for r in a.collect()) == list(range(203))


def test_most_recent_n_exact(spark):
    rows = [(i, i, 3.0, i // 3) for i in range(300)] + [(1, 1, 1.0, None)]
    df = spark.createDataFrame(rows, schemas.RAW_RATINGS)
    out = ordering.most_recent_n(df, 10).collect()
    assert len(out) == 10 and min(r.timestamp for r in out) == 96


def test_next_batch_fills_gaps(spark):
    def buffer(ids):
        return spark.createDataFrame([(1, 1, 3.0, 1, b, None, None) for b in ids], schemas.RATINGS_BUFFER)
    assert ingest.next_batch(buffer(["batch_w1", "batch_w3", "batch_w5", None])).first().next_n == 2
    full = ingest.next_batch(buffer([f"batch_w{i}" for i in range(1, 9)])).first()
    assert full.next_n is None and full.batch_id is None


def test_stamp_batch_only_when_all_null(spark):
    rows = spark.createDataFrame([(1, 1, 3.0, 1, None, None), (2, 2, 4.0, 2, None, None)], schemas.BATCH_FILE)
    assert {r.batch_id for r in ingest.stamp_batch(rows, 7, AS_OF).collect()} == {"batch_w7"}
    mixed = spark.createDataFrame([(1, 1, 3.0, 1, None, None), (2, 2, 4.0, 2, "batch_w9", None)],
                                  schemas.BATCH_FILE)
    assert sorted(str(r.batch_id) for r in ingest.stamp_batch(mixed, 7, AS_OF).collect()) == ["None", "batch_w9"]


def test_stamped_sample_batch_has_five_columns(spark):
    sample = spark.createDataFrame([(1, 10, 4.0), (2, 20, 5.0), (3, 30, 3.5)],
                                   "userId long, movieId long, rating double")
    stamped = ingest.stamp_batch(sample.withColumn("timestamp", F.lit(None).cast("long"))
                                 .withColumn("batch_id", F.lit(None).cast("string")), 7, AS_OF)
    assert stamped.drop("timestamp").columns == ["userId", "movieId", "rating", "batch_id", "ingested_at"]


def test_prediction_errors_counts_missing(spark):
    df = spark.createDataFrame([(3.0, 4.0), (5.0, 5.0), (None, 3.5)], "predicted_rating double, rating double")
    row = scoring.prediction_errors(df).first()
    assert row.n_scored == 2 and row.n_missing == 1
    assert row.mae == pytest.approx(0.5) and row.rmse == pytest.approx(0.707107, abs=1e-6)


def test_degradation_flags(spark):
    errors = spark.createDataFrame([("a", 0.9, 1.0), ("b", None, None)], "batch_id string, mae double, rmse double")
    rows = {r.batch_id: r for r in scoring.model_degradation(errors).collect()}
    assert rows["a"].mae_degraded and not rows["a"].rmse_degraded and rows["a"].degraded
    assert rows["b"].degraded is False and rows["b"].mae_change_pct is None


def test_duplicate_replies_resolve_to_max_and_keep_row_count(spark):
    buffer = spark.createDataFrame([(1, 1, 3.0, 1, "batch_w6", None, None)] * 2 + [(2, 2, 4.0, 1, "batch_w6", None, None)],
                                   schemas.RATINGS_BUFFER)
    replies = spark.createDataFrame([("batch_w6", 1, 1, 3.5), ("batch_w6", 1, 1, 4.5), ("batch_w6", 1, 1, float("nan")),
                                     ("batch_w7", 2, 2, 1.0)], schemas.SCORE_REPLIES)
    out = scoring.attach_predictions(buffer, replies, "batch_w6").collect()
    assert len(out) == 3
    assert sorted(str(r.predicted_rating) for r in out) == ["4.5", "4.5", "None"]


def test_retraining_decision_scenarios(spark):
    def alerts(rows):
        return spark.createDataFrame(rows, schemas.DRIFT_ALERTS)

    def buffer(n):
        return spark.range(n).select(F.lit(1).cast("long").alias("userId"))

    recent = AS_OF - dt.timedelta(hours=1)
    fired = alerts([(1, recent, "rating_distribution_ks", 0.0975, 0.05, True, "n")])
    assert decisions.retraining_decision(fired, buffer(700_000), AS_OF).first().retrain
    assert not decisions.retraining_decision(fired, buffer(30_000), AS_OF).first().retrain
    quiet = alerts([(1, recent, "rating_mean", 0.01, 0.1, False, "n")])
    assert not decisions.retraining_decision(quiet, buffer(100_000), AS_OF).first().retrain
    none = decisions.retraining_decision(alerts([]), buffer(100_000), AS_OF).first()
    assert none.triggered_alerts == 0 and not none.retrain
    old = alerts([(1, AS_OF - dt.timedelta(hours=168), "rating_mean", 0.5, 0.1, True, "n")])
    assert not decisions.retraining_decision(old, buffer(100_000), AS_OF).first().retrain
    assert not decisions.retraining_decision(fired, buffer(49_999), AS_OF).first().retrain
    assert decisions.retraining_decision(fired, buffer(50_000), AS_OF).first().retrain


def test_decision_row_uses_newest_fired_alert(spark):
    t = AS_OF - dt.timedelta(hours=2)
    alerts = spark.createDataFrame([(1, t, "rating_distribution_ks", 0.3, 0.05, True, "n"),
                                    (2, t, "rating_mean", 0.2, 0.1, True, "n")], schemas.DRIFT_ALERTS)
    buffer = spark.range(60_000).select(F.lit(1).cast("long").alias("userId"))
    log = spark.createDataFrame([], schemas.RETRAINING_DECISIONS)
    d = decisions.retraining_decision(alerts, buffer, AS_OF)
    row = decisions.decision_row(d, alerts, log, AS_OF, success=False).first()
    assert row.id == 1 and row.decision == "trigger_failed" and row.drift_score == 0.2
    assert row.notes == "Actual retraining failed. Feature: rating_mean"


def test_data_freshness_units(spark):
    def age(seconds):
        buf = spark.createDataFrame([(AS_OF - dt.timedelta(seconds=seconds),)], "ingested_at timestamp_ntz")
        r = profiles.data_freshness(buf, AS_OF).first()
        return r.unit, r.amount
    assert age(3599) == ("minutes", 59)
    assert age(3600) == ("hours", 1)
    assert age(86400) == ("days", 1)
    empty = spark.createDataFrame([], "ingested_at timestamp_ntz")
    assert profiles.data_freshness(empty, AS_OF).first().unit == "no_data"


def test_best_model_skips_null(spark):
    m = spark.createDataFrame([(1, "a", AS_OF, None, None, None, 1, None), (2, "b", AS_OF, 0.9, None, None, 1, None),
                               (3, "c", AS_OF, 0.8, None, None, 1, None)], schemas.MODEL_METRICS)
    assert logs.best_model(m).first().id == 3
    deltas = [r.delta for r in logs.model_metric_deltas(m).collect()]
    assert deltas[0] is None and deltas[1] is None and deltas[2] == pytest.approx(-0.1)


def test_upsert_keeps_id_and_notes(spark):
    log = spark.createDataFrame([(4, "batch_w3", AS_OF, 10, "failed", "old note")], schemas.INGESTION_METADATA)
    entries = spark.createDataFrame([("batch_w3", 12, "completed"), ("batch_w10", 5, "completed"),
                                     ("batch_w9", 1, "completed")], "batch_id string, record_count long, status string")
    later = AS_OF + dt.timedelta(days=1)
    out = {r.batch_id: r for r in logs.upsert_ingestion_log(log, entries, later).collect()}
    assert out["batch_w3"].id == 4 and out["batch_w3"].notes == "old note" and out["batch_w3"].record_count == 12
    assert out["batch_w3"].ingestion_date == later
    assert out["batch_w9"].id == 5 and out["batch_w10"].id == 6
    assert out["batch_w10"].notes == "Weekly batch 10 ingested successfully"


def test_batch_order_is_numeric(spark):
    buf = spark.createDataFrame([(1, 1, 3.0, 1, b, None, None) for b in ["batch_w10", "batch_w9", "other", "batch_w2"]],
                                schemas.RATINGS_BUFFER)
    assert [r.batch_id for r in shares.batch_share(buf).collect()] == ["batch_w2", "batch_w9", "batch_w10", "other"]
    stats = logs.format_batch_stats(profiles.batch_stats(buf.union(buf.limit(0)))).collect()
    assert stats[0].n_rows == "1"


def test_format_half_even(spark):
    stats = spark.createDataFrame([("b", 1234567, 3.125, None, None)],
                                  "batch_id string, n_rows long, mean double, std double, first_ingested_at timestamp_ntz")
    row = logs.format_batch_stats(stats).first()
    assert row.n_rows == "1,234,567" and row.mean == 3.12 and row.std is None and row.first_ingested_at == "N/A"


def test_clean_ratings_rules(spark):
    # Made-up dirty rows: repeats, a second rating for one key, nulls, NaN, out of range, milliseconds.
    rows = [(1, 1, 3.0, 100), (1, 1, 3.0, 100), (1, 1, 4.5, 100), (2, 1, None, 5), (3, 1, float("nan"), 5),
            (4, 1, 5.5, 5), (5, 1, 0.0, 5), (6, 1, 3.3, 5), (7, 1, 3.0, 1_700_000_000_000), (None, 1, 3.0, 5)]
    out = quality.clean_ratings(spark.createDataFrame(rows, schemas.RAW_RATINGS)).collect()
    assert sorted((r.userId, r.rating) for r in out) == [(1, 4.5), (6, 3.3)]
    again = quality.clean_ratings(quality.clean_ratings(spark.createDataFrame(rows, schemas.RAW_RATINGS))
                                  .select(*schemas.RAW_RATINGS.fieldNames()))
    assert again.count() == 2


def test_filter_low_activity_counts_once(spark):
    rows = [(1, m, 3.0, m) for m in range(3)] + [(2, 0, 3.0, 9)]
    df = spark.createDataFrame(rows, schemas.RAW_RATINGS)
    out = quality.filter_low_activity(df, min_user=2, min_movie=2).collect()
    assert sorted((r.userId, r.movieId) for r in out) == [(1, 0)]


def test_score_with_failing_chunks_give_null(spark):
    pairs = spark.createDataFrame([(i, i) for i in range(50)], "userId long, movieId long")

    def flaky(req):
        if (req["movie_id"] % 2 == 0).all():
            raise RuntimeError("scorer unavailable")
        return req["movie_id"] * 0.1

    ok = scoring.score_with(pairs.repartition(1), lambda req: req["movie_id"] * 0.1).collect()
    assert len(ok) == 50 and all(math.isclose(r.rating, r.movie_id * 0.1) for r in ok)
    bad = scoring.score_with(pairs.filter("movieId % 2 = 0").repartition(1), flaky).collect()
    assert len(bad) == 25 and all(r.rating is None for r in bad)


def test_compare_distributions_drops_buffer_only_values(spark):
    base = ratings_df(spark, [1.0, 1.0, 2.0, None])
    buf = ratings_df(spark, [2.0, 5.0, float("nan")])
    out = {r.rating: (r.baseline_count, r.buffer_count, r.difference)
           for r in shares.compare_distributions(base, buf).collect()}
    assert out == {1.0: (2, 0, 2), 2.0: (1, 1, 0)}


def test_scale_settings_grow_with_input():
    from ratingwatch.session import scale_settings
    small = scale_settings(10 << 20, 8)
    big = scale_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_most_recent_n_cuts_real_data_like_sql(spark, sf001):
    import duck
    raw = spark.read.parquet(f"{sf001}/raw_ratings.parquet")
    got = ordering.most_recent_n(raw, 5000)
    cols, rows = duck.run_sql(sf001, """
        SELECT userId, movieId, rating, "timestamp" FROM raw_ratings WHERE "timestamp" IS NOT NULL
        ORDER BY "timestamp" DESC NULLS LAST, userId DESC NULLS LAST, movieId DESC NULLS LAST,
                 rating DESC NULLS LAST LIMIT 5000""")
    assert duck.diff(got.columns, got.collect(), cols, rows) is None


def test_newest_split_on_a_cut(spark):
    # Made-up rows over 40 days with repeats; keep the newest 25 and split them 0.7.
    rows = [(i % 9, i, 3.0, 86400 * (i // 3) + (i % 3)) for i in range(120)] + [(1, 1, 3.0, 86400 * 39)] * 4
    df = spark.createDataFrame(rows, schemas.RAW_RATINGS)
    out = ordering.newest_split(df, 25).collect()
    newest = sorted(rows, key=lambda r: (r[3], r[0], r[1], r[2]))[-25:]
    assert sorted(tuple(r)[:4] for r in out) == sorted(newest)
    train = sorted((r for r in out if r.data_split == "train"), key=lambda r: (r.timestamp, r.userId, r.movieId))
    assert len(train) == 17
    assert max((r.timestamp, r.userId, r.movieId) for r in train) <= min(
        (r.timestamp, r.userId, r.movieId) for r in out if r.data_split == "test")


def test_lookback_windows_are_strict_at_the_start(spark):
    on_edge = AS_OF - dt.timedelta(hours=168)
    alerts = spark.createDataFrame([(1, on_edge, "rating_mean", 0.2, 0.1, True, "n"),
                                    (2, on_edge + dt.timedelta(seconds=1), "rating_mean", 0.2, 0.1, True, "n"),
                                    (3, AS_OF, "rating_std", 0.01, 0.15, False, "n"),
                                    (4, AS_OF + dt.timedelta(seconds=1), "rating_std", 0.01, 0.15, False, "n")],
                                   schemas.DRIFT_ALERTS)
    assert [r.id for r in logs.recent_alerts(alerts, AS_OF).collect()] == [3, 2]
    assert [r.id for r in logs.recent_alerts(alerts, AS_OF, triggered_only=True).collect()] == [2]
    log = spark.createDataFrame([(1, "batch_w1", AS_OF - dt.timedelta(days=7), 5, "completed", None),
                                 (2, "batch_w2", AS_OF - dt.timedelta(days=6), 5, "failed", None)],
                                schemas.INGESTION_METADATA)
    assert [r.batch_id for r in logs.recent_ingestions(log, AS_OF).collect()] == ["batch_w2"]


def test_split_time_ranges_with_an_empty_split(spark):
    ratings = spark.createDataFrame([(1, 1, 3.0, 100, "train", AS_OF), (1, 2, 3.0, 200, None, AS_OF)],
                                    schemas.RATINGS)
    rows = {r.data_split: r for r in quality.split_time_ranges(ratings).collect()}
    assert rows["test"].n_rows == 0 and rows["test"].earliest is None
    assert rows["train"].latest == dt.datetime(1970, 1, 1, 0, 1, 40)
    assert not rows["train"].train_before_test and not rows["test"].train_before_test


def test_every_asked_batch_is_measured(spark):
    buffer = spark.createDataFrame([(1, 1, 4.0, 999, "batch_w1", AS_OF, None)], schemas.RATINGS_BUFFER)
    replies = spark.createDataFrame([("batch_w1", 1, 1, 3.5)], "batch_id string, user_id long, movie_id long, rating double")
    rows = [tuple(r)[:5] + (r.degraded,) for r in scoring.score_batch(buffer, replies, ["batch_w2", "batch_w1"]).collect()]
    assert rows == [("batch_w1", 1, 1, 0, 0.5, False), ("batch_w2", 0, 0, 0, None, False)]
