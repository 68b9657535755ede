"""Studies, repairs and model comparisons against plain versions and their own laws."""

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from ratingwatch import schemas
from ratingwatch.operators import decisions, drift, drift_study, history, profiles, quality
from ratingwatch.operators.ordering import with_positions
from ratingwatch.plans import jobs, runs
from ratingwatch.session import new_work_dir
from ratingwatch.sources.store import Store

AS_OF = dt.datetime(2024, 7, 25)
MOVIES = "movieId long, title string, genres string"


def test_false_alarms_equal_a_test_per_slice(spark, sf0001):
    size = 300
    baseline = spark.read.parquet(f"{sf0001}/ratings.parquet").filter("data_split = 'train'")
    ranked = with_positions(baseline).withColumn("slice", F.least(F.expr(f"position div {size}"), F.expr(f"total div {size} - 1")))
    slices = [ranked.filter(F.col("slice") == i) for i in range(ranked.select("slice").distinct().count())]
    limits = {"rating_distribution_ks": (drift.ks_two_sample, "ks_statistic", 0.03), "rating_mean": (drift.mean_shift, "change", 0.01),
              "rating_std": (drift.std_shift, "change", 0.02)}
    scores = {name: [test(baseline, part).first()[column] for part in slices] for name, (test, column, _) in limits.items()}
    fired = {name: [s > limits[name][2] for s in found] for name, found in scores.items()}
    rows = {r.feature_name: r for r in drift_study.drift_false_alarms(baseline, size, 0.03, 0.01, 0.02).collect()}
    for name, found in scores.items():
        assert (rows[name].n_slices, rows[name].n_fired) == (len(slices), sum(fired[name]))
        assert rows[name].max_score == pytest.approx(max(found))
    assert rows["any"].n_fired == sum(map(any, zip(*fired.values()))) and len(slices) > 3
    assert [r.n_slices for r in drift_study.drift_false_alarms(baseline).collect()] == [0] * 4


def test_effects_add_up_to_the_shift(spark, sf0001):
    baseline = spark.read.parquet(f"{sf0001}/ratings.parquet").filter("data_split = 'train'")
    buffer = spark.read.parquet(f"{sf0001}/ratings_buffer.parquet")
    mean = lambda df: df.filter(~F.isnan("rating")).agg(F.avg("rating")).first()[0]
    for row in drift_study.explain_drift(baseline, buffer).groupBy("dimension").agg(F.sum(F.col("rating_effect") + F.col("mix_effect")).alias("all")).collect():
        assert row["all"] == pytest.approx(mean(buffer) - mean(baseline))
    assert drift_study.explain_drift(baseline, buffer.limit(0)).count() == 0


def test_audit_window_is_open_below_and_closed_above(spark):
    week = dt.timedelta(hours=168)
    checks = [(1, AS_OF - week, "rating_mean", 0.4, 0.1, True, ""), (2, AS_OF - week + dt.timedelta(seconds=1), "rating_mean", 0.2, 0.1, True, ""),
              (3, AS_OF, "rating_std", 0.3, 0.1, True, ""), (4, AS_OF, "rating_mean", 0.5, 0.1, False, ""), (5, AS_OF + dt.timedelta(seconds=1), "rating_mean", 0.9, 0.1, True, "")]
    made = [(1, AS_OF, "no_action", "r", 50_000, None, None), (2, AS_OF, "TRIGGER_failed", "r", 49_999, None, None), (3, AS_OF - 3 * week, "no_action", "r", 90_000, None, None)]
    rows = decisions.audit_decisions(spark.createDataFrame(made, schemas.RETRAINING_DECISIONS), spark.createDataFrame(checks, schemas.DRIFT_ALERTS)).orderBy("id").collect()
    assert [(r.recent_checks, r.triggered_alerts, r.expected_score, r.verdict) for r in rows] == [
        (3, 2, 0.3, "missed"), (3, 2, None, "unneeded"), (0, 0, None, "correct")]


def test_repair_keeps_accounts_for_and_settles(spark, sf001):
    store = Store(spark, new_work_dir(spark, "repair"), base=sf001)
    before = store.read("ratings_buffer").count()
    first = jobs.repair_buffer(store)
    assert first.rows.count() + first.n_repeats + first.n_quarantined == before and first.n_repeats and first.n_quarantined
    assert store.read("quarantine").count() == first.n_quarantined
    stored = {r.batch_id: r["count"] for r in store.read("ratings_buffer").groupBy("batch_id").count().collect()}
    assert all(r.record_count == stored.get(r.batch_id, 0) for r in store.read("ingestion_metadata").collect())
    rows = sorted(map(str, store.read("ratings_buffer").collect()))
    again = jobs.repair_buffer(store)
    assert (again.n_repeats, again.n_quarantined) == (0, 0) and sorted(map(str, store.read("ratings_buffer").collect())) == rows


def test_repair_prefers_the_first_load(spark):
    # Made-up copies of one rating; the expected survivor comes first.
    day, nan = AS_OF, math.nan
    copies = [(3.0, "batch_w2", day, 1.0), (3.0, "batch_w2", day, nan), (3.0, "batch_w2", day, None), (3.0, "batch_w3", day, 2.0), (2.0, "batch_w1", day, 5.0),
              (5.0, "batch_w1", day + dt.timedelta(1), 5.0), (5.0, "batch_w1", None, 5.0), (nan, "batch_w1", day, 5.0), (4.0, None, day, 5.0)]
    for start in range(7):
        rows = spark.createDataFrame([(1, 2, r, 3, b, at, p) for r, b, at, p in copies[start:]], schemas.RATINGS_BUFFER)
        best = quality.one_row_per_rating(rows).collect()
        assert [str((r.rating, r.batch_id, r.ingested_at, r.predicted_rating)) for r in best] == [str(copies[start])]


def test_prepared_rows_add_up(spark, sf0001):
    store = Store(spark, new_work_dir(spark, "prepare"), base=sf0001)
    rows, counts = jobs.prepare_dataset(store.read("raw_ratings"), store.read("raw_movies"), f"{store.root}/out")
    found = counts.first()
    assert found.n_input == found.n_kept + found.n_merged + found.n_rejected and min(found) > 0
    assert spark.read.parquet(f"{store.root}/out/rejected.parquet").filter("rule is null").count() == 0
    assert spark.read.parquet(f"{store.root}/out/movie_features.parquet").count() == store.read("raw_movies").count()


def test_rejected_rows_name_the_rule_they_break(spark):
    # Made-up faulty rows, the last one fine.
    rows = [(1, None, 3.0, 5), (1, 2, math.nan, 5), (1, 2, 5.5, 5), (1, 2, 3.0, -1), (1, 2, 3.0, 4102444800), (1, 2, 3.0, 0)]
    found = quality.rejected_ratings(spark.createDataFrame(rows, schemas.RAW_RATINGS).coalesce(1)).collect()
    assert [r.rule for r in found] == ["missing_value", "rating_not_a_number", "rating_out_of_range", "time_out_of_range", "time_out_of_range"]


def test_replay_needs_its_files_and_keeps_the_stored_tables(spark, sf0001, monkeypatch):
    ratings = spark.read.parquet(f"{sf0001}/ratings.parquet")
    store = Store(spark, new_work_dir(spark, "replay"))
    rows = jobs.replay_weeks(ratings, store, AS_OF, min_count=100, min_rows=300).collect()
    assert len(rows) == 5 and rows[-1].buffer_rows == ratings.filter("data_split = 'test'").count() // 5 * 5 == store.read("ratings_buffer").count()
    assert store.read("drift_alerts").count() == 3 * sum(r.status == "tested" for r in rows) and store.read("ingestion_metadata").count() == 5
    assert jobs.replay_weeks(ratings.filter("data_split = 'train'"), Store(spark, new_work_dir(spark, "replay")), AS_OF).count() == 0
    write = jobs.write_slices
    monkeypatch.setattr(jobs, "write_slices", lambda rows, folder, k: write(rows, folder, k, keep=[1, 2]))
    with pytest.raises(FileNotFoundError):
        jobs.replay_weeks(ratings, Store(spark, new_work_dir(spark, "replay")), AS_OF)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_features_send_each_rating_to_its_movie_and_its_user_only(spark, sf0001):
    store = Store(spark, sf0001)
    plan = _plan(history.training_features(store.read("ratings"), store.read("ratings_buffer"), store.read("raw_movies")))
    assert plan.count("Exchange hashpartitioning(userId") == 1 and plan.count("Exchange") <= 6


def test_audience_trends_hold_one_row_per_user_and_day(spark, sf0001):
    plan = _plan(profiles.audience_trends(Store(spark, sf0001).read("raw_ratings").filter("userId is not null")))
    assert "joined" not in plan and "Window" in plan
