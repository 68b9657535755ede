"""Connectors and saved models: exact round trips."""

import json

import pytest
from pyspark.sql import functions as F

from ratingwatch import schemas
from ratingwatch.operators import logs, profiles, shares
from ratingwatch.plans import queries, runs
from ratingwatch.session import new_work_dir
from ratingwatch.sources.files import read_raw_csv, read_raw_export, write_csv


def test_csv_round_trip_keeps_text_byte_for_byte(spark):
    # Made-up titles exercising commas, quotes, line breaks, spaces, accents and nulls.
    movies = [(1, "Plain (1999)", "Drama"), (2, 'He said "hi", then left (2001)', "Comedy|Drama"),
              (3, "  padded title  ", None), (4, "Line\nbreak", "(no genres listed)"),
              (5, "Amélie à l'école", "Romance"), (6, "", "Action||Action"), (7, None, "Horror")]
    ratings = [(1, 1, 4.0, 100), (1, 2, None, 101), (None, 3, 2.5, None), (2, 2, float("nan"), 5)]
    folder = new_work_dir(spark, "csv_test")
    write_csv(spark.createDataFrame(movies, schemas.RAW_MOVIES), f"{folder}/movies.csv")
    write_csv(spark.createDataFrame(ratings, schemas.RAW_RATINGS), f"{folder}/ratings.csv")
    back = read_raw_export(spark, folder)
    assert sorted(back["movies"].collect(), key=lambda r: r.movieId) == [tuple(m) for m in movies]
    got = back["ratings"].collect()
    assert len(got) == 4 and sum(1 for r in got if r.rating is not None and r.rating != r.rating) == 1
    assert read_raw_csv(spark, folder, "tags") is None
    with pytest.raises(FileNotFoundError):
        read_raw_csv(spark, new_work_dir(spark, "missing"), "ratings")


def test_dashboard_sets_equal_their_queries(spark, sf001):
    out = runs.dashboard_refresh(spark, sf001).collect()
    by_set = {}
    for r in out:
        by_set.setdefault(r.result_set, []).append(json.loads(r.payload))
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    buffer = spark.read.parquet(f"{sf001}/ratings_buffer.parquet")
    alerts = spark.read.parquet(f"{sf001}/drift_alerts.parquet")
    assert len(by_set["latest_alerts"]) == min(10, alerts.count())
    assert len(by_set["batch_statistics"]) == profiles.batch_stats(buffer).count()
    assert by_set["system_overview"][0]["train_rows"] == queries.split_counts(spark, sf001).first().train_rows
    expected = shares.distribution_by_source(ratings.filter(F.col("data_split") == "train"), buffer).count()
    assert len(by_set["rating_counts_by_source"]) == expected
    decisions = spark.read.parquet(f"{sf001}/retraining_decisions.parquet")
    assert [d["id"] for d in by_set["latest_decisions"]] == [r.id for r in logs.recent_decisions(decisions, 5).collect()]


def test_command_line_lists_and_runs(spark, sf0001, capsys):
    from ratingwatch.__main__ import available, main
    names = available()
    assert {"drift_report", "monitor_drift", "stream_score", "incoming_preview"} <= set(names)
    assert "tables" not in names and "work_store" not in names
    assert main(["--list"]) == 0
    assert "drift_report" in capsys.readouterr().out
    out = new_work_dir(spark, "cli")
    assert main(["split_counts", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
