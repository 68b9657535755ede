"""Every query with expected-result SQL returns what DuckDB returns on the same tables."""

import os
from pathlib import Path

import pytest

import duck
from ratingwatch.plans import queries, runs

SQL_DIR = Path(__file__).resolve().parent.parent / "ratingwatch" / "plans" / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
# Queries whose row order is part of the result (newest first, ranks, batch order).
ORDERED = {"recent_alerts", "filter_alerts", "recent_ingestions", "latest_alerts", "recent_decisions",
           "ingestion_history", "drift_series", "model_metric_deltas", "ingestion_rate", "table_counts",
           "genre_counts", "popular_movies", "batch_stats", "batch_share", "format_batch_stats",
           "drift_by_batch", "drift_per_batch", "monitor_drift", "drift_alert_rows", "drift_check"}


def _fn(name):
    return getattr(queries, name, None) or getattr(runs, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_root, name):
    folders = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        folders.append(odd)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    for folder in folders:
        df = _fn(name)(spark, folder)
        cols, rows = duck.run_sql(folder, sql)
        problem = duck.diff(df.columns, df.collect(), cols, rows, ordered=name in ORDERED)
        assert problem is None, f"{name} on {folder}: {problem}"
