"""Physical-plan shape: what a large run depends on."""

import datetime as dt

from ratingwatch.plans import jobs, queries
from ratingwatch.session import new_work_dir
from ratingwatch.sources.store import Store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_drift_scans_each_table_once(spark, sf001):
    plan = plan_of(queries.drift_report(spark, sf001))
    assert plan.count("ratings.parquet") == 1
    assert plan.count("ratings_buffer.parquet") == 1


def test_no_python_in_the_hot_queries(spark, sf001):
    for fn in (queries.drift_report, queries.temporal_split, queries.clean_ratings, queries.batch_stats,
               queries.popular_movies, queries.rating_profile):
        plan = plan_of(fn(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_positions_do_not_window_raw_rows_in_one_partition(spark, sf001):
    df = queries.temporal_split(spark, sf001)
    plan = plan_of(df)
    # The rows were ranged over several partitions, each written as a file.
    assert len([file for file in df.inputFiles() if "/ordered-" in file]) > 1
    # The only unpartitioned windows run over the per-partition counts.
    raw_window = [line for line in plan.splitlines() if "Window" in line and "timestamp" in line]
    assert raw_window == []


def test_cleaning_groups_no_rows_before_they_are_dealt_out(spark, sf001):
    for fn in (queries.clean_ratings, queries.filter_low_activity):
        plan = plan_of(fn(spark, sf001)).splitlines()
        scans = [i for i, line in enumerate(plan) if "FileScan" in line]
        assert scans
        for scan in scans:
            dealt = max(i for i, line in enumerate(plan[:scan]) if "Exchange" in line)
            assert not any("Aggregate" in line for line in plan[dealt:scan]), fn.__name__


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(queries.select_split(spark, sf001))
    assert "PushedFilters: [IsNotNull(data_split), EqualTo(data_split,train)]" in plan
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_buffer_batch_reads_prune_partitions(spark, sf0001):
    store = Store(spark, new_work_dir(spark, "plan"), base=sf0001)
    jobs.ingest_batch(store, 4, dt.datetime(2024, 6, 5))
    batch = store.read("ratings_buffer").filter("batch_id = 'batch_w4'")
    plan = plan_of(batch)
    assert "PartitionFilters: [isnotnull(batch_id" in plan and "batch_w4" in plan


def test_ratings_meet_the_catalogue_already_aggregated(spark, sf001):
    for fn in (queries.popular_movies, queries.drift_by_genre):
        plan = plan_of(fn(spark, sf001))
        lines = plan.splitlines()
        join_at = min(i for i, line in enumerate(lines) if "Join" in line)
        below = "\n".join(lines[join_at:])
        assert "HashAggregate(keys=[movieId" in below, fn.__name__


def test_overview_copies_no_rows(spark, sf0001):
    assert "Expand" not in plan_of(queries.dataset_overview(spark, sf0001))
