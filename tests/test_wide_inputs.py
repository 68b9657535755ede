"""Ids beyond 32 bits, tables delivered without partitions, and time order on wider rows."""

import os

from pyspark.sql import functions as F

from ratingwatch.operators import drift, ordering, profiles
from ratingwatch.session import new_work_dir
from ratingwatch.sources.files import read_raw_csv
from ratingwatch.sources.store import Store

BIG = 5_000_000_000


def _ratings(spark):
    rows = [(BIG + u, BIG * 2 + m, float(1 + (u * m) % 5), 1_700_000_000 + u, "test" if (u + m) % 5 == 0 else "train")
            for u in range(12) for m in range(10) if (u + m) % 3]
    return spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long, data_split string")


def test_split_counts_are_exact_with_extra_columns(spark):
    rows = spark.range(200_000).select(
        (F.col("id") % 997).alias("userId"), (F.col("id") % 89).alias("movieId"), (F.col("id") % 10 / 2.0).alias("rating"),
        F.pmod(F.xxhash64("id"), F.lit(1_000_000)).alias("timestamp"), F.sha1(F.col("id").cast("string")).alias("extra"))
    counts = {r["data_split"]: r["count"] for r in ordering.temporal_split(rows).groupBy("data_split").count().collect()}
    assert counts == {"train": 140_000, "test": 60_000}
    assert ordering.most_recent_n(rows, 77_777).count() == 77_777


def test_partition_writes_keep_the_rest_of_a_delivered_table(spark, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "ratings_buffer.parquet"))
    root = new_work_dir(spark, "test")
    rows.write.parquet(f"{root}/ratings_buffer.parquet")
    store, before = Store(spark, root), rows.groupBy("batch_id").count().collect()
    store.replace_partitions("ratings_buffer", rows.where("batch_id = 'batch_w2'"))
    assert sorted(map(str, store.read("ratings_buffer").groupBy("batch_id").count().collect())) == sorted(map(str, before))


def test_raw_ratings_are_read_in_several_parts(spark, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "raw_ratings.parquet"))
    folder = new_work_dir(spark, "test")
    rows.coalesce(1).write.csv(f"{folder}/ratings.csv", header=True)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        back = read_raw_csv(spark, folder, "ratings")
        assert back.rdd.getNumPartitions() > 1
        assert back.exceptAll(rows).count() == rows.exceptAll(back).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_empty_labels_stay_apart_from_null_ones(spark):
    store = Store(spark, new_work_dir(spark, "test"))
    rows = spark.createDataFrame([(1, "", None), (2, None, ""), (3, "batch_w1", "train")], "userId long, batch_id string, data_split string")
    for name, label in (("ratings_buffer", "batch_id"), ("ratings", "data_split")):
        store.replace(name, rows)
        store.append(name, rows)
        assert sorted((r["userId"], r[label]) for r in store.read(name).collect()) == sorted(
            [(r["userId"], r[label]) for r in rows.collect()] * 2, key=lambda x: x[0])
    # A filter on the label still reads its own partition alone.
    assert len(store.read("ratings_buffer").where("batch_id = 'batch_w1'").select(F.input_file_name()).distinct().collect()) == 2
    plan = store.read("ratings_buffer").where("batch_id = 'batch_w1'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan


def test_drift_counts_are_zero_without_rows(spark):
    none = _ratings(spark).limit(0)
    for spread in (False, True):
        row = drift.ks_two_sample(none, none, spread=spread).first()
        assert (row["n_baseline"], row["n_current"], row["ks_statistic"], row["drift"]) == (0, 0, None, False)
        assert drift.drift_report(none, none, spread=spread).first()["status"] == "insufficient_data"
    some = _ratings(spark)
    assert drift.std_shift(some, some, spread=True).first()["change"] == drift.mean_shift(some, some, spread=True).first()["change"] == 0


def test_ratings_per_period(spark):
    # 2023-11-14 is a Tuesday.
    for period, first in (("day", "2023-11-14"), ("week", "2023-11-13"), ("quarter", "2023-10-01"), ("year", "2023-01-01")):
        rows = profiles.ratings_over_time(_ratings(spark), period).collect()
        assert [(str(r[period]), r["n_ratings"]) for r in rows] == [(first, _ratings(spark).count())]
