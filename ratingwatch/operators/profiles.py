"""Summary statistics of ratings, the buffer and the raw export.

All of these are single aggregations with map-side partial aggregation, so
a hot key (one movie with a tenth of all rows) is combined inside each task
before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingwatch.functions import (as_of_literal, batch_no, clean_value, epoch_to_ntz,
                                   is_valid, is_valid_ts)


def rating_profile(baseline: DataFrame, current: DataFrame, col: str = "rating") -> DataFrame:
    """Count, valid count, mean, sample std, min, max and exact median per side.

    The median is Spark's exact percentile, whose buffer holds one entry per
    distinct value, not per row.
    """
    spark = baseline.sparkSession
    sides = (baseline.select(F.lit("baseline").alias("source"), F.col(col).alias("v"),
                             F.lit(False).alias("_marker"))
             .unionByName(current.select(F.lit("current").alias("source"), F.col(col).alias("v"),
                                         F.lit(False).alias("_marker")))
             .unionByName(spark.createDataFrame(
                 [("baseline", None, True), ("current", None, True)],
                 "source string, v double, _marker boolean")))
    v = clean_value(F.col("v"))
    return (sides.groupBy("source").agg(
        F.count_if(~F.col("_marker")).alias("n_rows"), F.count(v).alias("n_valid"),
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        F.max(v).alias("max"), F.median(v).alias("median"))
        .orderBy("source"))


def rating_distribution(df: DataFrame, col: str = "rating") -> DataFrame:
    """Share of each valid value among all valid values."""
    counts = (df.filter(is_valid(col)).groupBy(F.col(col).alias("rating"))
              .agg(F.count(F.lit(1)).alias("count")))
    return (counts.withColumn("fraction", F.col("count") / F.sum("count").over(Window.partitionBy()))
            .orderBy("rating"))


def split_counts(ratings: DataFrame) -> DataFrame:
    return ratings.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("data_split") == "train").alias("train_rows"),
        F.count_if(F.col("data_split") == "test").alias("test_rows"))


def split_stats(ratings: DataFrame) -> DataFrame:
    v = clean_value("rating")
    return (ratings.groupBy("data_split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"))
        .orderBy("data_split"))


def buffer_status(buffer: DataFrame) -> DataFrame:
    return buffer.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_distinct("batch_id").alias("n_batches"))


def verify_batch(buffer: DataFrame, log: DataFrame) -> DataFrame:
    """Stored rows per batch next to the logged count."""
    stored = (buffer.filter(F.col("batch_id").isNotNull()).groupBy("batch_id")
              .agg(F.count(F.lit(1)).alias("stored_count")))
    logged = log.select("batch_id", F.col("record_count").alias("logged_count"), "status",
                        F.lit(True).alias("_logged"))
    out = stored.join(logged, "batch_id", "full")
    return (out.select(
        "batch_id", F.coalesce("stored_count", F.lit(0)).alias("stored_count"), "logged_count",
        "status",
        (F.col("stored_count").isNotNull() & F.col("_logged").isNotNull()
         & F.coalesce(F.col("stored_count") == F.col("logged_count"), F.lit(False))).alias("matches"))
        .orderBy(batch_no("batch_id").asc_nulls_last(), "batch_id"))


def batch_stats(buffer: DataFrame) -> DataFrame:
    """Per batch id (null is a group): size, mean, sample std, time range, first load."""
    v = clean_value("rating")
    return (buffer.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"),
        F.min("ingested_at").alias("first_ingested_at"))
        .select("batch_id", batch_no("batch_id").alias("batch_no"), "n_rows", "mean", "std",
                "min_timestamp", "max_timestamp", "first_ingested_at")
        .orderBy(F.col("batch_no").asc_nulls_last(), "batch_id"))


def batch_profile(buffer: DataFrame, batch_id: str = "batch_w7") -> DataFrame:
    rows = buffer.filter(F.col("batch_id") == batch_id)
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("userId").alias("n_users"),
        F.count_distinct("movieId").alias("n_movies"),
        F.avg(clean_value("rating")).alias("mean_rating")
    ).select(F.lit(batch_id).alias("batch_id"), "n_rows", "n_users", "n_movies", "mean_rating")


def system_stats(ratings: DataFrame, buffer: DataFrame) -> DataFrame:
    train = ratings.agg(F.count_if(F.col("data_split") == "train").alias("train_rows"))
    buf = buffer.agg(F.count(F.lit(1)).alias("buffer_rows"),
                     F.count_distinct("batch_id").alias("n_batches"),
                     F.max("ingested_at").alias("latest_ingestion"),
                     F.max(F.when(F.col("batch_id").isNotNull() & F.col("ingested_at").isNotNull(),
                                  F.struct(F.col("ingested_at"),
                                           F.coalesce(batch_no("batch_id"), F.lit(-1)).alias("n"),
                                           F.col("batch_id")))).alias("_best"))
    holds = F.col("_best").isNotNull() & (F.col("_best.ingested_at") == F.col("latest_ingestion"))
    return train.crossJoin(buf).select(
        "train_rows", "buffer_rows", (F.col("train_rows") + F.col("buffer_rows")).alias("total_rows"),
        "n_batches", F.when(holds, F.col("_best.batch_id")).otherwise(F.lit("N/A")).alias("latest_batch"),
        "latest_ingestion")


def latest_batch(buffer: DataFrame) -> DataFrame:
    """The batch loaded most recently; no row when nothing was loaded."""
    both = F.col("batch_id").isNotNull() & F.col("ingested_at").isNotNull()
    best = buffer.filter(both).agg(F.max(F.struct(
        F.col("ingested_at"), F.coalesce(batch_no("batch_id"), F.lit(-1)).alias("n"),
        F.col("batch_id"))).alias("b"))
    return best.filter(F.col("b").isNotNull()).select(F.col("b.batch_id").alias("batch_id"),
                                                      F.col("b.ingested_at").alias("ingested_at"))


def alert_summary(alerts: DataFrame) -> DataFrame:
    return alerts.agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.count_if(F.col("alert_triggered")).alias("n_triggered"),
        F.max("drift_score").alias("max_score"), F.max("alert_date").alias("latest_check"))


def daily_drift_trend(alerts: DataFrame) -> DataFrame:
    return (alerts.groupBy(F.to_date("alert_date").alias("day"), "feature_name").agg(
        F.avg("drift_score").alias("mean_score"), F.count(F.lit(1)).alias("n_checks"),
        F.coalesce(F.bool_or("alert_triggered"), F.lit(False)).alias("any_triggered"))
        .orderBy("day", "feature_name"))


def decision_summary(decisions: DataFrame) -> DataFrame:
    return decisions.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.lower(F.col("decision")).contains("trigger")).alias("triggered"),
        F.count_if(F.col("decision") == "no_action").alias("no_action"))


def total_ingested(log: DataFrame) -> DataFrame:
    return (log.filter(F.col("status") == "completed")
            .agg(F.sum("record_count").cast("long").alias("total_ingested")))


def genre_entries(movies: DataFrame) -> DataFrame:
    """(movieId, genre): every '|'-separated entry of each non-null genres value, repeats kept."""
    return (movies.filter(F.col("genres").isNotNull())
            .select("movieId", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre")))


def genre_counts(movies: DataFrame, k: int = 10) -> DataFrame:
    counts = genre_entries(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("genre").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("genre").asc()))
    return top.select(rank.cast("int").alias("rank"), "genre", "count").orderBy("rank")


def dataset_overview(raw: DataFrame) -> DataFrame:
    """Size, distinct users, movies and pairs, sparsity, mean and valid time range."""
    rating, ts = clean_value("rating"), F.when(is_valid_ts("timestamp"), F.col("timestamp"))
    # Grouped by pair, then by user: no row is copied, as counting several columns' distinct values at once would.
    pairs = raw.groupBy("userId", "movieId").agg(
        F.count(F.lit(1)).alias("n"), F.sum(rating).alias("sum"), F.count(rating).alias("rated"),
        F.min(ts).alias("first"), F.max(ts).alias("last"))
    users = pairs.groupBy("userId").agg(
        F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.sum("rated").alias("rated"),
        F.count("movieId").alias("pairs"), F.min("first").alias("first"), F.max("last").alias("last"))
    agg = users.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"), F.count("userId").alias("n_users"),
        F.coalesce(F.sum(F.when(F.col("userId").isNotNull(), F.col("pairs"))), F.lit(0)).alias("n_pairs"),
        F.try_divide(F.sum("sum"), F.sum("rated")).alias("mean_rating"),
        F.min("first").alias("_first"), F.max("last").alias("_last"))
    agg = agg.crossJoin(raw.select("movieId").distinct().agg(F.count("movieId").alias("n_movies")))
    cells = F.col("n_users").cast("double") * F.col("n_movies").cast("double")
    return agg.select(
        "n_ratings", "n_users", "n_movies", "n_pairs",
        F.when(cells > 0, F.lit(1.0) - F.col("n_pairs") / cells).alias("sparsity"),
        "mean_rating", epoch_to_ntz("_first").alias("first_rated"),
        epoch_to_ntz("_last").alias("last_rated"))


def approx_dataset_overview(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As dataset_overview with HyperLogLog++ distinct counts; count and mean stay exact."""
    both = F.col("userId").isNotNull() & F.col("movieId").isNotNull()
    agg = raw.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("userId", rsd).alias("n_users"),
        F.approx_count_distinct("movieId", rsd).alias("n_movies"),
        F.approx_count_distinct(F.when(both, F.xxhash64("userId", "movieId")), rsd).alias("n_pairs"),
        F.avg(clean_value("rating")).alias("mean_rating"))
    cells = F.col("n_users").cast("double") * F.col("n_movies").cast("double")
    sparsity = F.when(cells > 0, F.lit(1.0) - F.col("n_pairs") / cells)
    return agg.select("n_ratings", "n_users", "n_movies", "n_pairs",
                      F.least(F.lit(1.0), F.greatest(F.lit(0.0), sparsity)).alias("sparsity"),
                      "mean_rating")


def activity_distribution(raw: DataFrame) -> DataFrame:
    """Histogram of ratings per user and per movie."""
    def per(entity: str, key: str) -> DataFrame:
        per_key = (raw.filter(F.col(key).isNotNull()).groupBy(key)
                   .agg(F.count(F.lit(1)).alias("ratings_per_key")))
        return (per_key.groupBy("ratings_per_key").agg(F.count(F.lit(1)).alias("n_keys"))
                .select(F.lit(entity).alias("entity"), "ratings_per_key", "n_keys"))
    return per("user", "userId").unionByName(per("movie", "movieId")) \
        .orderBy("entity", "ratings_per_key")


def most_active(raw: DataFrame, key: str = "userId") -> DataFrame:
    """The key with the most rows (lowest key on ties) and its count."""
    per_key = raw.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.max(F.struct(F.col("n"), (-F.col(key)).alias("_neg"), F.col(key))).alias("m")) \
        .select(F.col(f"m.{key}").alias(key), F.col("m.n").alias("n_ratings"))


def ratings_over_time(raw: DataFrame, period: str = "month") -> DataFrame:
    """Number and mean of the ratings per day, week (from Monday), month, quarter or year, by its first day."""
    start = F.date_trunc(period, epoch_to_ntz("timestamp")).cast("date")
    return (raw.filter(is_valid_ts("timestamp")).groupBy(start.alias(period)).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg(clean_value("rating")).alias("mean_rating"))
        .orderBy(period))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
              for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), counts).orderBy(F.col("n_rows").desc(), "table_name")


def data_freshness(buffer: DataFrame, as_of) -> DataFrame:
    latest = buffer.agg(F.max("ingested_at").alias("latest_ingestion"))
    age = F.timestamp_diff("SECOND", F.col("latest_ingestion"), as_of_literal(as_of))
    out = latest.withColumn("age_seconds", age.cast("long"))
    a = F.col("age_seconds")
    unit = (F.when(a.isNull(), "no_data").when(a < 3600, "minutes").when(a < 86400, "hours")
            .otherwise("days"))
    amount = (F.when(a < 3600, F.floor(a / 60)).when(a < 86400, F.floor(a / 3600))
              .otherwise(F.floor(a / 86400)))
    return out.select("latest_ingestion", "age_seconds", unit.alias("unit"),
                      amount.cast("long").alias("amount"))


def system_status(alerts: DataFrame) -> DataFrame:
    fired = alerts.filter(F.col("alert_triggered")).agg(F.max(F.struct(
        F.col("alert_date"), F.col("id"), F.col("feature_name"), F.col("drift_score"))).alias("a"))
    hit = F.col("a").isNotNull()
    return fired.select(
        F.when(hit, "drift_detected").otherwise("healthy").alias("status"),
        F.col("a.id").alias("alert_id"), F.col("a.feature_name").alias("feature_name"),
        F.col("a.drift_score").alias("drift_score"), F.col("a.alert_date").alias("alert_date"))


UNITS = {"day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months", "year": "1 year"}


def audience_trends(raw: DataFrame) -> DataFrame:
    """Ratings, active, new and returning users per day, week (from Monday), month, quarter and year.

    Every unit has a row for each period from the first to the last one with
    ratings, empty ones included.  Rows are reduced to (user, day) once.  A
    user counts for a period on their first day in it, the one whose previous
    day lies in another period, so all units are added up from one row per day.
    """
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    rating = clean_value("rating")
    daily = (raw.filter(is_valid_ts("timestamp")).groupBy("userId", day.alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count(rating).alias("rated"), F.sum(rating).alias("total"))
             .withColumn("before", F.lag("day").over(Window.partitionBy("userId").orderBy("day"))))

    def start(unit: str, column: str) -> Column:
        return F.col(column) if unit == "day" else F.trunc(column, unit)

    days = daily.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("n", "rated", "total")], F.count_if(F.col("before").isNull()).alias("new"),
                                    *[F.count_if(~start(unit, "day").eqNullSafe(start(unit, "before"))).alias(unit + "_users") for unit in UNITS])
    starts = F.explode(F.array(*[F.struct(F.lit(unit).alias("unit"), start(unit, "day").alias("period_start"), F.col(unit + "_users").alias("active"))
                                 for unit in UNITS]))
    periods = days.select("n", "rated", "total", "new", starts.alias("p")).groupBy("p.unit", "p.period_start").agg(
        F.sum("n").alias("n_ratings"), F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_rating"),
        F.sum("p.active").alias("active_users"), F.sum("new").alias("new_users"))
    steps = None
    for unit, length in UNITS.items():
        own = (periods.filter(F.col("unit") == unit).groupBy("unit").agg(F.min("period_start").alias("a"), F.max("period_start").alias("b"))
               .select("unit", F.explode(F.sequence("a", "b", F.expr(f"interval {length}"))).alias("period_start")))
        steps = own if steps is None else steps.unionByName(own)
    return (steps.join(periods, ["unit", "period_start"], "left").fillna(0, ["n_ratings", "active_users", "new_users"])
            .select("unit", "period_start", "n_ratings", "mean_rating", "active_users", "new_users",
                    (F.col("active_users") - F.col("new_users")).alias("returning_users")))
