"""Selections, shares and side-by-side counts of the working set and the buffer.

Shares are computed on aggregates (one row per rating value, split or
batch), so the windows that total them run over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingwatch.functions import batch_no, clean_value, is_valid
from ratingwatch.operators.ordering import TIME_ORDER
from ratingwatch.schemas import RATING_COLS


def select_split(ratings: DataFrame, split: str = "train") -> DataFrame:
    """The four rating columns of one split (exact label; null matches nothing)."""
    return ratings.filter(F.col("data_split") == split).select(*RATING_COLS)


def select_batch(buffer: DataFrame, batch_id: str = "batch_w3") -> DataFrame:
    """One buffer batch in time order; an absent batch gives no rows."""
    if batch_id is None:
        raise ValueError("batch_id is required")
    return (buffer.filter(F.col("batch_id") == batch_id)
            .orderBy(*[F.col(c).asc_nulls_first() for c in TIME_ORDER]))


def _value_counts(df: DataFrame, col: str = "rating") -> DataFrame:
    return df.filter(is_valid(col)).groupBy(F.col(col).alias("rating")).agg(
        F.count(F.lit(1)).alias("count"))


def rating_share(ratings: DataFrame) -> DataFrame:
    counts = _value_counts(ratings.filter(F.col("data_split") == "train"))
    pct = 100 * F.col("count") / F.sum("count").over(Window.partitionBy())
    return counts.withColumn("percent", F.round(pct, 2)).orderBy("rating")


def split_balance(ratings: DataFrame) -> DataFrame:
    counts = ratings.groupBy("data_split").agg(F.count(F.lit(1)).alias("count"))
    pct = 100 * F.col("count") / F.sum("count").over(Window.partitionBy())
    return counts.withColumn("percent", F.round(pct, 1)).orderBy("data_split")


def batch_order(col: str = "batch_id") -> list:
    """Numbered batches by number (w10 after w9), then other ids by text."""
    n = batch_no(col)
    return [n.isNull().asc(), n.asc(), F.col(col).asc()]


def batch_share(buffer: DataFrame) -> DataFrame:
    counts = (buffer.filter(F.col("batch_id").isNotNull()).groupBy("batch_id")
              .agg(F.count(F.lit(1)).alias("count")))
    order = batch_order()
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("count").over(Window.partitionBy())
    return (counts.select("batch_id", "count", total.alias("total"),
                          F.sum("count").over(running).alias("running_total"))
            .withColumn("percent", F.round(100 * F.col("count") / F.col("total"), 2))
            .orderBy(*order))


def compare_distributions(baseline: DataFrame, buffer: DataFrame) -> DataFrame:
    """Per baseline rating value: counts on both sides and baseline - buffer."""
    b = _value_counts(baseline).withColumnRenamed("count", "baseline_count")
    c = _value_counts(buffer).withColumnRenamed("count", "buffer_count")
    return (b.join(c, "rating", "left")
            .select("rating", "baseline_count",
                    F.coalesce("buffer_count", F.lit(0)).alias("buffer_count"))
            .withColumn("difference", F.col("baseline_count") - F.col("buffer_count"))
            .orderBy("rating"))


def distribution_by_source(baseline: DataFrame, buffer: DataFrame) -> DataFrame:
    return (_value_counts(baseline).select(F.lit("Baseline").alias("source"), "rating", "count")
            .unionByName(_value_counts(buffer).select(F.lit("Buffer").alias("source"), "rating", "count"))
            .orderBy("source", "rating"))


def retraining_set(ratings: DataFrame, buffer: DataFrame) -> DataFrame:
    """Train rows plus the whole buffer, repeats kept, tagged by source."""
    return (select_split(ratings, "train").withColumn("source", F.lit("train"))
            .unionByName(buffer.select(*RATING_COLS).withColumn("source", F.lit("buffer"))))


def popular_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Top k catalogue movies by train rating count, with title, genres and mean.

    Ratings are aggregated per movie before the catalogue join, so a hot
    movie is one row by the time it meets the join.
    """
    per_movie = (ratings.filter(F.col("data_split") == "train").groupBy("movieId")
                 .agg(F.count(F.lit(1)).alias("num_ratings"),
                      F.avg(clean_value("rating")).alias("_avg")))
    joined = per_movie.join(movies.select("movieId", "title", "genres"), "movieId")
    order = [F.col("num_ratings").desc(), F.col("movieId").asc()]
    top = joined.orderBy(*order).limit(k)
    return (top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "movieId", "title", "genres", "num_ratings",
                       F.round("_avg", 2).alias("avg_rating"))
            .orderBy("rank"))
