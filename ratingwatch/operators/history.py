"""What was known about a rating's user and movie before it: features without a look into the future."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratingwatch.operators.features import genre_list
from ratingwatch.operators.recommender import valid_ratings
from ratingwatch.operators.shares import retraining_set

# Seconds whose rows of one movie are added up in one task.
SPAN = 365 * 86400


def training_features(ratings: DataFrame, buffer: DataFrame, movies: DataFrame) -> DataFrame:
    """Every valid training rating with counts and means of its user, movie and genres over strictly earlier rows.

    Rows of the same second don't see each other; repeated rows stay and
    count.  ``genre_mean`` takes each earlier row of the user once per genre
    that its movie shares with this one.  Rows without a time are left out.

    Each rating is sent twice: to its movie's year, where a busy movie is
    spread over the years and each year is given its start, and to its user.
    """
    rows = (valid_ratings(retraining_set(ratings, buffer)).filter("timestamp is not null")
            .select("userId", "movieId", "timestamp", "rating", F.floor(F.col("timestamp") / SPAN).alias("year")))
    years = rows.groupBy("movieId", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    past = Window.partitionBy("movieId").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    starts = (years.select("movieId", "year", F.sum("n").over(past).alias("start_n"), F.sum("total").over(past).alias("start_total"))
              .join(movies.select("movieId", "genres"), "movieId", "left"))

    def earlier(*group: str) -> WindowSpec:
        return Window.partitionBy(*group).orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)

    def plus(column: Column, start: str) -> Column:
        return F.coalesce(column.over(earlier("movieId", "year")), F.lit(0)) + F.coalesce(start, F.lit(0))

    of_movie = rows.join(starts, ["movieId", "year"]).select(
        "userId", "movieId", "timestamp", "rating", "genres", plus(F.count(F.lit(1)), "start_n").alias("movie_count"),
        plus(F.sum("rating"), "start_total").alias("movie_total"))
    known = ["userId", "movieId", "timestamp", "rating", "user_count", "user_mean", "movie_count", "movie_mean", "seconds_since_last"]
    user = earlier("userId")
    of_user = of_movie.repartition("userId").select(
        "userId", "movieId", "timestamp", "rating", "genres", F.count(F.lit(1)).over(user).alias("user_count"), F.avg("rating").over(user).alias("user_mean"),
        "movie_count", F.try_divide("movie_total", "movie_count").alias("movie_mean"),
        (F.col("timestamp") - F.max("timestamp").over(user)).alias("seconds_since_last"))
    # Equal rows have equal features, so they are told apart only by their number.
    once = of_user.groupBy(*known, "genres").agg(F.count(F.lit(1)).alias("copies"))
    genre = earlier("userId", "genre")
    each = once.select(*known, "copies", F.explode_outer(genre_list()).alias("genre")).select(
        *known, "copies", *[F.when(F.col("genre").isNotNull(), f.over(genre)).alias(c)
                            for f, c in ((F.sum("copies"), "genre_n"), (F.sum(F.col("rating") * F.col("copies")), "genre_total"))])
    return (each.groupBy(*known, "copies").agg(F.try_divide(F.sum("genre_total"), F.sum("genre_n")).alias("genre_mean"))
            .select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("userId", "movieId", "timestamp", "rating", "user_count", "user_mean", "movie_count", "movie_mean", "genre_mean", "seconds_since_last"))
