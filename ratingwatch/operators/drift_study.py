"""Studies around the drift monitor: false alarms, causes of a shift, and drift of behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingwatch.functions import is_valid, relative_change
from ratingwatch.operators.drift import (
    FEATURE_KS, FEATURE_MEAN, FEATURE_STD, KS_THRESHOLD, MEAN_THRESHOLD, MIN_COUNT, STD_THRESHOLD, histogram_statistics)
from ratingwatch.operators.ordering import with_positions

TARGET = 0.05


def _deviation(n: str, total: str, squares: str) -> Column:
    """The sample deviation from a count, a sum and a sum of squares of values that lie near their mean."""
    rest = F.greatest(F.col(squares) - F.col(total) * F.col(total) / F.col(n), F.lit(0.0))
    return F.when(F.col(n) >= 2, F.sqrt(rest / (F.col(n) - 1)))


def drift_false_alarms(baseline: DataFrame, size: int = MIN_COUNT, ks_threshold: float = KS_THRESHOLD,
                       mean_threshold: float = MEAN_THRESHOLD, std_threshold: float = STD_THRESHOLD) -> DataFrame:
    """How often each test fires on consecutive slices of the baseline, compared with all of it.

    The slices hold ``size`` rows in time order; a shorter remainder joins
    the last one.  The baseline is counted once.  A slice's values are all
    among its values, so the gap between both distributions is largest at or
    just below a value of the slice, and only the slice's own values are
    looked up.
    """
    ranked = with_positions(baseline.select("timestamp", "userId", "movieId", "rating"))
    n_slices = F.expr(f"total div {size}")
    cut = ranked.filter(F.col("total") >= size).withColumn("slice", F.least(F.expr(f"position div {size}"), n_slices - 1))
    counted = cut.groupBy("slice", F.col("rating").alias("value")).agg(F.count("*").alias("n"))
    slices = counted.select("slice").distinct()
    valid = counted.filter(is_valid("value"))
    everything, upward = Window.partitionBy(), Window.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    # One row per distinct rating.
    whole = valid.groupBy("value").agg(F.sum("n").alias("n"))
    whole = (whole.withColumn("n_b", F.sum("n").over(everything)).withColumn("up_b", F.sum("n").over(upward))
             .withColumn("mean_b", F.sum(F.col("n") * F.col("value")).over(everything) / F.col("n_b")))
    whole = whole.withColumn("std_b", F.when(F.col("n_b") >= 2, F.sqrt(
        F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean_b"), 2)).over(everything) / (F.col("n_b") - 1))))
    whole = whole.select("value", "mean_b", "std_b", (F.col("up_b") / F.col("n_b")).alias("at_b"), ((F.col("up_b") - F.col("n")) / F.col("n_b")).alias("below_b"))
    own, rising = Window.partitionBy("slice"), Window.partitionBy("slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    steps = (valid.join(whole, "value").withColumn("n_c", F.sum("n").over(own)).withColumn("up_c", F.sum("n").over(rising)))
    off = F.col("value") - F.col("mean_b")
    scores = steps.groupBy("slice").agg(
        F.max(F.greatest(F.abs(F.col("up_c") / F.col("n_c") - F.col("at_b")), F.abs((F.col("up_c") - F.col("n")) / F.col("n_c") - F.col("below_b")))).alias("ks"),
        F.max("n_c").alias("n_c"), F.max("mean_b").alias("mean_b"), F.max("std_b").alias("std_b"), F.sum(F.col("n") * F.col("value")).alias("sum_c"),
        F.sum(F.col("n") * off).alias("off_c"), F.sum(F.col("n") * off * off).alias("squares_c"))
    scores = slices.join(scores, "slice", "left").select(
        F.col("ks").alias(FEATURE_KS), relative_change(F.col("sum_c") / F.col("n_c"), "mean_b").alias(FEATURE_MEAN),
        relative_change(_deviation("n_c", "off_c", "squares_c"), "std_b").alias(FEATURE_STD))
    limits = {FEATURE_KS: ks_threshold, FEATURE_MEAN: mean_threshold, FEATURE_STD: std_threshold}
    fired = {name: F.coalesce(F.col(name) > limit, F.lit(False)) for name, limit in limits.items()}
    fired["any"] = fired[FEATURE_KS] | fired[FEATURE_MEAN] | fired[FEATURE_STD]
    totals = scores.agg(F.count("*").alias("n_slices"), *[F.count_if(c).alias(f"fired_{k}") for k, c in fired.items()], *[F.max(k).alias(f"max_{k}") for k in limits])
    none = F.lit(None).cast("double")
    rows = totals.select("n_slices", F.inline(F.array(*[F.struct(
        F.lit(k).alias("feature_name"), F.col(f"fired_{k}").alias("n_fired"), (F.col(f"max_{k}") if k in limits else none).alias("max_score")) for k in fired])))
    rate = F.try_divide(F.col("n_fired"), F.col("n_slices"))
    return rows.select("feature_name", "n_slices", "n_fired", rate.alias("false_alarm_rate"), "max_score", (rate < TARGET).alias("within_target"))


def explain_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """What each movie and each user contributes to the change of the mean rating.

    ``rating_effect`` is what comes from being rated differently,
    ``mix_effect`` what comes from being rated more or less often.  In each
    dimension they add up to the change.  Without valid ratings on either
    side there is no row.
    """
    both = baseline.select("userId", "movieId", "rating", F.lit(True).alias("base")).unionByName(
        current.select("userId", "movieId", "rating", F.lit(False).alias("base"))).filter(is_valid("rating"))
    base, now = F.col("base"), ~F.col("base")
    sums = [F.count_if(base).alias("n_baseline"), F.count_if(now).alias("n_current"),
            F.avg(F.when(base, F.col("rating"))).alias("baseline_mean"), F.avg(F.when(now, F.col("rating"))).alias("current_mean")]
    totals = both.agg(F.count_if(base).alias("all_b"), F.count_if(now).alias("all_c"), F.avg(F.when(base, F.col("rating"))).alias("mean"))
    ids = [both.groupBy(F.col(c).alias("id")).agg(*sums).select(F.lit(name).alias("dimension"), "*") for name, c in (("movie", "movieId"), ("user", "userId"))]
    rows = ids[0].unionByName(ids[1]).crossJoin(F.broadcast(totals)).filter("all_b > 0 and all_c > 0")
    a, b, p, q = F.col("baseline_mean"), F.col("current_mean"), F.col("n_baseline") / F.col("all_b"), F.col("n_current") / F.col("all_c")
    usual = F.coalesce((a + b) / 2, a, b)
    return rows.select("dimension", "id", "n_baseline", "n_current", "baseline_mean", "current_mean",
                       F.coalesce((p + q) / 2 * (b - a), F.lit(0.0)).alias("rating_effect"), ((q - p) * (usual - F.col("mean"))).alias("mix_effect"))


BEHAVIOUR = ["hour", "weekday", "movie_year", "movie_popularity", "ratings_per_day"]


def behaviour_drift(baseline: DataFrame, current: DataFrame, movies: DataFrame, min_count: int = MIN_COUNT,
                    threshold: float = KS_THRESHOLD) -> DataFrame:
    """Whether people rate at other times, other movies, or more at once than in the baseline; one row per feature.

    Both sides are reduced to counts per hour, movie and (user, day) first;
    all features are read from these.
    """
    both = baseline.select("userId", "movieId", "timestamp", F.lit(1).alias("b"), F.lit(0).alias("c")).unionByName(
        current.select("userId", "movieId", "timestamp", F.lit(0).alias("b"), F.lit(1).alias("c")))
    sums = [F.sum("b").alias("nb"), F.sum("c").alias("nc")]
    day = F.floor(F.col("timestamp") / 86400)
    hours = both.filter("timestamp is not null").groupBy(F.pmod(F.floor(F.col("timestamp") / 3600), F.lit(24 * 7)).alias("hour")).agg(*sums)
    of_movie = both.groupBy("movieId").agg(*sums)
    year = F.regexp_extract("title", r"\(([0-9]{4})\) *$", 1)
    years = of_movie.join(movies.select("movieId", F.when(year != "", year).try_cast("double").alias("value")), "movieId")
    busy = both.filter("timestamp is not null").groupBy("userId", day.alias("day")).agg(*sums)
    # The week that began in 1970 began on a Thursday.
    parts = {"hour": hours.select((F.col("hour") % 24).alias("value"), "nb", "nc"),
             "weekday": hours.select((F.expr("hour div 24 + 3") % 7 + 1).alias("value"), "nb", "nc"),
             "movie_year": years.filter("value is not null").select("value", "nb", "nc"),
             "movie_popularity": of_movie.select(F.col("nb").alias("value"), "nb", "nc"),
             "ratings_per_day": busy.filter("nb > 0").select(F.col("nb").alias("value"), F.lit(1).alias("nb"), F.lit(0).alias("nc")).unionByName(
                 busy.filter("nc > 0").select(F.col("nc").alias("value"), F.lit(0).alias("nb"), F.lit(1).alias("nc")))}
    rows = None
    for name, part in parts.items():
        part = part.select(F.lit(name).alias("feature_name"), F.col("value").cast("double").alias("value"), "nb", "nc")
        rows = part if rows is None else rows.unionByName(part)
    found = histogram_statistics(rows.groupBy("feature_name", "value").agg(F.sum("nb").alias("nb"), F.sum("nc").alias("nc")), ["feature_name"])
    enough = of_movie.agg((F.coalesce(F.sum("nc"), F.lit(0)) >= min_count).alias("enough"))
    names = baseline.sparkSession.createDataFrame([(name,) for name in BEHAVIOUR], "feature_name string")
    ks = F.when(F.col("enough"), F.col("ks"))
    return names.join(found, "feature_name", "left").crossJoin(F.broadcast(enough)).select(
        "feature_name", F.coalesce("n_b", F.lit(0)).alias("n_baseline"), F.coalesce("n_c", F.lit(0)).alias("n_current"),
        F.col("mean_b").alias("baseline_mean"), F.col("mean_c").alias("current_mean"), ks.alias("ks_statistic"),
        F.coalesce(ks > threshold, F.lit(False)).alias("drift"))
