"""Cleaning and data-quality checks of rating tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingwatch.functions import clean_value, epoch_to_ntz, is_valid, is_valid_ts
from ratingwatch.operators.ordering import most_recent_n

KEY = ["userId", "movieId", "timestamp"]
RATING_MIN, RATING_MAX = 0.5, 5.0


def clean_ratings(raw: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX) -> DataFrame:
    """Complete, in-range rows with a sane time; one row per key holding the largest rating.

    Keys seldom repeat, so rows are dealt out by key before they are grouped:
    a task then holds the keys of one shuffle partition, however much of the
    table it reads.
    """
    ok = (F.col("userId").isNotNull() & F.col("movieId").isNotNull() & is_valid("rating")
          & F.col("rating").between(lo, hi) & is_valid_ts("timestamp"))
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (raw.filter(ok).repartition(parts, *KEY).groupBy(*KEY).agg(F.max("rating").alias("rating"))
            .withColumn("rated_at", epoch_to_ntz("timestamp")))


def filter_low_activity(ratings: DataFrame, min_user: int = 20, min_movie: int = 5) -> DataFrame:
    """Keep rows whose user and movie both have enough rows, counted once on the input.

    Counts are aggregated per key (partial aggregation absorbs hot keys), and
    the surviving key sets are applied with semi joins, which adaptive
    execution broadcasts when a key set is small.
    """
    users = (ratings.groupBy("userId").agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") >= min_user).select("userId"))
    movies = (ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") >= min_movie).select("movieId"))
    cols = ratings.columns
    return ratings.join(users, "userId", "left_semi").join(movies, "movieId", "left_semi").select(*cols)


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: total rows, non-null values (NaN counts as present), passed."""
    cols = cols or df.columns
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 *[F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"nn_{i}").alias("non_null"))
                      for i, c in enumerate(cols)])
    return (agg.select("total_rows", F.inline(pairs))
            .select("column_name", "total_rows", "non_null",
                    (F.col("non_null") == F.col("total_rows")).alias("passed")))


def range_check(df: DataFrame, col: str = "rating", lo: float = RATING_MIN,
                hi: float = RATING_MAX) -> DataFrame:
    v = clean_value(col)
    agg = df.agg(F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean"))
    return agg.withColumn(
        "in_range", F.coalesce((F.col("min") >= lo) & (F.col("max") <= hi), F.lit(True)))


def duplicate_keys(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or KEY
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1).orderBy(*keys))


def split_time_ranges(ratings: DataFrame) -> DataFrame:
    spark = ratings.sparkSession
    labelled = (ratings.filter(F.col("data_split").isin("train", "test"))
                .select("data_split", "timestamp", F.lit(False).alias("_marker"))
                .unionByName(spark.createDataFrame(
                    [("train", None, True), ("test", None, True)],
                    "data_split string, timestamp long, _marker boolean")))
    agg = labelled.groupBy("data_split").agg(
        F.count_if(~F.col("_marker")).alias("n_rows"),
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    both = Window.partitionBy()
    train_last = F.max(F.when(F.col("data_split") == "train", F.col("_last"))).over(both)
    test_first = F.max(F.when(F.col("data_split") == "test", F.col("_first"))).over(both)
    return agg.select(
        "data_split", "n_rows", epoch_to_ntz("_first").alias("earliest"),
        epoch_to_ntz("_last").alias("latest"),
        F.coalesce(train_last <= test_first, F.lit(False)).alias("train_before_test")
    ).orderBy(F.col("data_split").desc())


# Type families the working set must have, by column.
_FAMILIES = {
    "userId": (T.IntegerType, T.LongType, T.ShortType, T.ByteType),
    "movieId": (T.IntegerType, T.LongType, T.ShortType, T.ByteType),
    "timestamp": (T.IntegerType, T.LongType, T.ShortType, T.ByteType),
    "rating": (T.DoubleType, T.FloatType, T.DecimalType),
    "data_split": (T.StringType, T.VarcharType, T.CharType),
    "loaded_at": (T.TimestampType, T.TimestampNTZType),
}


def schema_ok(schema: T.StructType) -> bool:
    types = {f.name: f.dataType for f in schema.fields}
    return all(c in types and isinstance(types[c], fam) for c, fam in _FAMILIES.items())


def validate_schema(ratings: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX) -> DataFrame:
    """One row per rule: violations (rows breaking it) and passed."""
    cols = set(ratings.columns)

    def has(c):
        return c in cols

    rating = F.col("rating") if has("rating") else F.lit(None).cast("double")
    rules = [
        ("userId_not_null", F.col("userId").isNull() if has("userId") else F.lit(True)),
        ("movieId_not_null", F.col("movieId").isNull() if has("movieId") else F.lit(True)),
        ("rating_not_null", ~is_valid(rating)),
        ("timestamp_not_null", F.col("timestamp").isNull() if has("timestamp") else F.lit(True)),
        ("rating_range", is_valid(rating) & ~rating.between(lo, hi)),
        ("rating_step", is_valid(rating) & rating.between(lo, hi) & ((rating * 2) != F.floor(rating * 2))),
        ("split_label", ~F.coalesce(F.col("data_split").isin("train", "test"), F.lit(False))
         if has("data_split") else F.lit(True)),
    ]
    agg = ratings.agg(*[F.count_if(cond).alias(name) for name, cond in rules])
    schema_violations = 0 if schema_ok(ratings.schema) else 1
    pairs = F.array(
        F.struct(F.lit("schema").alias("rule"), F.lit(schema_violations).cast("long").alias("violations")),
        *[F.struct(F.lit(name).alias("rule"), F.col(name).cast("long").alias("violations"))
          for name, _ in rules])
    return agg.select(F.inline(pairs)).withColumn("passed", F.col("violations") == 0)


def sample_check(raw: DataFrame, n: int = 1_000_000) -> DataFrame:
    """Mean rating of the full export against the newest-n sample, and the sample's range."""
    sample = most_recent_n(raw, n)
    full = raw.agg(F.count(F.lit(1)).alias("n_full"), F.avg(clean_value("rating")).alias("full_mean"))
    samp = sample.agg(F.count(F.lit(1)).alias("n_sample"),
                      F.avg(clean_value("rating")).alias("sample_mean"),
                      F.min("timestamp").alias("sample_first"), F.max("timestamp").alias("sample_last"))
    return full.crossJoin(samp).select("n_full", "n_sample", "full_mean", "sample_mean",
                                       "sample_first", "sample_last")


def _usable(lo: float, hi: float) -> Column:
    return is_valid("rating") & F.col("rating").between(lo, hi)


def unusable_rows(buffer: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX) -> DataFrame:
    """Buffer rows without a batch or without a rating in [lo, hi]."""
    return buffer.filter(F.col("batch_id").isNull() | ~_usable(lo, hi))


def one_row_per_rating(buffer: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX) -> DataFrame:
    """Of usable rows with the same user, movie and second, the one that was loaded first, whole.

    An unknown load time counts as latest.  Ties go to the larger rating,
    then the lower batch id, then the larger prediction (NaN after numbers,
    null last).  The choice is a plain minimum, so repeats are reduced before
    the shuffle.
    """
    predicted = F.col("predicted_rating")
    order = F.struct(F.col("ingested_at").isNull().alias("unknown"), "ingested_at", (-F.col("rating")).alias("down"), "batch_id",
                     F.when(predicted.isNull(), 2).when(F.isnan(predicted), 1).otherwise(0).alias("kind"), (-predicted).alias("less"),
                     "predicted_rating")
    best = buffer.filter(F.col("batch_id").isNotNull() & _usable(lo, hi)).groupBy(*KEY).agg(F.min(order).alias("best"))
    return best.select(*KEY, (-F.col("best.down")).alias("rating"), "best.batch_id", "best.ingested_at", "best.predicted_rating")


def rejected_ratings(raw: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX) -> DataFrame:
    """The rows that clean_ratings rejects, each with the first rule that it breaks."""
    missing = F.lit(False)
    for c in [*KEY, "rating"]:
        missing = missing | F.col(c).isNull()
    rule = (F.when(missing, "missing_value").when(F.isnan("rating"), "rating_not_a_number")
            .when(~F.col("rating").between(lo, hi), "rating_out_of_range").when(~is_valid_ts("timestamp"), "time_out_of_range"))
    return raw.withColumn("rule", rule).filter(F.col("rule").isNotNull())
