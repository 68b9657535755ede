"""Batch-file handling for ingestion: pick, type-check, stamp and count batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingwatch.functions import BATCH_PREFIX, as_of_literal, batch_id_of, batch_no, is_valid

_INTEGER = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
_FLOATING = (T.DoubleType, T.FloatType, T.DecimalType)


def batch_name(n: int) -> str:
    return f"{BATCH_PREFIX}{int(n)}"


def batch_file(incoming: DataFrame, n: int) -> DataFrame:
    """Rows of the arrived file batch_w{n}.parquet."""
    return incoming.filter(F.col("file_name") == f"{batch_name(n)}.parquet")


def check_batch_types(schema: T.StructType) -> None:
    """Integer userId, movieId and timestamp and a floating rating, or a TypeError."""
    types = {f.name: f.dataType for f in schema.fields}
    for col in ("userId", "movieId", "timestamp"):
        if col not in types or not isinstance(types[col], _INTEGER):
            raise TypeError(f"batch column {col} must be an integer, got {types.get(col)}")
    if "rating" not in types or not isinstance(types["rating"], _FLOATING):
        raise TypeError(f"batch column rating must be floating, got {types.get('rating')}")


def stamp_batch(rows: DataFrame, n: int, as_of, keep_file_name: bool = False) -> DataFrame:
    """Set ingested_at = as_of; set batch_id = 'batch_w{n}' only if it is null on every row.

    The all-null test is a one-row aggregate attached to every row, so the
    decision is made once for the whole file.
    """
    flag = rows.agg((F.count("batch_id") == 0).alias("_all_null"))
    cols = ["userId", "movieId", "rating", "timestamp"]
    out = rows.crossJoin(flag).select(
        *cols,
        F.when(F.col("_all_null"), F.lit(batch_name(n))).otherwise(F.col("batch_id")).alias("batch_id"),
        as_of_literal(as_of).alias("ingested_at"),
        *(["file_name"] if keep_file_name else []))
    return out


def buffer_entries(buffer: DataFrame) -> DataFrame:
    """One load entry per non-null buffer batch: its row count, status 'completed'."""
    return (buffer.filter(F.col("batch_id").isNotNull()).groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("record_count"))
            .withColumn("status", F.lit("completed")))


def next_batch(buffer: DataFrame, last: int = 8) -> DataFrame:
    """The lowest n in 1..last whose exact id batch_w{n} has no buffer row (gaps first)."""
    spark = buffer.sparkSession
    present = buffer.filter(F.col("batch_id").isNotNull()).select("batch_id").distinct()
    wanted = spark.range(1, last + 1).select(F.col("id").cast("int").alias("n"),
                                             batch_id_of(F.col("id")).alias("batch_id"))
    missing = wanted.join(present, "batch_id", "left_anti")
    return missing.agg(F.min("n").alias("next_n")).select(
        F.col("next_n").cast("int").alias("next_n"),
        F.when(F.col("next_n").isNotNull(), batch_id_of(F.col("next_n"))).alias("batch_id"))


def incoming_preview(incoming: DataFrame, lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    """Per arrived file: rows, the batch id a load would stamp, and what it would keep aside.

    A file named batch_w{n}.parquet gets 'batch_w{n}' only when no row carries
    a batch id; rows whose (stamped or delivered) id is not exactly that name
    would be quarantined.  Ratings outside [lo, hi] or missing are counted
    too, as loads take them as they are.
    """
    name = F.regexp_extract(F.col("file_name"), r"^(batch_w[0-9]+)\.parquet$", 1)
    per_file = incoming.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("batch_id").alias("n_with_batch_id"),
        F.count_if(F.col("batch_id") == name).alias("_own"),
        F.count_if(~is_valid("rating")).alias("n_missing_rating"),
        F.count_if(is_valid("rating") & ~F.col("rating").between(lo, hi)).alias("n_out_of_range"))
    stamped = F.when(F.col("n_with_batch_id") == 0, name)
    accepted = F.when(name == "", F.lit(0)).when(F.col("n_with_batch_id") == 0, F.col("n_rows")) \
        .otherwise(F.col("_own"))
    return (per_file.select(
        "file_name", "n_rows", "n_with_batch_id", F.when(name != "", stamped).alias("stamped_batch_id"),
        accepted.cast("long").alias("n_accepted"),
        (F.col("n_rows") - accepted).cast("long").alias("n_quarantined"),
        "n_missing_rating", "n_out_of_range")
        .orderBy(batch_no(F.when(name != "", name)).asc_nulls_last(), "file_name"))
