"""Exact positions in time order, and the jobs built on them.

A global ``row_number()`` over an unpartitioned window moves every row into
one task.  Instead, rows are range-partitioned on the full sort key (so a
single hot timestamp is still split by user and movie), sorted inside each
partition, numbered locally, and shifted by the row counts of all earlier
partitions.  The offsets table has one row per partition, so it is
broadcast with a known bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingwatch.functions import batch_id_of
from ratingwatch.session import new_work_dir

# Time order of rating rows: timestamp, then user, movie and rating; nulls
# sort first and NaN after every number, as Spark orders doubles.
TIME_ORDER = ["timestamp", "userId", "movieId", "rating"]


def _order(keys: list[str], descending: bool) -> list[Column]:
    if descending:
        return [F.col(k).desc_nulls_last() for k in keys]
    return [F.col(k).asc_nulls_first() for k in keys]


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_positions(df: DataFrame, keys: list[str] | None = None, descending: bool = False,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``position`` (0-based, exact, no gaps) and ``total`` in the given order.

    Rows that compare equal on every key get consecutive positions in an
    arbitrary order, so keys should make rows unique up to exact repeats.
    """
    keys = keys or TIME_ORDER
    # The scan order breaks ties last, so that many exact copies of one row
    # can still be spread over several range partitions.
    order = _order(keys, descending) + [F.col("_tie").asc()]
    n = _num_partitions(df, num_partitions)
    pid = F.spark_partition_id()
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", pid)
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(pid.cast("long"), 33))
              .drop("_tie"))
    # Both uses below must see the same partitions, so the ranged rows are written once.
    path = new_work_dir(df.sparkSession, "ordered")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("total"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn("position", F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


# Day buckets for narrowing the newest rows: whole UTC days of the Unix
# time, with everything before 1970 in one bucket and everything from 2100
# on (corrupt, e.g. milliseconds) in another, so there are at most ~47,500.
_DAY = 86400
_LAST_DAY = 4102444800 // _DAY


def _day_bucket() -> Column:
    day = F.floor(F.col("timestamp") / F.lit(_DAY))
    return F.greatest(F.least(day, F.lit(_LAST_DAY)), F.lit(-1))


def newest_candidates(rows: DataFrame, n: int) -> DataFrame:
    """A subset of ``rows`` (non-null timestamps) that surely holds the n newest.

    Rows are counted per day bucket (a bounded table); walking it from the
    newest day gives the first day from which at least n rows remain.
    """
    per_day = (rows.groupBy(_day_bucket().alias("d")).agg(F.count(F.lit(1)).alias("c"))
               .orderBy(F.col("d").desc()).collect())
    kept = 0
    for r in per_day:
        kept += r.c
        if kept >= n:
            return rows.filter(_day_bucket() >= r.d)
    return rows


def most_recent_n(ratings: DataFrame, n: int = 1_000_000) -> DataFrame:
    """The n newest rows in time order (rows with a null timestamp left out).

    Only the rows from the newest days that hold at least n rows are
    ranked exactly; with fewer than n rows in all, every row is returned.
    """
    rows = ratings.filter(F.col("timestamp").isNotNull())
    candidates = newest_candidates(rows, n)
    if candidates is rows:
        return rows
    ranked = with_positions(candidates, descending=True)
    return ranked.filter(F.col("position") < n).drop("position", "total")


def temporal_split(ratings: DataFrame, ratio: float = 0.7, label: str = "data_split") -> DataFrame:
    """The first floor(ratio * m) rows in time order are 'train', the rest 'test'."""
    rows = ratings.filter(F.col("timestamp").isNotNull())
    ranked = with_positions(rows)
    cut = F.floor(F.lit(float(ratio)) * F.col("total").cast("double"))
    return (ranked.withColumn(label, F.when(F.col("position") < cut, "train").otherwise("test"))
            .drop("position", "total"))


def newest_split(ratings: DataFrame, n: int = 1_000_000, ratio: float = 0.7,
                 label: str = "data_split") -> DataFrame:
    """Keep the n newest rows and split them by time, in one ranking pass.

    Only the newest days that hold at least n rows are ranked.  Positions
    are taken newest first; of the m kept rows, the one at descending
    position d is at ascending position m - 1 - d.
    """
    rows = newest_candidates(ratings.filter(F.col("timestamp").isNotNull()), n)
    ranked = with_positions(rows, descending=True)
    kept = F.least(F.col("total"), F.lit(n))
    ascending = kept - 1 - F.col("position")
    cut = F.floor(F.lit(float(ratio)) * kept.cast("double"))
    return (ranked.filter(F.col("position") < n)
            .withColumn(label, F.when(ascending < cut, "train").otherwise("test"))
            .drop("position", "total"))


def slice_batches(ratings: DataFrame, k: int = 5, keep: list[int] | None = None) -> DataFrame:
    """Cut time-ordered rows into k slices of floor(m / k) rows, tagged 'batch_w{i}'.

    The remainder after k full slices is dropped; ``keep`` selects slice
    numbers (1-based).  ``ingested_at`` is null until a load stamps it.
    """
    ranked = with_positions(ratings)
    size = F.floor(F.col("total") / F.lit(k))
    slice_no = (F.floor(F.col("position") / size) + 1).cast("int")
    out = (ranked.filter((size > 0) & (F.col("position") < size * k))
           .withColumn("_slice", slice_no))
    if keep is not None:
        out = out.filter(F.col("_slice").isin([int(i) for i in keep]))
    return out.select("userId", "movieId", "rating", "timestamp",
                      batch_id_of(F.col("_slice")).alias("batch_id"),
                      F.lit(None).cast("timestamp_ntz").alias("ingested_at"))
