"""Exact running totals over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: str, bucket: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows are ordered by ``bucket``, then by ``order``.  Only one bucket of a
    group is ever sorted in one task: totals per bucket are summed first and
    give each bucket its offset.  The caller picks a bucket that depends on
    the row alone and splits every group evenly.  ``group`` and ``bucket``
    must not be null.  The rows are evaluated twice, so they should be cheap
    to read.
    """
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
               .select(group, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(offsets, [group, bucket])
            .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_offset"))
