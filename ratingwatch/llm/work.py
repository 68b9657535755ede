"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingwatch.session import new_work_dir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows as Parquet below ``spark.checkpoint.dir`` and read them back.

    This cuts the lineage, so a lost executor costs no recomputation of what
    led to the rows, and evaluates them once however often they are used.
    """
    folder = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


# A key with more than this share of all counted rows (one in so many) is spread, so no more than so many keys are.
SHARES = 1000


def join_spread(rows: DataFrame, found: DataFrame, keys: list[str], by: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``found``, which has one row per combination of ``keys`` and says in ``n`` how many rows have it.

    Rows of a frequent key are divided into parts by the columns ``by``, and
    its row in ``found`` is repeated for each part, so no task gets them all.
    ``found`` is read several times and should be stored.  ``n`` isn't
    returned.
    """
    total = found.agg(F.sum("n")).first()[0] or 1
    found = found.withColumn("_parts", F.expr(f"1 + n * {SHARES} div {total}")).drop("n")
    often = F.broadcast(found.where("_parts > 1").select(*keys, "_parts"))
    rows = rows.join(often, keys, "left").withColumn("_part", F.coalesce(F.pmod(F.xxhash64(*by), "_parts"), F.lit(0))).drop("_parts")
    spread = found.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    return rows.join(spread, [*keys, "_part"], how).drop("_part")


def bound_batches(spark: SparkSession) -> None:
    """Let Python steps take texts in batches of about 8 MB, as 10,000 long texts may not fit a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def in_parts(batch: pa.RecordBatch, text: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """All rows of a batch, in stretches with about ``size`` bytes of ``text`` each; a longer text stays whole."""
    part = np.cumsum(pc.binary_length(batch[text]).fill_null(0).to_numpy(), dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(part)]):
        yield batch.slice(start, end - start)
