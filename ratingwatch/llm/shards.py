"""Stable sharding by jump consistent hashing.

A key's shard depends on the key and the number of shards alone, without a
ring table.  Adding a shard moves only the rows that the new shard takes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingwatch.llm.positions import running_total

SLOT_BUCKETS = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each unsigned 64-bit key."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    left = np.arange(len(keys))
    while len(left):
        state[left] = state[left] * np.uint64(2862933555777941757) + np.uint64(1)
        jump = ((shard[left] + 1) * (2.0**31 / ((state[left] >> np.uint64(33)).astype(np.float64) + 1))).astype(np.int64)
        left, jump = left[jump < shards], jump[jump < shards]
        shard[left] = jump
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; null keys share one shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int, grown: int | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 within the shard) and ``grown_shard``.

    ``grown_shard`` is the row's shard once there are ``grown`` shards (one
    more by default).  Columns of these names in the input are replaced.
    Slots follow the order of hashed keys, so a rerun gives the same slots;
    rows that repeat a key get neighbouring slots.  An empty table stays
    empty.
    """
    row = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.col(f"`{key}`").alias("key"))
    placed = (row.withColumn("shard", shard_of(F.col("key"), shards))
              .withColumn("grown_shard", shard_of(F.col("key"), grown or shards + 1))
              .withColumn("bucket", F.pmod(F.xxhash64(F.lit(1), "key"), F.lit(SLOT_BUCKETS))))
    placed = running_total(placed, "shard", "bucket", ["key"], F.lit(1), "slot")
    added = ["shard", "slot", "grown_shard"]
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c.lower() not in added]
    return placed.select(*kept, "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
