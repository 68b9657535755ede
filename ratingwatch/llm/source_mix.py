"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equally many tokens.  Golden-ratio points,
mapped through the sources' cumulative target shares, name each slot's source,
so every stretch of the mix is close to the targets.  The n-th slot of a source
takes the n-th block of its shuffled documents, which repeat from the start
once all are used.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingwatch.llm.positions import running_total
from ratingwatch.llm.work import stored

# Slots per chunk in which a source's slots are ranked, and parts of a source in which its documents are lined up.
SLOT_CHUNK, SOURCE_PARTS = 1 << 16, 4096
GOLDEN_STEP = 0x9E3779B97F4A7C15  # 2**64 divided by the golden ratio


def target_tokens(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Tokens per source: ``share`` of all tokens dealt by weight, at most ``most`` times a source's size.

    What a full source can't take is dealt again among the others.  When all
    are full, the mix ends up smaller than asked.
    """
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _slots(spark, quotas: list[int]) -> DataFrame:
    """One row per slot of the mix: slot, source (its number) and n (its place among the source's slots)."""
    total = sum(quotas)
    ends = np.cumsum(quotas, dtype=np.float64) / max(total, 1)

    @F.pandas_udf("int")
    def source_at(slot: pd.Series) -> pd.Series:
        point = (slot.to_numpy(np.uint64) + np.uint64(1)) * np.uint64(GOLDEN_STEP)
        at = np.searchsorted(ends, (point >> np.uint64(11)) * 2.0**-53, side="right")
        return pd.Series(np.minimum(at, len(ends) - 1).astype(np.int32))

    slots = (spark.range(total).select(F.col("id").alias("slot"), source_at("id").alias("source"))
             .withColumn("chunk", F.col("slot").bitwiseAND(F.lit(~(SLOT_CHUNK - 1)))))
    ranked = running_total(slots, "source", "chunk", ["slot"], F.lit(1), "n").select("slot", "source", "n")
    quota = spark.createDataFrame(list(enumerate(quotas)), "source int, quota long")
    # The points miss a quota by a few slots at most: surplus slots go, missing ones follow at the end.
    missing = (quota.join(slots.groupBy("source").agg(F.count("*").alias("had")), "source", "left")
               .withColumn("had", F.coalesce("had", F.lit(0)))
               .where("had < quota")
               .select("source", F.explode(F.sequence("had", F.col("quota") - 1)).alias("n"))
               .select((F.lit(total) + F.col("n") * len(quotas) + F.col("source")).alias("slot"), "source", "n"))
    return ranked.join(F.broadcast(quota), "source").where("n < quota").select("slot", "source", "n").unionByName(missing)


def mix_sources(docs: DataFrame, key: str, source: str, size: Column, weights: Sequence[float], share: float,
                most: float = 2.0, block_tokens: int = 128, each_repeat: bool = False) -> DataFrame:
    """Plan the mix: one row per document with what the mix takes of it.

    With ``each_repeat``, one row per time that a document is taken instead:
    key, size, repeat (from 0), taken and first_slot; the order of the slots
    is that of the mix.

    Returns key, size, source_size, target (of its source), taken (tokens,
    repeats counted) and first_slot (the first slot it appears in, null when
    it isn't taken).  Sources, in code-point order with null last, get the
    weights in turn, repeating.  ``share`` is the size of the mix relative to
    the corpus; no document is taken more than ``most`` times.  Null sizes
    count as 0; such documents are returned with nothing taken.  Rows that
    repeat a key count as documents of their own.  An empty table gives none.

    One row per source goes through the driver.  All else is spread: a
    source's documents are lined up in parts, and blocks meet slots in a join
    on (source, block), whose keys are even.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("name"),
                               F.coalesce(size.cast("long"), F.lit(0)).alias("size"))
                   .withColumn("copy", F.monotonically_increasing_id()), "sizes")
    totals = sorted(((r["name"], r["total"]) for r in sized.groupBy("name").agg(F.sum("size").alias("total")).collect()),
                    key=lambda x: (x[0] is None, x[0] or ""))
    cycle = list(itertools.islice(itertools.cycle(weights), len(totals)))
    targets = target_tokens([t for _, t in totals], cycle, share, most)
    quotas = [-(-round(t) // block_tokens) for t in targets]
    about = spark.createDataFrame([(i, n, t, g, round(g)) for i, ((n, t), g) in enumerate(zip(totals, targets))],
                                  "source int, name string, source_size long, target double, goal long")
    lined = (sized.join(F.broadcast(about), sized["name"].eqNullSafe(about["name"])).drop("name")
             .withColumn("part", F.pmod(F.xxhash64("key"), F.lit(SOURCE_PARTS))))
    lined = running_total(lined, "source", "part", ["key", "copy"], F.col("size"), "start")
    # Where a document lies in its source's stream, once per repeat, cut at the source's goal and into blocks.
    repeats = F.sequence(F.lit(0), F.lit(int(np.ceil(most)) - 1))
    pieces = (lined.where("size > 0").select("copy", "source", "size", "goal", "start", "source_size", F.explode(repeats).alias("repeat"))
              .withColumn("start", F.col("start") + F.col("repeat") * F.col("source_size"))
              .withColumn("end", F.least(F.col("start") + F.col("size"), "goal")).where("start < end")
              .select("copy", "source", "start", "end", "repeat",
                      F.explode(F.sequence(F.expr(f"start div {block_tokens}"), F.expr(f"(end - 1) div {block_tokens}"))).alias("n"))
              .withColumn("tokens", F.least("end", (F.col("n") + 1) * block_tokens) - F.greatest("start", F.col("n") * block_tokens)))
    taken = (pieces.join(_slots(spark, quotas), ["source", "n"]).groupBy("copy", *["repeat"] * each_repeat)
             .agg(F.sum("tokens").alias("taken"), F.min("slot").alias("first_slot")))
    if each_repeat:
        return lined.join(taken, "copy").select(F.col("key").alias(key), "size", "repeat", "taken", "first_slot")
    return (lined.join(taken, "copy", "left")
            .select(F.col("key").alias(key), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot"))
