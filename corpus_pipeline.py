"""Prepare a document table for training: clean, deduplicate, mix and tokenise.

``run`` applies the STAGES in order to the documents of a data folder.  Each
stage is a function of (spark, docs, data_dir); its result is written as
Parquet and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingwatch.llm import byte_bpe, line_quality, line_windows, shingle_join, source_mix
from ratingwatch.llm.queries import n_words, rank_file
from ratingwatch.llm.work import bound_batches, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules; the line model is fitted on the folder's labels."""
    bound_batches(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = line_quality.fit_line_model(docs, labels, "doc_id", "text", "quality")
    return docs.where(line_quality.judge(F.col("text"), model)["kept"])


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of three or more lines, or of 50 or more words, that stand earlier in the corpus; documents left without words go."""
    bound_batches(spark)
    left = line_windows.remove_repeats(docs, "doc_id", "text").where(n_words(F.col("text")) > 0)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows without an id stay."""
    bound_batches(spark)
    linked = shingle_join.link_documents(docs, "doc_id", "text", words=5, percent=80)
    first = linked.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources, weighted 5 : 2 : 1 in turn, make up one and a half times the corpus.

    The rows come in the order of the mix, so any long stretch of them is close to the targets.  A document that
    is taken in part is taken whole; a repeat only if half of it or more is.
    """
    plan = source_mix.mix_sources(docs, "doc_id", "source", n_words(F.col("text")), weights=(5, 2, 1), share=1.5, each_repeat=True)
    copies = (plan.where("repeat = 0 or 2 * taken >= size").groupBy(F.col("doc_id").alias("_id"), "repeat")
              .agg(F.min("first_slot").alias("_slot")).drop("repeat"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
            .repartitionByRange("_slot").sortWithinPartitions("_slot").select(docs.columns))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    bound_batches(spark)
    return docs.select("doc_id", "source", byte_bpe.encode(F.col("text"), rank_file()).alias("tokens"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", cut_repeats),
    ("near duplicates", keep_one_of_each),
    ("source mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
