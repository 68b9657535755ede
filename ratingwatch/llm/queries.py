"""The corpus operators applied to the tables of a data folder, one ``(spark, data_dir)`` function each."""

from __future__ import annotations

import functools
import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingwatch.llm import (
    byte_bpe, language_id, line_quality, line_windows, one_bit_search, prefix_trie, secret_scan, shards, shingle_join, source_mix, token_alignment,
    token_files, warc)
from ratingwatch.llm.work import bound_batches
from ratingwatch.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def n_words(text: Column) -> Column:
    """Number of words, split at ASCII white space; null for null."""
    return F.regexp_count(text, F.lit(WORD))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A file of the tokenizer folder (by default TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def rank_file(folder: str | None = None) -> bytes:
    """The byte-level vocabulary in the tokenizer folder."""
    return tokenizer_file("byte_bpe_50k.tiktoken", folder)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids, decode them again, and give digests of both."""
    ranks = rank_file()
    docs = _table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return docs.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("decoded")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets of each known form per document and list all suspicious spans."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = [form.kind for form in secret_scan.FORMS]
    docs = _table(spark, data_dir, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    return docs.select(
        "doc_id", *[count(kind) for kind in base],
        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(base))).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 24 shards by its id, with its slot there and its shard once a 25th is added."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shards.assign_shards(docs, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources 5 : 2 : 1, in turn, to one and a half times the corpus; no source more than twice."""
    docs = _table(spark, data_dir, "documents")
    return source_mix.mix_sources(docs, "doc_id", "source", n_words(F.col("text")), weights=(5, 2, 1), share=1.5)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document and whether it is kept, with a line model fitted on the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = line_quality.fit_line_model(docs, _table(spark, data_dir, "labels"), "doc_id", "text", "quality")
    return docs.select("doc_id", line_quality.judge(F.col("text"), model).alias("found")).select(
        "doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines", "found.n_repeat_words",
        "found.base_failed", "found.kept", "found.content_share")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives under the shared work folder and read every record back."""
    folder = new_work_dir(spark, "warc")
    index = warc.write_archives(_table(spark, data_dir, "pages"), folder, "page_id", "url", "html")
    return warc.read_records(index, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    return one_bit_search.nearest(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0, k=5)


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates: at least 80% of five-word shingles in common, over any number of steps."""
    return shingle_join.link_documents(_table(spark, data_dir, "documents"), "doc_id", "text", words=5, percent=80)


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of three or more lines, or of 50 or more words, that stand earlier in the corpus."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_windows.remove_repeats(docs, "doc_id", "text")


def write_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and write them as shuffled sequences of 2,048 tokens; one row per file, with its digest."""
    ranks, folder = rank_file(), new_work_dir(spark, "tokens")
    cut = token_files.sequences(_table(spark, data_dir, "documents"), F.col("text"), ranks, length=2048, end=50256)
    return token_files.write_token_files(cut, folder, key=1, per_file=4096)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level tokens of every document with those of the piece model."""
    first = functools.partial(byte_bpe.vocabulary, rank_file())
    second = functools.partial(token_alignment.piece_tokenizer, tokenizer_file("piece_bpe_32k.model"))
    return token_alignment.align_tokens(_table(spark, data_dir, "documents"), "doc_id", "text", first, second, _digest).withColumnRenamed(
        "groups", "groups_sha256")


def describe_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the conversations' prefix trie, each with a digest of the conversations that end there."""
    trie = prefix_trie.build_trie(turns, conversations)
    return (trie.nodes.join(prefix_trie.digest_ends(trie.ends).withColumnRenamed("node", "conv_id"), ["conv_id", "depth"], "left")
            .fillna({"ends_sha256": _digest("")}))


def tell_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by models fitted on two thirds of the labelled ones; ``held_out`` marks the rest."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    folder = language_id.fit_languages(docs.where(~held_out), "text", "lang")
    return docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), folder).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
