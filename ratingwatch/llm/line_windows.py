"""Remove passages that repeat across a corpus, by overlapping windows of consecutive lines and of words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ratingwatch.llm.work import in_parts, join_spread, stored

# Repeated passages of PASSAGE words are always found: each stretch of that length holds a window of RUN words that is compared.
PASSAGE, RUN = 50, 25
# Columns of a window: ``place`` holds the text's mark and, in its lower half, the window's first word.
WINDOW = ["place", "hash", "check", "end"]
WHITE = b" \t\x0b\f\r"
WORD, KEPT = re.compile(rb"[^ \t\x0b\f\r]+"), re.compile(rb"\0+")


def _over(values: np.ndarray, n: int, take: Callable) -> np.ndarray:
    """``take`` over every n consecutive values, by doubling; windows may count values twice."""
    size = 1
    while 2 * size <= n:
        values, size = take(values[:-size], values[size:]), 2 * size
    return take(values[:max(0, len(values) - n + size)], values[n - size:])


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = (a * np.uint64(0x9E3779B97F4A7C15) ^ b) * np.uint64(0xC2B2AE3D27D4EB4F)
    return total ^ total >> np.uint64(29)


def _hashes(each: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of every n consecutive values: of all n, and of the first half."""
    whole = _over(each, n, _mix)
    return whole, _over(each, (n + 1) // 2, _mix)[:len(whole)]


def windows_of(texts: list[bytes | None], window: int) -> np.ndarray:
    """The compared windows of texts, one a column: the text's place in the list, hash, check, and the words spanned (start, end).

    These are all runs of ``window`` lines with words, and of the runs of RUN
    words those whose hash is the smallest among neighbours.  The choice
    depends on the words alone, so a passage has the same ones wherever it stands.
    """
    lines, words, sizes, line_of, first = [], [], [], [], [0]
    for i, text in enumerate(texts):
        for line in (text or b"").split(b"\n"):
            if found := line.split():
                lines.append(line.strip(WHITE))
                words += found
                sizes.append(len(found))
                line_of.append(i)
        first.append(len(words))
    first, line_of, ends = np.array(first), np.array(line_of, np.int64), np.cumsum([0, *sizes])
    word_of = np.repeat(np.arange(len(texts)), np.diff(first))
    out = [np.empty((5, 0), np.int64)]

    def add(at: np.ndarray, whole: np.ndarray, half: np.ndarray, start: np.ndarray, end: np.ndarray, owner: np.ndarray) -> None:
        of = owner[at]
        # 96 bits tell windows apart; more would only be carried through the shuffles.
        out.append(np.stack([of, whole[at].view(np.int64), (half[at] >> np.uint64(32)).view(np.int64), start[at] - first[of], end[at] - first[of]]))

    if len(lines) >= window:
        whole, half = _hashes(np.fromiter((xxhash.xxh3_64_intdigest(line, 1) for line in lines), np.uint64, len(lines)), window)
        add(np.flatnonzero(line_of[:len(whole)] == line_of[window - 1:]), whole, half, ends, ends[window:], line_of)
    if len(words) >= PASSAGE:
        whole, half = _hashes(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), RUN)
        near = PASSAGE - RUN + 1
        least = _over(whole, near, np.minimum)
        least[word_of[:len(least)] != word_of[PASSAGE - 1:]] = 0  # no passage goes on in the next text
        edge = np.zeros(near - 1, np.uint64)
        start = np.arange(len(whole))
        add(np.flatnonzero(_over(np.concatenate([edge, least, edge]), near, np.maximum) == whole), whole, half, start, start + RUN, word_of)
    return np.concatenate(out, 1)


def window_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The windows of all texts, as rows of ``key`` and WINDOW.

    A text's words take many times its size in memory, so few texts are taken apart at a time.
    """
    for batch in (part for whole in batches for part in in_parts(whole, "text")):
        owner, whole, check, start, end = windows_of(batch["text"].cast(pa.binary()).to_pylist(), window)
        mark = batch["mark"].fill_null(0).to_numpy()[owner]
        found = [mark << 32 | start, whole, check, end]
        yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(owner)), *map(pa.array, found)], names=["key", *WINDOW])


def cut_words(text: bytes, runs: list[dict[str, int]]) -> tuple[bytes, int]:
    """The text without these runs of words, and the number of lines that went as a whole."""
    n = max(run["end"] for run in runs)
    gone, inside = bytearray(n), bytearray(n + 1)
    for start, end in ((run["start"], run["end"]) for run in runs):
        gone[start:end] = b"\1" * (end - start)
        inside[start + 1:end] = b"\1" * (end - start - 1)
    left, at, removed = [], 0, 0
    for line in text.split(b"\n"):
        size = len(line.split())
        lost = gone[at:at + size]
        if lost.count(1) == size if size else at < n and inside[at]:
            removed += 1
        elif 1 in lost:
            # Kept stretches keep their white space; one space stands for what went between them.
            words, parts = [word.span() for word in WORD.finditer(line)], []
            for kept in KEPT.finditer(lost.ljust(size, b"\0")):
                a, b = kept.span()
                parts.append(line[words[a][0] if a else 0:words[b - 1][1] if b < size else len(line)])
            left.append(b" ".join(parts))
        else:
            left.append(line)
        at += size
    return b"\n".join(left), removed


def remove_repeats(docs: DataFrame, key: str, text: str, window: int = 3) -> DataFrame:
    """Cut repeated passages: what stood earlier in the corpus is removed, if it is ``window`` lines or PASSAGE words long.

    Earlier means in a document with a smaller key, or further up in the same
    one.  Lines count without the white space around them; blank lines are
    passed over, so they neither break a window nor fill one, and go only
    where they lie inside a removed one.  Windows overlap, so a longer
    passage of lines goes as a whole.

    A passage of words may start and end anywhere in a line and be broken into
    lines differently.  Fewer than RUN + 1 of its words stay at either end;
    shorter ones, from RUN words, may go too.

    Returns the documents with the shorter ``text`` and two more columns,
    ``n_lines`` and ``n_removed`` (lines that went as a whole), which replace
    columns of these names.  Null and empty texts stay as they are.  Rows that
    repeat both key and text count as one document and get the same result.

    A window that very many documents share is looked up in parts, so its
    copies are spread over tasks.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"), F.col(f"`{key}`").alias("key"),
                       F.col(f"`{text}`").alias("text")).withColumn("mark", F.shiftright(F.xxhash64("text"), 32))
    told = StructType([StructField("key", rows.schema["key"].dataType), *(StructField(name, LongType()) for name in WINDOW)])
    windows = rows.select("key", "mark", "text").mapInArrow(lambda batches: window_rows(batches, window), told)
    place = F.struct("key", "place")
    first = windows.groupBy("hash", "check").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = join_spread(windows, stored(first, "repeated"), ["hash", "check"], ["key", "place"]).where(place > F.col("first"))
    start = F.col("place").bitwiseAND(F.lit(2**32 - 1))
    covered = (later.groupBy("key", F.shiftright("place", 32).alias("mark")).agg(F.collect_set(F.struct(start.alias("start"), "end")).alias("runs"))
               .select(F.col("key").alias("_key"), F.col("mark").alias("_mark"), "runs"))
    found = rows.join(covered, F.col("key").eqNullSafe(F.col("_key")) & (F.col("mark") == F.col("_mark")), "left")

    @F.arrow_udf("struct<text:string,removed:int>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        done = [cut_words(t.as_py(), run.as_py()) if t.is_valid else (None, 0) for t, run in zip(texts.cast(pa.binary()), runs)]
        left = pa.array([t for t, _ in done], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([left, pa.array([n for _, n in done], pa.int32())], names=["text", "removed"])

    # Only texts that lose something go through Python.
    found = found.withColumn("cut", cut(F.when(F.col("runs").isNotNull(), F.col("text")), F.col("runs")))
    left = F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.col("cut.text"))
    kept = [left.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    return found.select(*kept, F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines"),
                        F.col("cut.removed").alias("n_removed"))
