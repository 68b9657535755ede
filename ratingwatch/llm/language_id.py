"""Tell the language of texts by interpolated Kneser-Ney models of characters, one per language.

A model predicts each character of a word from those before it; the language
whose model needs the fewest bits a character is chosen.  Counts are taken over
all training texts.  A model is a file of sorted hash arrays in the shared work
folder, which tasks load language by language.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ratingwatch.llm.work import stored
from ratingwatch.session import new_work_dir

# Characters of the longest n-gram; bits of a slot, so a model has 2**SLOT_BITS entries at most.
ORDER, SLOT_BITS = 4, 22
LETTERS, ASCII_LETTERS = regex.compile(r"\p{L}+"), re.compile(r"[a-z]+")
# Tried sharpnesses of the confidence, and the share of correctly labelled texts that pass the limit on surprise.
SHARPNESS, PASSING = [1.0, 3.0, 10.0, 30.0, 100.0, 300.0], 0.999
FOUND = "struct<lang:string,score:double,accepted:boolean,bits:double,n:long,all_bits:array<double>,langs:array<string>>"
UNKNOWN = "und"


def words_of(texts: list[str | None]) -> tuple[list[str], list[np.ndarray]]:
    """The distinct lower-case words (runs of letters) and, per text, the places of its words among them."""
    index: dict[str, int] = {}
    codes = []
    for text in texts:
        text = (text or "").lower()
        found = (ASCII_LETTERS if text.isascii() else LETTERS).findall(text)
        for word in set(found).difference(index):
            index[word] = len(index)
        codes.append(np.fromiter(map(index.__getitem__, found), np.int64, len(found)))
    return list(index), codes


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words with a space before, between and behind them, each character's word, and the length of the n-gram it ends."""
    chars = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    place = np.arange(len(chars))
    starts = np.maximum.accumulate(np.where(chars == 32, place, 0))
    back = np.concatenate([[0], place[1:] - starts[:-1]])
    word = np.concatenate([[0], np.cumsum(chars == 32)[:-1] - 1])
    return chars.astype(np.uint64), word, np.minimum(back + 1, ORDER)


def _add(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those without the last character."""
    mixed = (hashes ^ chars) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(32)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


@F.arrow_udf(IntegerType())
def _slot_of(grams: pa.Array) -> pa.Array:
    """The slot of each n-gram, which may be empty."""
    chars = np.array(grams.to_pylist(), f"U{ORDER}").view(np.uint32).reshape(len(grams), ORDER).astype(np.uint64)
    hashes = np.zeros(len(grams), np.uint64)
    for column in chars.T:
        hashes = np.where(column > 0, _add(hashes, column), hashes)
    return pa.array(_slots(hashes))


def _grams(words: list[str], weights: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The distinct n-grams that characters of the words end, as long as ORDER and the word's start allow, with their counts."""
    chars, word, size = _letters(words)
    alike = np.zeros(len(chars), np.int64)
    for back in range(ORDER):
        at = np.maximum(np.arange(len(chars)) - back, 0)
        alike = np.unique(alike << 22 | np.where(size > back, chars[at].astype(np.int64) + 1, 0), return_inverse=True)[1]
    alike, word, size = alike[1:], word[1:], size[1:]
    _, first = np.unique(alike, return_index=True)
    counts = np.bincount(alike, weights[word])
    text = f" {' '.join(words)} "
    return [text[i + 2 - size[i]:i + 2] for i in first.tolist()], counts[alike[first]].astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, codes = words_of(batch["text"].to_pylist())
        langs = np.array(batch["lang"].to_pylist(), object)
        for lang in set(langs.tolist()):
            own = np.concatenate([codes[i] for i in np.flatnonzero(langs == lang)])
            weights = np.bincount(own, minlength=len(words))
            used = np.flatnonzero(weights)
            if len(used):
                grams, counts = _grams([words[i] for i in used], weights[used])
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Interpolated probabilities from n-gram counts (``lang``, ``gram``, ``n``).

    Returns lang, gram, p (of the last character after the others) and rest
    (the probability that the n-gram, as a context, leaves to shorter ones);
    either is null where it doesn't apply.  The empty n-gram has the
    probability of a character never seen.  Shorter n-grams are counted by
    the characters seen before them, but those at a word's start by how often
    they occur.
    """
    kinds = counts.select(F.explode(F.split("gram", "")).alias("char")).distinct().count() + 1
    tables = {ORDER: counts.where(F.length("gram") == ORDER)}
    for k in range(ORDER - 1, 0, -1):
        before = tables[k + 1].groupBy("lang", F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
        tables[k] = stored(counts.where(F.length("gram") == k).unionByName(before), "grams")
    shorter, parts = None, []
    for k in range(1, ORDER + 1):
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        off = tables[k].groupBy("lang").agg(F.greatest(F.lit(0.1), F.least(F.lit(0.9), F.coalesce(F.try_divide(once, once + 2 * twice), F.lit(0.5)))).alias("off"))
        # A context is followed by no more kinds of characters than the alphabet has.
        same = Window.partitionBy("lang", "context")
        rows = (tables[k].join(off, "lang").withColumn("context", F.substring("gram", 1, k - 1))
                .withColumn("total", F.sum("n").over(same)).withColumn("rest", F.col("off") * F.count("*").over(same) / F.col("total")))
        if shorter is None:
            rows = rows.withColumn("less", F.lit(1 / kinds))
        else:
            rows = rows.withColumn("end", F.expr("substring(gram, 2)")).join(shorter, ["lang", "end"])
        rows = stored(rows.withColumn("p", F.greatest(F.col("n") - F.col("off"), F.lit(0.0)) / F.col("total") + F.col("rest") * F.col("less"))
                      .select("lang", "gram", "context", "p", "rest"), "probabilities")
        shorter = rows.select("lang", F.col("gram").alias("end"), F.col("p").alias("less"))
        contexts = rows.groupBy("lang", F.col("context").alias("gram")).agg(F.max("rest").alias("rest"))
        parts += [rows.select("lang", "gram", "p", F.lit(None).cast("double").alias("rest")),
                  contexts.select("lang", "gram", F.when(F.col("gram") == "", F.col("rest") / kinds).alias("p"), "rest")]
    return functools.reduce(DataFrame.unionByName, parts)


def _pack(rows: pa.Table) -> pa.Table:
    """One language's arrays, sorted by slot; bits, not probabilities."""
    rows = rows.sort_by("slot")
    bits = lambda c: (-np.log2(rows[c].to_numpy())).astype(np.float32).tobytes()
    return pa.table({"lang": rows["lang"][:1], "slots": [rows["slot"].to_numpy().astype(np.int32).tobytes()], "p": [bits("p")], "rest": [bits("rest")],
                     "unseen": pa.array([-math.log2(rows["unseen"][0].as_py())])})


def fit_languages(docs: DataFrame, text: str, lang: str) -> str:
    """Fit a model per value of ``lang`` on all rows that have one, and return the folder that holds the models.

    A tenth of the texts, chosen by their content, is kept back and sets how
    sharp the confidence is and how surprising a text may be.  Rows without
    text or label are passed over; without any, the models are none.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "languages")
    rows = docs.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").cast("string").alias("lang")).where("text is not null and lang is not null")
    kept_back = F.xxhash64("text") % 10 == 0
    counts = rows.where(~kept_back).mapInArrow(_count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = kneser_ney(stored(counts, "counts"))
    unseen = found.where("gram = ''").select("lang", F.col("p").alias("unseen"))
    slots = found.where("gram != ''").groupBy("lang", _slot_of("gram").alias("slot")).agg(F.max("p").alias("p"), F.max("rest").alias("rest"))
    (slots.join(unseen, "lang").fillna(float("nan"), ["p", "rest"]).groupBy("lang")
     .applyInArrow(_pack, "lang string, slots binary, p binary, rest binary, unseen double")
     .write.option("maxRecordsPerFile", 1).parquet(f"{folder}/models"))

    # How the kept texts fare gives the confidence and the limits.
    tried = rows.where(kept_back).select(F.col("lang").alias("label"), _judge(F.col("text"), f"{folder}/models", None).alias("found"))
    tried = stored(tried.select("label", "found.*").where("n > 0"), "tried")
    own = F.element_at("all_bits", F.array_position("langs", F.col("label")).cast("int"))

    def loss(sharpness: float) -> Column:
        others = F.aggregate("all_bits", F.lit(0.0), lambda total, bits: total + F.exp(sharpness * (F.col("bits") - bits)))
        return F.avg(F.when(F.array_contains("langs", F.col("label")), F.log(others) + sharpness * (own - F.col("bits"))))

    losses = tried.agg(*[loss(s).alias(str(i)) for i, s in enumerate(SHARPNESS)]).first()
    sharpness = min(zip([math.inf if x is None else x for x in losses], SHARPNESS))[1] if losses[0] is not None else 10.0
    right = tried.where("lang = label")
    usual = right.groupBy("label").agg(F.avg("bits").alias("usual"))
    excess = (F.col("bits") - F.col("usual")) * F.sqrt("n")
    limits = right.join(usual, "label").groupBy("label").agg(F.first("usual").alias("usual"), F.percentile_approx(excess, PASSING, 10000).alias("excess"))
    limits.select(F.col("label").alias("lang"), "usual", "excess", F.lit(sharpness).alias("sharpness")).write.parquet(f"{folder}/limits")
    return folder


@functools.lru_cache(maxsize=4)
def _files(folder: str) -> tuple[str, ...]:
    store, path = fs.FileSystem.from_uri(folder)
    return tuple(sorted(f.path for f in store.get_file_info(fs.FileSelector(path)) if f.base_name.endswith(".parquet")))


@functools.lru_cache(maxsize=16)
def _model(folder: str, file: str) -> dict | None:
    """A language's arrays; its file has one row, or none."""
    rows = pq.read_table(file, filesystem=fs.FileSystem.from_uri(folder)[0]).to_pylist()
    return rows[0] | {c: np.frombuffer(rows[0][c], kind) for c, kind in (("slots", np.int32), ("p", np.float32), ("rest", np.float32))} if rows else None


@functools.lru_cache(maxsize=4)
def _limits(folder: str) -> dict[str, dict]:
    store = fs.FileSystem.from_uri(folder)[0]
    return {row["lang"]: row for file in _files(folder) for row in pq.read_table(file, filesystem=store).to_pylist()}


def word_bits(words: list[str], model: dict) -> np.ndarray:
    """The bits that each word costs under a model, its end included."""
    chars, word, size = _letters(words)
    hashes = [np.zeros(len(chars), np.uint64)]
    for _ in range(ORDER):
        hashes.append(_add(np.concatenate([[np.uint64(0)], hashes[-1][:-1]]), chars))
    bits, left = np.zeros(len(chars), np.float64), np.arange(1, len(chars))

    def look_up(column: str, of: np.ndarray) -> np.ndarray:
        slots = _slots(of)
        at = np.minimum(np.searchsorted(model["slots"], slots), len(model["slots"]) - 1)
        return np.where(model["slots"][at] == slots, model[column][at], np.nan)

    for k in range(ORDER, 0, -1):
        now = left[size[left] >= k]
        found = look_up("p", hashes[k][now])
        lost = now[np.isnan(found)]
        bits[now] += np.nan_to_num(found)
        # The n-gram wasn't seen: what its context leaves to shorter ones counts.
        bits[lost] += np.nan_to_num(look_up("rest", hashes[k - 1][lost - 1])) if k > 1 else model["unseen"]
        left = np.union1d(left[size[left] < k], lost)
    return np.bincount(word[1:], bits[1:], len(words))


def identify(text: Column, folder: str) -> Column:
    """The language of each text by the models in ``folder``, as a struct.

    ``lang`` is the language with the fewest bits a character, ties to the
    first name; ``score`` (0 to 1) is how sure it is; ``accepted`` is false
    where even the best model finds the text more surprising than nearly all
    of its own language.  Null texts, texts without letters, and all texts
    when no model was fitted get 'und' and a score of 0.  Also ``bits`` (a
    character), ``n`` (characters, word ends included), and the bits of all
    languages.
    """
    return _judge(text, f"{folder}/models", f"{folder}/limits")


def _judge(text: Column, folder: str, limits: str | None) -> Column:
    @F.arrow_udf(FOUND)
    def run(texts: pa.Array) -> pa.Array:
        words, codes = words_of(texts.to_pylist())
        models = [m for file in _files(folder) if (m := _model(folder, file))]
        names = sorted((m["lang"] for m in models))
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        n = [int(sizes[c].sum()) for c in codes]
        per_word = {m["lang"]: word_bits(words, m) for m in models} if words else {}
        out = []
        for code, size in zip(codes, n):
            if not size or not names:
                out.append({"lang": UNKNOWN, "score": 0.0, "accepted": False, "n": 0})
                continue
            bits = [float(per_word[name][code].sum()) / size for name in names]
            least = min(bits)
            best = names[bits.index(least)]
            limit = (_limits(limits) if limits else {}).get(best, {"sharpness": 10.0, "usual": 0.0, "excess": math.inf})
            out.append({"lang": best, "score": 1 / sum(math.exp(limit["sharpness"] * (least - b)) for b in bits),
                        "accepted": (least - limit["usual"]) * math.sqrt(size) <= limit["excess"], "bits": least, "n": size,
                        "all_bits": bits, "langs": names})
        return pa.array(out, _found_type())

    return run.asNondeterministic()(text)


def _found_type() -> pa.DataType:
    return pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_()), ("bits", pa.float64()), ("n", pa.int64()),
                      ("all_bits", pa.list_(pa.float64())), ("langs", pa.list_(pa.string()))])
