"""Language models against plain loops, and on texts held out."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingwatch.llm import language_id
from ratingwatch.llm.language_id import ORDER


def plain_model(words, kinds):
    """Probability of a character after a context, by the textbook formulas."""
    counts = [defaultdict(int) for _ in range(ORDER + 1)]
    for word in words:
        word = f" {word} "
        for i in range(1, len(word)):
            gram = word[max(0, i - ORDER + 1):i + 1]
            counts[len(gram)][gram] += 1
    for k in range(ORDER - 1, 0, -1):
        for gram in counts[k + 1]:
            counts[k][gram[1:]] += 1
    off = [0.0]
    for table in counts[1:]:
        once, twice = (sum(n == m for n in table.values()) for m in (1, 2))
        off.append(max(0.1, min(0.9, once / (once + 2 * twice))) if once + twice else 0.5)

    def p(context, char):
        k = len(context) + 1
        followed = [n for gram, n in counts[k].items() if gram[:-1] == context]
        shorter = p(context[1:], char) if context else 1 / kinds
        if not followed:
            return shorter
        return max(counts[k].get(context + char, 0) - off[k], 0) / sum(followed) + off[k] * len(followed) / sum(followed) * shorter

    return p


def test_word_bits_match_plain_loops(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcé", weights=(5, 3, 1, 1), k=draw.randint(1, 7))) for _ in range(300)]
    batch = spark.createDataFrame([(" ".join(words[i::3]), "xx") for i in range(3)], "text string, lang string")
    counts = batch.mapInArrow(language_id._count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = language_id.kneser_ney(counts).collect()
    kinds = len(set("".join(words)) | {" "}) + 1
    p = plain_model(words, kinds)
    found = {r["gram"]: r["p"] for r in rows if r["p"] is not None and r["gram"]}
    assert len(found) > 100
    for gram, value in found.items():
        assert value == pytest.approx(p(gram[:-1], gram[-1]))
    slots = language_id._slots
    table = defaultdict(lambda: [np.nan, np.nan])
    for r in rows:
        value = np.uint64(0)
        for char in r["gram"]:
            value = language_id._add(np.array([value]), np.array([ord(char)], np.uint64))[0]
        for at, column in enumerate(("p", "rest")):
            if r["gram"] and r[column] is not None:
                table[int(slots(np.array([value], np.uint64))[0])][at] = r[column]
    order = sorted(table)
    model = {"slots": np.array(order, np.int32), "p": -np.log2([table[s][0] for s in order]), "rest": -np.log2([table[s][1] for s in order]),
             "unseen": -np.log2(next(r["p"] for r in rows if not r["gram"]))}
    asked = ["ab", "abcabcabc", "é", "zz", "cccccc", words[0]]
    for word, bits in zip(asked, language_id.word_bits(asked, model)):
        full = f" {word} "
        expected = -sum(np.log2(p(full[max(0, i - ORDER + 1):i], full[i])) for i in range(1, len(full)))
        assert bits == pytest.approx(expected, rel=1e-5)


def test_held_out_texts_are_told_apart(spark):
    draw = random.Random(4)
    parts = {"aa": ["the", "ing", "er", "an", "wh"], "bb": ["sch", "ein", "er", "ung", "ö"], "cc": ["que", "el", "ión", "an", "os"]}
    said = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=draw.randint(1, 3))) for _ in range(n))
    rows = [(said(lang, draw.randint(5, 60)), lang) for lang in parts for _ in range(600)] + [(None, "aa"), ("plain", None), ("", "bb")]
    docs = spark.createDataFrame([(i, t, lang, 0) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, gram int")
    folder = language_id.fit_languages(docs, "text", "lang")
    asked = [(said(lang, 12), lang) for lang in parts for _ in range(50)] + [(None, "und"), ("", "und"), ("12 ½ !?", "und"), ("жжж " * 400, "")]
    got = spark.createDataFrame(asked, "text string, lang string").select("lang", language_id.identify(F.col("text"), folder).alias("found")).collect()
    assert sum(r["found"]["lang"] == r["lang"] for r in got[:150]) >= 147
    assert all(0 <= r["found"]["score"] <= 1 for r in got) and sum(r["found"]["accepted"] for r in got[:150]) >= 140
    assert [r["found"]["lang"] for r in got[150:153]] == ["und"] * 3
    assert got[153]["found"]["lang"] in parts and not got[153]["found"]["accepted"]
    empty = language_id.fit_languages(docs.limit(0), "text", "lang")
    assert docs.select(language_id.identify(F.col("text"), empty)["lang"].alias("l")).distinct().collect() == [("und",)]
