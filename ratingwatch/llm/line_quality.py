"""Judge documents by their lines: content or boilerplate.

A linear-chain conditional random field labels the lines of a document in
sequence.  A document is kept when enough of its words stand in content
lines and it passes two plain rules, for length and for repetition.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"
FEATURES = ("bias", "length", "distinct", "repeated", "symbols", "marks", "capitals", "word length", "sentence end")
RESULT = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
          "content_share:double,base_failed:boolean,kept:boolean>")


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features for content against boilerplate, and of steps between the labels."""

    weights: tuple[float, ...]
    steps: tuple[tuple[float, float], tuple[float, float]]  # from boilerplate, from content


# Takes every line for content.
KEEP_ALL = LineModel((1.0,) + (0.0,) * (len(FEATURES) - 1), ((0.0, 0.0), (0.0, 0.0)))


def line_features(line: str, seen: bool) -> tuple[float, ...] | None:
    """The features of one line, each about 0 to 1; None for a line without words."""
    words = line.split()
    if not words:
        return None
    n, chars = len(words), len(line)
    marks = line.count("!") + line.count("=") + line.count("{") + line.count("}") + line.count("_")
    return (1.0, min(1.0, math.log1p(n) / 6), len(set(words)) / n, float(seen),
            min(1.0, 10 * sum(map(line.count, "#*$%&|<>")) / chars), min(1.0, 10 * marks / chars),
            sum(map(str.isupper, words)) / n, min(1.0, chars / n / 20), float(words[-1][-1] in ".!?:;…\"'»”)"))


def content_lines(features: np.ndarray, model: LineModel) -> list[bool]:
    """Viterbi: the most probable labels of a document's lines, True for content."""
    (bb, bc), (cb, cc) = model.steps
    bad, good, back = 0.0, 0.0, []
    for i, score in enumerate((features @ np.array(model.weights)).tolist()):
        from_bad = (bad + bb >= good + cb, bad + bc > good + cc) if i else (True, False)
        bad, good = (max(bad + bb, good + cb), max(bad + bc, good + cc) + score) if i else (0.0, score)
        back.append(from_bad)
    label, out = good >= bad, []
    for from_bad in reversed(back):
        out.append(label)
        label = not from_bad[label]
    return out[::-1]


def measure(text: str, model: LineModel) -> tuple:
    """All figures of one whole text, in the order of RESULT."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    seen, features, sizes, repeats = set(), [], [], 0
    for line in text.split("\n"):
        found = line_features(line, line in seen)
        if found:
            features.append(found)
            sizes.append(len(line.split()))
        if line in seen:
            repeats += bool(line.encode("utf-8", "replace").split())
        seen.add(line)
    share = 0.0
    if features:
        share = float(np.dot(content_lines(np.array(features), model), sizes) / sum(sizes))
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:len(windows) + shift] |= again
        repeated = int(covered.sum())
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (len(words), len(text) - sum(raw.count(c) for c in WHITE), sum(raw.count(c) for c in SYMBOLS), repeats, repeated,
            share, failed, not failed and share >= 0.5)


def judge(text: Column, model: LineModel) -> Column:
    """The figures of RESULT for each whole text; null counts as empty, and an empty text is not kept."""
    names = [field.split(":")[0] for field in RESULT[7:-1].split(",")]
    kinds = [pa.int64()] * 5 + [pa.float64(), pa.bool_(), pa.bool_()]

    @F.arrow_udf(RESULT)
    def run(texts: pa.Array) -> pa.Array:
        rows = [measure(t.as_py() or "", model) for t in texts]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)

    return run(text)


def fit_line_model(docs: DataFrame, labels: DataFrame, key: str, text: str, quality: str, sample: int = 1000,
                   lines: int = 100) -> LineModel:
    """Fit the field on labelled documents, good (1) or poor (0).

    Lines take their document's label, but lines that good documents hold
    too count as content anywhere.  ``sample`` documents are drawn by a hash of
    the key, and more of a rare kind until it has a tenth of that number.
    Of a longer document a run of ``lines`` lines is used.  The fit's cost and
    the rows sent to the driver are bounded by that.  Without labels of both
    kinds every line counts as content.
    """
    known = labels.where(F.col(quality).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(quality).alias("_good"))
    order = [F.xxhash64(key), F.col(key)]
    drawn = known.orderBy(*order).limit(sample)
    for good in (0, 1):
        drawn = drawn.unionByName(known.where(F.col("_good") == good).orderBy(*order).limit(-(-sample // 10)))
    drawn = drawn.distinct()

    @F.arrow_udf("array<array<double>>")
    def features(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            seen, row = set(), []
            for line in (t.as_py() or "").split("\n"):
                found = line_features(line, line in seen)
                if found:
                    row.append([*found, float(hash_line(line))])
                seen.add(line)
            start = zlib.crc32((t.as_py() or "").encode("utf-8", "replace")) % max(1, len(row) - lines + 1)
            rows.append(row[start:start + lines])
        return pa.array(rows, pa.list_(pa.list_(pa.float64())))

    # Marked nondeterministic, the features are taken after the join, of the drawn documents alone.
    rows = (docs.select(key, text).join(F.broadcast(drawn), key)
            .select("_good", F.xxhash64(key).alias("_order"), features.asNondeterministic()(F.col(text)).alias("_lines"))
            .where(F.size("_lines") > 0)
            .withColumn("_n", F.row_number().over(Window.partitionBy("_good").orderBy("_order"))).where(F.col("_n") <= sample)
            .orderBy("_order").collect())
    known = [(np.array(r["_lines"]), bool(r["_good"])) for r in rows]
    if len({good for _, good in known}) < 2:
        return KEEP_ALL
    common = {h for x, good in known if good for h in x[:, -1]}
    return _fit([x[:, :-1] for x, _ in known],
                [np.full(len(x), True) if good else np.isin(x[:, -1], list(common)) for x, good in known])


def hash_line(line: str) -> int:
    """A number of up to 52 bits that is the same in every process."""
    raw = line.encode("utf-8", "replace")
    return zlib.crc32(raw) << 20 | zlib.adler32(raw) & 0xFFFFF


def _fit(features: list[np.ndarray], labels: list[np.ndarray], rounds: int = 120, penalty: float = 1e-3) -> LineModel:
    """Maximum likelihood by gradient ascent; expected counts come from the forward-backward recursion."""
    n, longest, width = len(features), max(map(len, features)), features[0].shape[1]
    x, y, real = np.zeros((longest, n, width)), np.zeros((longest, n), np.int64), np.zeros((longest, n), bool)
    for i, (f, label) in enumerate(zip(features, labels)):
        x[:len(f), i], y[:len(f), i], real[:len(f), i] = f, label, True
    pairs = real[1:]
    seen_steps = np.array([[((y[:-1] == a) & (y[1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    seen_weights = np.einsum("tni,tn->i", x, y * real)
    theta, mean, spread = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for k in range(1, rounds + 1):
        steps = theta[width:].reshape(2, 2)
        score = np.stack([np.zeros((longest, n)), x @ theta[:width]], 2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[t] += np.logaddexp(ahead[t - 1, :, :1] + steps[0], ahead[t - 1, :, 1:] + steps[1])
        for t in range(longest - 2, -1, -1):
            then = score[t + 1] + behind[t + 1]
            behind[t] = np.where(real[t + 1, :, None], np.logaddexp(then[:, :1] + steps[:, 0], then[:, 1:] + steps[:, 1]), 0)
        total = np.logaddexp(*np.moveaxis(ahead + behind, 2, 0))
        content = np.exp(ahead[..., 1] + behind[..., 1] - total) * real
        joint = np.exp(ahead[:-1, :, :, None] + steps + (score + behind)[1:, :, None, :] - total[:-1, :, None, None]) * pairs[..., None, None]
        slope = np.concatenate([seen_weights - np.einsum("tni,tn->i", x, content), (seen_steps - joint.sum((0, 1))).ravel()])
        slope = slope / real.sum() - penalty * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta + 0.2 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return LineModel(tuple(theta[:width].tolist()), tuple(map(tuple, theta[width:].reshape(2, 2).tolist())))
