"""Find secrets in texts: known forms, and strings whose characters look random.

Everything is built from SQL functions, so a scan is one projection without a
shuffle, whatever the length of the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Form:
    """A known form: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


@dataclass(frozen=True)
class RandomClass:
    """A character class whose strings are secrets when a window of ``window`` characters has ``bits`` of entropy each."""

    kind: str
    pattern: str
    window: int
    bits: float


FORMS = (
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Form("access", r"AKIA[A-Z0-9]{16,}"),
    Form("hex", r"[0-9a-f]{24,}"),
)
# Hex digits hold 4 bits at most; 24 characters of any class hold log2(24) = 4.58.
RANDOM_CLASSES = (
    RandomClass("random_hex", r"(?<![A-Za-z0-9+/_=-])(?:[0-9a-f]{24,}|[0-9A-F]{24,})(?![A-Za-z0-9+/_=-])", 24, 3.0),
    RandomClass("random_base64", r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])"
                r"[A-Za-z0-9+/_=-]{24,}", 24, 3.9),
    # Letters of one case with three digits or more; a letter after f tells them from hex.
    RandomClass("random_lower", r"(?<![A-Za-z0-9+/_=-])(?=[a-f0-9+/_=-]*[g-z])(?=(?:[a-z+/_=-]*[0-9]){3})[a-z0-9+/_=-]{24,}(?![A-Z])", 24, 3.8),
    RandomClass("random_upper", r"(?<![A-Za-z0-9+/_=-])(?=[A-F0-9+/_=-]*[G-Z])(?=(?:[A-Z+/_=-]*[0-9]){3})[A-Z0-9+/_=-]{24,}(?![a-z])", 24, 3.8),
)
# Parts of a string, between separators, that hold such a word or run don't count.
PLACEHOLDER, SEPARATOR = r"(?i)example|sample|placeholder|changeme|dummy|0123456789|abcdefgh", r"[+/_=-]"
# Harmless strings: UUIDs and paths of plain words, capitals only in front, digits only in the last one.
# No group repeats without a bound, as the engine would recurse once a repeat and overflow its stack on long texts.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^(?!.*(?:[/_-]{2}|[A-Za-z0-9][A-Z]))/?[A-Za-z][A-Za-z/_-]*[/_-][A-Za-z0-9]+$",
)
# Matches that are placed together.
CHUNK = 500
SPAN = "array<struct<start:int,end:int,found:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """Start, end (in characters, end exclusive) and text of each match, left to right."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text between the matches gives their places.
    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("found")))

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + pair["gap"]
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    none = F.expr(f"cast(array() as {SPAN})")

    def add_chunk(so_far: Column, chunk: Column) -> Column:
        begin = F.struct(so_far["at"].alias("at"), none.alias("spans"))
        end = F.aggregate(chunk, so_far["at"], lambda at, pair: at + pair["gap"] + F.length(pair["found"]))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.aggregate(chunk, begin, add, lambda done: done["spans"])).alias("spans"))

    # In chunks, as appending to one long array would copy it for every match.
    def place(pairs: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(pairs) + 1, F.lit(CHUNK)), lambda at: at <= F.size(pairs))
        chunks = F.transform(starts, lambda at: F.slice(pairs, at, F.lit(CHUNK)))
        return F.aggregate(chunks, F.struct(F.lit(0).alias("at"), none.alias("spans")), add_chunk, lambda done: done["spans"])

    # As a lambda's argument the pairs are found once, not once a chunk.
    spans = F.transform(F.array(pairs), place)[0]
    return F.when(F.rlike(text, F.lit(pattern)), spans).otherwise(F.expr(f"cast(array() as {SPAN})"))


def window_entropy(text: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` consecutive characters.

    A step to the next window changes two counts, that of the character that
    leaves and that of the one that enters, and the sum of n log2 n is
    adjusted by these alone.  Texts shorter than the window give 0.
    """
    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))

    def count(of: Column, char: Column) -> Column:
        return (F.length(of) - F.length(F.replace(of, char, F.lit("")))).cast("double")

    def step(state: Column, char: Column) -> Column:
        gone = F.when(F.length(state["seen"]) == window, F.substring(state["seen"], 1, 1)).otherwise(F.lit(""))
        rest = F.when(gone == "", state["seen"]).otherwise(F.substring(state["seen"], 2, window))
        left, come = F.when(gone == "", F.lit(0.0)).otherwise(count(rest, gone)), count(rest, char)
        total = (state["total"] - F.when(gone == "", F.lit(0.0)).otherwise(weight(left + 1) - weight(left))
                 + weight(come + 1) - weight(come))
        full = F.length(rest) == window - 1
        return F.struct(F.concat(rest, char).alias("seen"), total.alias("total"),
                        F.when(full, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    most = float(window) * F.log2(F.lit(float(window)))
    begin = F.struct(F.lit("").alias("seen"), F.lit(0.0).alias("total"), most.alias("least"))
    return F.aggregate(F.split(text, ""), begin, step, lambda end: (most - end["least"]) / window)


def find_secrets(text: Column, forms: Sequence[Form] = FORMS, classes: Sequence[RandomClass] = RANDOM_CLASSES,
                 allowed: Sequence[str] = ALLOWED) -> Column:
    """All spans as array<struct<start, rank, kind, end>>, by start, then in the order of forms and classes.

    Positions count characters, the end is exclusive.  Matches of one kind
    don't overlap; those of different kinds may.  ``allowed`` drops random
    strings only, never known forms.  Null and empty texts give an empty
    array.
    """
    text = F.coalesce(text, F.lit(""))
    spans = []
    for rank, form in enumerate(forms):
        found = _matches(text, form.pattern)
        spans.append(_labelled(_long_enough(found, form) if form.group else found, rank, form.kind))
    for rank, kind in enumerate(classes, len(forms)):
        spans.append(_labelled(_random(_matches(text, kind.pattern), kind, allowed), rank, kind.kind))
    return F.array_sort(F.concat(*spans))


def _long_enough(found: Column, form: Form) -> Column:
    return F.filter(found, lambda m: F.length(F.regexp_extract(m["found"], form.pattern, form.group)) >= form.least)


def _random(found: Column, kind: RandomClass, allowed: Sequence[str]) -> Column:
    def counted(text: Column) -> Column:
        parts = F.filter(F.split(text, SEPARATOR), lambda part: ~part.rlike(PLACEHOLDER))
        return F.when(text.rlike(PLACEHOLDER), F.array_join(parts, "")).otherwise(text)

    return F.filter(found, lambda m: ~_any(m["found"], allowed) & (window_entropy(counted(m["found"]), kind.window) >= kind.bits))


def _any(text: Column, patterns: Sequence[str]) -> Column:
    out = F.lit(False)
    for pattern in patterns:
        out = out | text.rlike(pattern)
    return out


def _labelled(found: Column, rank: int, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                 F.lit(kind).alias("kind"), m["end"].alias("end")))
