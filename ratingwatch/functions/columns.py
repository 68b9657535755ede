"""Column expressions: validity of values, batch ids, times, formats, KS p-value.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_PREFIX = "batch_w"

# Unix seconds of 2100-01-01 00:00:00 UTC: event times at or beyond it (for
# example values written in milliseconds) are treated as corrupt.
MAX_VALID_TS = 4102444800


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid(col) -> Column:
    """True for a value that is neither null nor NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def clean_value(col) -> Column:
    """The value, or null when it is null or NaN (NaN counts as missing)."""
    c = _c(col)
    return F.when(is_valid(c), c)


def is_valid_ts(col) -> Column:
    """Event time in [0, 2100-01-01) Unix seconds."""
    c = _c(col)
    return c.isNotNull() & (c >= 0) & (c < MAX_VALID_TS)


def epoch_to_ntz(col) -> Column:
    """Unix seconds to a UTC wall-clock TIMESTAMP_NTZ, independent of the session zone."""
    c = _c(col)
    return F.timestamp_add("SECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def batch_no(col="batch_id") -> Column:
    """The integer after 'batch_w', or null when the id has another form."""
    c = _c(col)
    digits = F.regexp_extract(c, r"^batch_w([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def batch_id_of(n) -> Column:
    """'batch_w{n}' for an integer column or literal."""
    return F.concat(F.lit(BATCH_PREFIX), (n if isinstance(n, Column) else F.lit(n)).cast("string"))


def as_of_literal(as_of) -> Column:
    """A TIMESTAMP_NTZ literal for a naive datetime or an ISO string.

    The value goes through text, so neither the Python process's nor the
    session's time zone can shift it.
    """
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def fmt_minute(col) -> Column:
    return F.date_format(_c(col), "yyyy-MM-dd HH:mm")


def fmt_thousands(col) -> Column:
    """Whole number with comma thousands separators ('1,234,567')."""
    return F.format_number(_c(col).cast("long"), 0)


def relative_change(current, baseline) -> Column:
    """|current - baseline| / baseline; null when either is missing or the baseline is 0."""
    cur, base = _c(current), _c(baseline)
    return F.when(base.isNotNull() & (base != 0) & cur.isNotNull(),
                  F.abs(cur - base) / base)


def ks_pvalue(statistic, n, m, terms: int = 100) -> Column:
    """Asymptotic two-sided KS p-value from Kolmogorov's limiting distribution.

    p = 2 * sum_{j=1..terms} (-1)^(j-1) exp(-2 j^2 lambda^2), clipped to [0, 1],
    with lambda = D * sqrt(n m / (n + m)); p = 1 when lambda < 0.2.
    n * m is formed in double so that it cannot overflow.
    """
    d, n, m = _c(statistic), _c(n).cast("double"), _c(m).cast("double")
    lam = d * F.sqrt(n * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, j: acc + F.when(j % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * j * j * lam * lam))
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(2.0) * series))
    return F.when(d.isNull() | (n <= 0) | (m <= 0), F.lit(None).cast("double")) \
        .when(lam < 0.2, F.lit(1.0)).otherwise(p)
