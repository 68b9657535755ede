"""Column expressions shared by the operators."""

from ratingwatch.functions.columns import (
    BATCH_PREFIX,
    MAX_VALID_TS,
    as_of_literal,
    batch_id_of,
    batch_no,
    clean_value,
    epoch_to_ntz,
    fmt_minute,
    fmt_thousands,
    is_valid,
    is_valid_ts,
    ks_pvalue,
    relative_change,
)

__all__ = [
    "BATCH_PREFIX", "MAX_VALID_TS", "as_of_literal", "batch_id_of", "batch_no", "clean_value",
    "epoch_to_ntz", "fmt_minute", "fmt_thousands", "is_valid", "is_valid_ts", "ks_pvalue",
    "relative_change",
]
