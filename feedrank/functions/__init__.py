"""Column expressions for parsing dirty feed text; all run inside the JVM."""

from feedrank.functions.columns import (
    blank_to_null,
    canonical_id,
    capture,
    exact_mean,
    file_name,
    glob_regex,
    matches_glob,
    round_half_up,
    safe_double,
    split_list,
    strict_date,
    token_flag,
    utc_date,
)

__all__ = [
    "blank_to_null",
    "canonical_id",
    "capture",
    "exact_mean",
    "file_name",
    "glob_regex",
    "matches_glob",
    "round_half_up",
    "safe_double",
    "split_list",
    "strict_date",
    "token_flag",
    "utc_date",
]
