"""Column expressions shared by the operators."""

from revstat.functions.text import (
    letters_only,
    normalize_text,
    strip_ws,
    split_categories,
    words,
    words_keep_empty,
    year_prefix,
    digit_year,
    iso_day,
)
from revstat.functions.numeric import (
    round_half_even_exact,
    round_half_up,
    middle_char_bucket,
    bucket_partition,
)

__all__ = [
    "letters_only",
    "normalize_text",
    "strip_ws",
    "split_categories",
    "words",
    "words_keep_empty",
    "year_prefix",
    "digit_year",
    "iso_day",
    "round_half_even_exact",
    "round_half_up",
    "middle_char_bucket",
    "bucket_partition",
]
