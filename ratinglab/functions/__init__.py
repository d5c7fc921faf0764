"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from ratinglab.functions.columns import (
    VALID_RATINGS,
    clean_line,
    epoch_year,
    hex_digest,
    is_valid_rating,
    is_whole_number,
    is_decimal_number,
    strip_unicode_space,
    title_and_year,
)
from ratinglab.functions.bins import center_width_bin, thirty_bin_rule

__all__ = [
    "VALID_RATINGS",
    "center_width_bin",
    "clean_line",
    "epoch_year",
    "hex_digest",
    "is_decimal_number",
    "is_valid_rating",
    "is_whole_number",
    "strip_unicode_space",
    "thirty_bin_rule",
    "title_and_year",
]
