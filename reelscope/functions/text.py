"""White space, blank tests and code-point lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of the Unicode White_Space property, as a regex class body:
# U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000 (the ideographic space).
WHITE_SPACE_CLASS = (
    r"\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def trim_white_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (not only ASCII)."""
    return F.regexp_replace(col, f"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$", "")


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return col.isNull() | F.regexp_like(col, F.lit(f"^[{WHITE_SPACE_CLASS}]*$"))


def code_points(col: Column) -> Column:
    """Length in Unicode code points (an emoji counts one)."""
    return F.char_length(col)
