"""Document ids: decimal parsing and the composite short-review id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.functions.text import trim_white_space

_DIGITS = r"^[0-9]+\z"


def digits_to_long(col: Column) -> Column:
    """ASCII digit text to a long; null when not all digits or too large."""
    return F.when(F.regexp_like(col, F.lit(_DIGITS)), col.try_cast("long"))


def parse_decimal_id(col: Column) -> Column:
    """A document id read as a decimal integer after trimming white space.

    Non-numeric ids (``123_v2``) and nulls give null, so they join nothing.
    """
    return digits_to_long(trim_white_space(col))


def decode_media_id(doc_id: Column, review_id: Column) -> Column:
    """The media id in front of a short review's composite ``_id``.

    ``_id`` is the decimal media id followed by the decimal review id: cut as
    many trailing characters as the review id has digits and read the rest.
    The suffix is not compared with the review id. Null when the review id
    is null, nothing remains or the rest is not all ASCII digits.
    """
    rest_len = F.char_length(doc_id) - F.char_length(review_id.cast("string"))
    rest = F.when(rest_len > 0, F.substring(doc_id, F.lit(1), rest_len))
    return F.when(review_id.isNotNull(), digits_to_long(rest))


def suffix_matches(doc_id: Column, review_id: Column) -> Column:
    """Whether ``_id`` ends with the decimal review id (null review id: false)."""
    return F.coalesce(F.endswith(doc_id, review_id.cast("string")), F.lit(False))
