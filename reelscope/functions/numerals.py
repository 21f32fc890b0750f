"""Chinese numerals for season numbers, as native Spark expressions.

The standard written form: digits 零一二三四五六七八九, units 十百千 inside a
four-digit group, group units 万 and 亿. Inside the number a run of zeros
reads as one 零 and trailing zeros are silent; 10 to 19 drop the leading 一
(十六, 十万). Numbers up to twelve significant digits are handled; longer
digit strings give null so callers can leave the text alone.

The conversion is a short chain of projected columns (``numeral_steps``):
each step refers to the previous one by name, so the optimizer evaluates
every intermediate once instead of inlining it into the next step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digit characters 0-9, and the units of the four places of a group.
CHINESE_DIGITS = "零一二三四五六七八九"
PLACE_UNITS = ["千", "百", "十", ""]
# Group units of the three four-digit groups, most significant first.
GROUP_UNITS = ["亿", "万", ""]

MAX_DIGITS = 4 * len(GROUP_UNITS)


def _spelled(padded: Column) -> Column:
    """Every digit with its unit, zeros as 零, group units after non-zero groups.

    One ``transform`` over the twelve digit positions keeps the expression
    small enough for whole-stage code generation.
    """
    places = F.array(*[F.lit(u) for u in PLACE_UNITS])
    groups = F.array(*[F.lit(u) for u in GROUP_UNITS[:-1]])

    def spell(d: Column) -> Column:
        digit = F.substring(padded, d + 1, F.lit(1))
        word = (F.when(digit == "0", F.lit("零"))
                .otherwise(F.concat(F.translate(digit, "0123456789", CHINESE_DIGITS),
                                    F.element_at(places, F.pmod(d, F.lit(4)) + 1))))
        group_end = (F.pmod(d, F.lit(4)) == 3) & (d < MAX_DIGITS - 1)
        unit = F.when(group_end & (F.substring(padded, d - 2, F.lit(4)) != "0000"),
                      F.element_at(groups, (d / 4).cast("int") + 1)).otherwise(F.lit(""))
        return F.concat(word, unit)

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(MAX_DIGITS - 1)), spell), "")


def _tidy(spelled: Column) -> Column:
    text = F.regexp_replace(spelled, "零+", "零")
    text = F.regexp_replace(text, "零([万亿])", "$1")
    text = F.regexp_replace(text, "^零+|零+$", "")
    return F.regexp_replace(text, "^一十", "十")


def numeral_steps(digits: str, out: str, prefix: str = "__n") -> list[tuple[str, Column]]:
    """Columns to add in order: ``out`` is the numeral of the ASCII digit
    text in column ``digits`` (leading zeros allowed), null when absent or
    longer than twelve significant digits."""
    s, p, w = f"{prefix}_s", f"{prefix}_p", f"{prefix}_w"
    return [
        (s, F.regexp_replace(F.col(digits), r"^0+(?=[0-9])", "")),
        (p, F.lpad(F.col(s), MAX_DIGITS, "0")),
        (w, _tidy(_spelled(F.col(p)))),
        (out, F.when(F.col(digits).isNull() | (F.col(digits) == "")
                     | (F.char_length(F.col(s)) > MAX_DIGITS), F.lit(None).cast("string"))
         .when(F.col(s) == "0", F.lit("零"))
         .otherwise(F.col(w))),
    ]


def chinese_numeral(digits: Column) -> Column:
    """Single-expression form, for literals and small inputs."""
    stripped = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    text = _tidy(_spelled(F.lpad(stripped, MAX_DIGITS, "0")))
    return (F.when(digits.isNull() | (F.char_length(stripped) > MAX_DIGITS),
                   F.lit(None).cast("string"))
            .when(stripped == "0", F.lit("零"))
            .otherwise(text))


def numeral_value(numeral: Column) -> Column:
    """The number 0 to 9999 that ASCII digits or a standard Chinese numeral stand
    for; null for any other text."""
    digits = F.regexp_replace(numeral, r"^0+(?=[0-9])", "")

    def part(pattern: str) -> Column:
        digit = F.translate(F.regexp_extract(numeral, pattern, 1), CHINESE_DIGITS, "0123456789")
        return F.when(digit == "", 0).otherwise(digit.try_cast("int"))

    one = f"([{CHINESE_DIGITS}])"
    tens = F.when(F.startswith(numeral, F.lit("十")), 1).otherwise(part(one + "十"))
    value = part(one + "千") * 1000 + part(one + "百") * 100 + tens * 10 + part(one + "$")
    return F.when(F.regexp_like(digits, F.lit("^[0-9]{1,4}$")), digits.try_cast("int")) \
        .when(chinese_numeral(value.cast("string")) == numeral, value)
