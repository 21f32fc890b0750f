"""Column functions on hand-derived cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelscope.functions.genres import json_object_names, json_strings, slash_pieces
from reelscope.functions.ids import decode_media_id, parse_decimal_id, suffix_matches
from reelscope.functions.numerals import chinese_numeral
from reelscope.functions.seasons import infer_season, normalize_title, with_normalized_title
from reelscope.functions.text import is_blank, trim_white_space
from reelscope.functions.timecols import ctime_in_window, local_day, local_day_start_ms


def one(spark, expr, schema, *rows):
    df = spark.createDataFrame(list(rows), schema)
    return [r[0] for r in df.select(expr).collect()]


NUMERALS = [
    ("1", "一"), ("10", "十"), ("16", "十六"), ("20", "二十"), ("21", "二十一"),
    ("100", "一百"), ("101", "一百零一"), ("110", "一百一十"), ("1001", "一千零一"),
    ("1010", "一千零一十"), ("9999", "九千九百九十九"), ("10001", "一万零一"), ("0", "零"),
    ("10000", "一万"), ("100000", "十万"), ("100000000", "一亿"), ("02", "二"),
    ("100001000", "一亿零一千"), ("10000000", "一千万"), ("110000", "十一万"),
]


def test_chinese_numerals(spark):
    got = one(spark, chinese_numeral(F.col("d")), "d string", *[(d,) for d, _ in NUMERALS])
    assert got == [w for _, w in NUMERALS]


def test_numeral_too_long_is_null(spark):
    assert one(spark, chinese_numeral(F.col("d")), "d string", ("1234567890123",)) == [None]


TITLES = [
    ("甲 第02季", "甲 第二季"),
    ("第2季 第3季 第2季", "第二季 第3季 第二季"),
    ("火影忍者 第季", "火影忍者 第季"),
    ("X第12季", "X第十二季"),
    ("X 第２季", "X 第２季"),
    ("X 第二季", "X 第二季"),
    ("plain", "plain"),
]


def test_normalize_title_column_and_staged_forms_agree(spark):
    df = spark.createDataFrame([(t,) for t, _ in TITLES], "t string")
    col_form = [r[0] for r in df.select(normalize_title(F.col("t"))).collect()]
    staged = [r["n"] for r in with_normalized_title(df, "t", "n").collect()]
    assert col_form == [n for _, n in TITLES]
    assert staged == [n for _, n in TITLES]


SEASONS = [
    ("银之守墓人", "銀の墓守り 第2期/", "银之守墓人"),
    ("甲", "乙 第2季/丙 第三季", "甲 第三季"),
    ("甲 第1季", "乙 第二季", "甲 第1季"),
    ("甲", "第一部第二季", "甲 第一部第二季"),
    ("甲", "乙 第3季", "甲 第3季"),
    ("甲", None, "甲"),
    ("甲", "", "甲"),
]


def test_infer_season(spark):
    got = one(spark, infer_season(F.col("n"), F.col("a")), "n string, a string",
              *[(n, a) for n, a, _ in SEASONS])
    assert got == [w for _, _, w in SEASONS]


def test_ids(spark):
    df = spark.createDataFrame([("102392456", 456), ("456", 456), ("007123", 123), ("12x456", 456),
                                ("999", None)], "i string, r long")
    got = [tuple(r) for r in df.select(decode_media_id(F.col("i"), F.col("r")),
                                       suffix_matches(F.col("i"), F.col("r"))).collect()]
    assert got == [(102392, True), (None, True), (7, True), (None, True), (None, False)]
    parsed = one(spark, parse_decimal_id(F.col("i")), "i string",
                 (" 123",), ("123_v2",), ("　456 ",), (None,), ("99999999999999999999",))
    assert parsed == [123, None, 456, None, None]


def test_white_space(spark):
    got = one(spark, is_blank(F.col("t")), "t string", (None,), ("",), (" 　\n",), (" x ",))
    assert got == [True, True, True, False]
    assert one(spark, trim_white_space(F.col("t")), "t string", ("　 a b\t",)) == ["a b"]


def test_local_days(spark):
    df = spark.createDataFrame([(1541634328,)], "c int")
    row = df.select(local_day_start_ms(F.col("c")), local_day_start_ms(F.col("c"), -1),
                    local_day(F.col("c")), local_day_start_ms(F.col("c"), -40)).first()
    assert row[0] == 1541606400000 and row[1] == 1541520000000
    assert row[2] == dt.date(2018, 11, 8)
    assert row[3] == 1541606400000 - 40 * 86_400_000  # no 32-bit overflow


@pytest.mark.parametrize("since, kept", [(1541634328000, True), (1541634328001, False)])
def test_window_boundary(spark, since, kept):
    df = spark.createDataFrame([(1541634328,)], "c int")
    assert (df.where(ctime_in_window(F.col("c"), since, None)).count() == 1) == kept


def test_genre_parsers(spark):
    df = spark.createDataFrame([('[{"name":"a"},{"id":"2"}]', '["a","b"]', "/a//b/"),
                                ('[{"name": "x"', "not json", None),
                                ('{"name":"solo"}', "[]", "真人/格斗/科幻")], "o string, s string, v string")
    rows = df.select(json_object_names(F.col("o")), json_strings(F.col("s")),
                     slash_pieces(F.col("v"))).collect()
    assert rows[0][0] == ["a", None] and rows[0][1] == ["a", "b"] and rows[0][2] == ["a", "b"]
    assert rows[1][0] is None and rows[1][1] is None and rows[1][2] is None
    assert rows[2][0] is None and rows[2][1] == [] and rows[2][2] == ["真人", "格斗", "科幻"]
