"""Scalar expressions on small hand-built inputs, including the awkward cases."""

import datetime as dt

from pyspark.sql import functions as F

from trendlake.functions import (
    csv_line, form_decode, join_tags, normalize_title, parse_flag, parse_legacy_date, parse_long,
    parse_trending_date, parse_utc_instant, region_from_category_path, region_from_path, sanitize_text,
    tag_list, title_terms, utc_date, utc_hour,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_long(spark):
    values = [" 12 ", "-1", "+7", "007", "", None, "12.7", "12.0", "1e3", "n/a", "1 2",
              "9223372036854775807", "9223372036854775808", "-9223372036854775808"]
    assert one_col(spark, values, parse_long) == [
        12, -1, 7, 7, None, None, None, None, None, None, None,
        9223372036854775807, None, -9223372036854775808]


def test_trending_date_readings(spark):
    values = ["2024-09-22", "22.09.24", "01.01.99", "31.02.24", "1.9.24", "22.09.2024", "2024/03/05", "",
              " 2024-09-22", "2024-02-30", "29.02.24", None]
    parsed = one_col(spark, values, parse_trending_date)
    legacy = one_col(spark, values, parse_legacy_date)
    assert parsed == [dt.date(2024, 9, 22), dt.date(2024, 9, 22), dt.date(2099, 1, 1), None, None, None,
                      None, None, None, None, dt.date(2024, 2, 29), None]
    assert legacy == [None, dt.date(2024, 9, 22), dt.date(2099, 1, 1), None, None, None, None, None,
                      None, None, dt.date(2024, 2, 29), None]


def test_utc_instant(spark):
    values = ["2024-01-23T10:48:03Z", "2024-01-23T10:48:03.004Z", "2024-01-23T10:48:03.1234567Z",
              "2024-01-23 10:48:03Z", "2024-01-23T10:48:03", "2024-01-23T25:48:03Z", None]
    got = one_col(spark, values, lambda c: F.date_format(parse_utc_instant(c), "yyyy-MM-dd HH:mm:ss.SSS"))
    assert got == ["2024-01-23 10:48:03.000", "2024-01-23 10:48:03.004", None, None, None, None, None]


def test_flags(spark):
    assert one_col(spark, ["true", "False", "TRUE", "yes", "", None], parse_flag) == [
        True, False, True, None, None, None]


def test_region_from_path(spark):
    values = ["raw/statistics/region=US/snapshot_date=2024-01-01/US_videos_x.csv",
              "raw/statistics/region=DE/legacy/extra dir/DE_videos.csv",
              "raw/statistics/US_videos.csv", "raw/region=/x.csv", "a/region=GB", "x/region=CA/region=US/f"]
    assert one_col(spark, values, region_from_path) == ["US", "DE", None, None, "GB", "CA"]


def test_region_from_category_path(spark):
    values = ["landing/categories/US_category_details.json", "landing/categories/notes.json", "CA_category_details.json"]
    assert one_col(spark, values, region_from_category_path) == ["US", None, "CA"]


def test_form_decode(spark):
    values = ["region%3DUS/a+b.json", "100%", "%zz", "%E9%80", "%C3%A9t%C3%A9", "plain", "a%2Bb", "%F0%9F%98%80"]
    assert one_col(spark, values, form_decode) == [
        "region=US/a b.json", "100%", "%zz", "%E9%80", "été", "plain", "a+b", "\U0001F600"]


def test_sanitize_keeps_carriage_returns_and_backslashes(spark):
    # made-up text for the test: quotes, newlines, carriage returns and a backslash
    values = ['Say "hi", world', "one\ntwo", "a\r\nb", " dir\\", None]
    assert one_col(spark, values, sanitize_text) == ["Say hi, world", "onetwo", "a\rb", " dir\\", None]


def test_sanitize_is_idempotent(spark):
    from hypothesis import given, settings, strategies as st

    @settings(max_examples=30, deadline=None)
    @given(st.lists(st.text(max_size=20), min_size=1, max_size=5))
    def check(texts):
        once = one_col(spark, texts, sanitize_text)
        assert one_col(spark, once, sanitize_text) == once
        assert all('"' not in t and "\n" not in t for t in once)

    check()


def test_join_tags(spark):
    df = spark.createDataFrame([(["pop", "live"],), ([],), (None,)], "t array<string>")
    assert [r[0] for r in df.select(join_tags("t")).collect()] == ["pop|live", "", "[none]"]


def test_tag_list(spark):
    got = one_col(spark, [" Pop |LIVE||[none]| pop ", "[none]", None], tag_list)
    assert got == [["pop", "live", "pop"], [], None]


def test_title_terms(spark):
    got = one_col(spark, ["Héllo wörld a 日本語 x1 -- Official", None], title_terms)
    assert got == [["héllo", "wörld", "日本語", "x1", "official"], None]


def test_normalize_title(spark):
    got = one_col(spark, ["  Lumen  Ferry Live ", "lumen ferry live", "LUMEN\tFERRY LIVE",
                          "　Lumen Ferry  Live "], normalize_title)
    assert got == ["lumen ferry live"] * 4


def test_csv_line(spark):
    df = spark.createDataFrame([("a", " b ", "c\\")], "x string, y string, z string")
    assert df.select(csv_line("x", "y", "z")).first()[0] == '"a"," b ","c\\"'


def test_utc_parts_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2024-03-10T23:30:00Z",)], "v string").select(parse_utc_instant("v").alias("t"))
        row = df.select(utc_date("t"), utc_hour("t")).first()
        assert row[0] == dt.date(2024, 3, 10) and row[1] == 23
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_text_with_a_final_line_break_is_not_a_value(spark):
    # A regular expression's end anchor can match before a final line break; the parsers
    # must treat such text as dirty, like any other surrounding character but spaces.
    assert one_col(spark, ["12\n", "12\r\n", "\n12", "12\t", " 12 "], parse_long) == [None, None, None, None, 12]
    dates = ["2024-09-22\n", "22.09.24\n", "22.09.24\r\n", "22.09.24"]
    assert one_col(spark, dates, parse_trending_date) == [None, None, None, dt.date(2024, 9, 22)]
    assert one_col(spark, dates, parse_legacy_date) == [None, None, None, dt.date(2024, 9, 22)]
    instants = ["2024-01-23T10:48:03Z\n", "2024-01-23T10:48:03Z"]
    got = one_col(spark, instants, lambda c: F.date_format(parse_utc_instant(c), "HH:mm:ss"))
    assert got == [None, "10:48:03"]
    paths = ["landing/categories/US_category_details.json\n", "landing/categories/US_category_details.json"]
    assert one_col(spark, paths, region_from_category_path) == [None, "US"]
