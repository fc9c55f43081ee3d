import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourglass.functions.hours import hour_key, hour_start_millis, is_hour_key, key_of, parse_hour
from hourglass.functions.text import tokens

CASES = [
    ("Coconut OIL!", ["coconut", "oil"]),
    ("don't e-mail bob@example.com", ["don't", "e", "mail", "bob", "example.com"]),
    ("3.14 1,000 v2.x", ["3.14", "1,000", "v2", "x"]),
    ("snake_case ___ U.S.A.", ["snake_case", "u.s.a"]),
    ("Été Straße", ["été", "straße"]),
    ("-1615510800000", ["1615510800000"]),
    ("", []),
    ("   ", []),
    (None, []),
    ("東京", ["東京"]),
]


def test_tokens(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, text string")
    got = {r.i: r.t for r in df.select("i", tokens("text").alias("t")).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want


def test_tokens_never_empty_and_case_free(spark):
    df = spark.createDataFrame([("MiXeD Case ÉTÉ",), ("mixed case été",)], "text string")
    rows = [r.t for r in df.select(tokens("text").alias("t")).collect()]
    assert rows[0] == rows[1]
    assert all(t for r in rows for t in r)


KEYS = {
    "2026-02-03-07": True,
    "2026-2-3-7": False,
    "2026-02-03T07": False,
    "2026/02/03 07": False,
    "2026-02-03": False,
    "": False,
    "2026-02-30-01": False,
    "2026-02-03-24": False,
    None: False,
}


def test_hour_key_validation(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "d string")
    got = {r.d: r.ok for r in df.select("d", is_hour_key("d").alias("ok")).collect()}
    assert got == KEYS


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_hour_keys_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.range(1).select(
            hour_key(F.lit(1769990400000)).alias("k"),
            hour_key(F.lit(-1)).alias("neg"),
            hour_start_millis(F.lit("2026-02-02-01")).alias("ms"),
            F.unix_millis(parse_hour(F.lit("2026-03-08-02"))).alias("dst"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.k == "2026-02-02-00"
    assert row.neg == "1969-12-31-23"
    assert row.ms == 1769994000000
    assert row.dst == int(dt.datetime(2026, 3, 8, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_key_of_accepts_any_zone():
    ist = dt.timezone(dt.timedelta(hours=5, minutes=30))
    assert key_of(dt.datetime(2026, 2, 3, 12, 0, tzinfo=ist)) == "2026-02-03-06"
    assert key_of(1769990400000) == "2026-02-02-00"
    with pytest.raises(ValueError):
        key_of("2026-2-3-7")


def test_window_from_json_source(spark, tmp_path):
    from hourglass.sources.feed import read_feed, time_window

    path = str(tmp_path / "feed")
    rows = [
        {"post_id": 1, "author": "a", "text": "x", "timestamp": 1615510800000, "date": "2021-03-12-01", "likes": 0},
        {"post_id": 2, "author": "a", "text": "y", "timestamp": 1615514400000, "date": "2021-03-12-02", "likes": 0},
        {"post_id": 3, "author": "a", "text": "z", "timestamp": None, "date": None, "likes": 0},
    ]
    spark.createDataFrame(rows).write.json(path)
    got = time_window(read_feed(spark, path, "json"), 1615510800000, 1615514400000)
    assert [r.post_id for r in got.collect()] == [1]
    assert time_window(read_feed(spark, path, "json"), 5, 5).count() == 0


@pytest.mark.parametrize("run", ["0af3", "a1", "a.", "1,", "_"])
def test_one_unbroken_string_of_any_length(spark, run):
    text = run * 10_000
    found = spark.createDataFrame([(text,)], "text string").select(tokens("text").alias("t")).first()["t"]
    assert "".join(found) == (text if text[-1] not in ".," else text[:-1]).strip("_") or run == "_"


def test_instants_without_a_four_digit_year_have_no_key(spark):
    rows = spark.createDataFrame([(2**63 - 1,), (999_999_999_999_999,), (253_402_300_799_999,), (-62_167_219_200_001,)], "ms long")
    assert [r[0] for r in rows.select(hour_key("ms")).collect()] == [None, None, "9999-12-31-23", None]
