"""Parsing rules for titles, catalogue and rating lines, years and genres."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratinglab.functions import epoch_year, title_and_year
from ratinglab.operators.prepare import explode_genres
from ratinglab.sources.text import (
    distinct_delivered_ratings,
    latest_movie_rows,
    parse_movie_delivery,
    parse_rating_delivery,
    read_movie_text,
    read_rating_text,
)


def test_title_and_year(spark):
    cases = {
        "Alpha (1995)": ("Alpha", 1995),
        "Beta (Le Beta) (2001)": ("Beta (Le Beta)", 2001),
        "Gamma (1984) (1956)": ("Gamma (1984)", 1956),
        "Delta (2003) cut": ("Delta", 2003),
        "No Year": (None, None),
        "Tight(1999)": (None, None),
        "Range (2007-2013)": (None, None),
        "\t Padded (1990)  ": ("Padded", 1990),
        "Huge (99999999999)": ("Huge", None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "title string")
    clean, year = title_and_year("title")
    got = {r["title"]: (r["clean"], r["year"]) for r in df.select("title", clean.alias("clean"), year.alias("year")).collect()}
    assert got == cases


def test_epoch_year_boundaries(spark):
    df = spark.createDataFrame([(946684799,), (946684800,), (-1,), (None,)], "t long")
    years = [r["y"] for r in df.select(epoch_year("t").alias("y")).collect()]
    assert years == [1999, 2000, 1969, None]


def test_genre_explode_keeps_empty_and_labels_null(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "A||A")], "id int, genres string")
    rows = sorted((r["id"], r["genre"]) for r in explode_genres(df).collect())
    assert rows == [(1, "(no genres listed)"), (2, ""), (3, ""), (3, "A"), (3, "A")]


def test_catalogue_loader_fields(spark):
    lines = ['1::"Q" A: B (1999)::x|y', "2::A::B (2000)::z", "3::Short", "\ufeff4::Bom::x", "5::Cr::y\r", ""]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in read_movie_text(df).collect()]
    assert got == [
        (1, '"Q" A: B (1999)', "x|y"),
        (2, "A", "B (2000)::z"),
        (3, "Short", ""),
        (None, "Bom", "x"),
        (5, "Cr", "y"),
        (None, "", ""),
    ]


def test_rating_loader_and_validation(spark):
    # made-up delivery lines covering each kind of defect
    lines = [
        "1::10::4.5::1000000000",
        " 2::20::4::1000000000\r",
        "3\t30\t4\t1000000000",
        "4::40::four::1000000000",
        "5::50::4,5::1000000000",
        "6::60::NaN::1000000000",
        "7::70::3.7::1000000000",
        "8::80::4::1000000000000",
        "9::90::4",
        "10::100::4::1::x",
        "",
        "\ufeff11::110::5::1000000000",
    ]
    df = spark.createDataFrame([("2009-01-01 00:00:00", x) for x in lines], "received_at string, line string").withColumn(
        "received_at", F.to_timestamp("received_at")
    )
    loaded = {(r["user_id"], r["rating"], r["rated_at"]) for r in read_rating_text(df).collect()}
    assert loaded == {(1, 4.5, 1000000000), (2, 4.0, 1000000000), (7, 3.7, 1000000000), (8, 4.0, 1000000000000)}
    parsed = parse_rating_delivery(df)
    reasons = {r["line"]: r["reason"] for r in parsed.collect()}
    assert reasons["1::10::4.5::1000000000"] is None
    assert reasons["\ufeff11::110::5::1000000000"] is None
    assert reasons["3\t30\t4\t1000000000"] == "field_count"
    assert reasons["4::40::four::1000000000"] == "bad_rating"
    assert reasons["5::50::4,5::1000000000"] == "bad_rating"
    assert reasons["6::60::NaN::1000000000"] == "bad_rating"
    assert reasons["7::70::3.7::1000000000"] == "bad_rating"
    assert reasons["8::80::4::1000000000000"] == "bad_time"
    assert reasons[""] == "empty"
    assert parsed.count() == len(lines)
    assert distinct_delivered_ratings(parsed).count() == 3


def test_latest_catalogue_delivery_wins(spark):
    rows = [
        ("2009-01-01 00:00:00", "7::Old (1990)::A"),
        ("2009-01-02 00:00:00", "7::New (1991)::"),
        ("2009-01-02 00:00:00", "8:: ::A"),
        ("2009-01-02 00:00:00", "x9::T::A"),
    ]
    df = spark.createDataFrame(rows, "received_at string, line string").withColumn("received_at", F.to_timestamp("received_at"))
    parsed = parse_movie_delivery(df)
    latest = [(r["movie_id"], r["title"], r["genres"]) for r in latest_movie_rows(parsed).collect()]
    assert latest == [(7, "New (1991)", "")]
    assert parsed.where(F.col("reason").isNotNull()).count() == 2
