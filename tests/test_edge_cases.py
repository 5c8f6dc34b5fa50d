"""Small made-up inputs at the edges of each rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spindle.functions.dates import as_date_literal, calendar_year_age
from spindle.functions.recode import negate_in_range, range_bucket
from spindle.functions.text import strip_string_columns
from spindle.operators.matrices import containment_semi_join, diagonal_product
from spindle.operators.relational import dense_top_n
from spindle.operators.sequences import max_after_marker
from spindle.plans import census, numeric


def _pairs(spark, rows):
    return spark.createDataFrame([(k, e) for k, es in rows.items() for e in es], "k bigint, e bigint")


def test_containment_accepts_any_one_row_and_ignores_multiplicity(spark):
    a = _pairs(spark, {0: [1, 2, 3], 1: [1, 4, 0]})
    both = _pairs(spark, {10: [1, 2], 11: [4, 4]})
    first_only = _pairs(spark, {10: [1, 2], 11: [3, 4]})
    assert sorted(r.k for r in containment_semi_join(a, "k", both, "k", "e").collect()) == [0, 1]
    assert sorted(r.k for r in containment_semi_join(a, "k", first_only, "k", "e").collect()) == [0]


def test_dense_rank_keeps_every_tie(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate([5, 5, 4, 3, 2])], "id bigint, c bigint")
    assert sorted(r.id for r in dense_top_n(df, "c", 3).collect()) == [0, 1, 2, 3]


def test_marker_in_last_place_and_empty_series(spark):
    df = spark.createDataFrame([(1, 0, 4.0), (1, 1, 0.0), (2, 0, 0.0), (2, 1, 5.0), (2, 2, 0.0), (2, 3, 3.0)], "s bigint, pos bigint, v double")
    got = {r.s: r.out for r in max_after_marker(df, ["s"], ["pos"], F.col("pos"), "v", 0, "out").collect()}
    assert got == {1: None, 2: 5.0}


def test_diagonal_product_all_zero_and_tall(spark):
    cells = spark.createDataFrame(
        [(1, 0, 0, 0), (1, 1, 1, 0), (2, 0, 0, 2), (2, 1, 1, 3), (2, 2, 0, 7), (2, 3, 1, 9)],
        "m bigint, i bigint, j bigint, value bigint",
    )
    got = {r.m: r.diagonal_product for r in diagonal_product(cells, ["m"]).collect()}
    assert got == {1: 1.0, 2: 6.0}


def test_threshold_crossing_cases(spark):
    def run(values):
        df = spark.createDataFrame([(float(v),) for v in values], "x double")
        return numeric.distribution_vs_threshold(df, "x", 60).first()

    mid = run([50, 60, 70, 110])
    assert (mid.crossing_percentile, mid.crossing_value, mid.pct_above, mid.median) == (50.0, 65.0, 50.0, 65.0)
    above = run([61, 70])
    assert (above.crossing_percentile, above.crossing_value) == (0.0, 61.0)
    below = run([10, 60])
    assert (below.crossing_percentile, below.crossing_value, below.pct_above) == (None, None, 0.0)
    assert run([]).mean_excess is None


def test_age_bounds_and_exclusive_negation(spark):
    ages = [15, 16, 35, 36, 70, 71, 100, 101, None]
    df = spark.createDataFrame([(a,) for a in ages], "age bigint")
    got = [r.g for r in df.select(range_bucket("age").alias("g")).collect()]
    assert got == ["other", "young", "young", "adult", "adult", "retiree", "retiree", "other", "other"]
    vals = spark.createDataFrame([(v,) for v in [3, 4, 7, 8, None]], "v bigint")
    assert [r.n for r in vals.select(negate_in_range("v", 3, 8).alias("n")).collect()] == [3, -4, -7, 8, None]


def test_strip_removes_every_kind_of_white_space(spark):
    df = spark.createDataFrame([(" \tMale ", "\n>50K\r\n", 5)], "` sex\t` string, `salary ` string, n bigint")
    out = strip_string_columns(df)
    assert out.columns == ["sex", "salary", "n"]
    assert tuple(out.first()) == ("Male", ">50K", 5)
    assert tuple(strip_string_columns(out).first()) == ("Male", ">50K", 5)


def test_calendar_age_ignores_month_and_day(spark):
    df = spark.createDataFrame([(dt.date(2000, 12, 31),)], "b date")
    assert df.select(calendar_year_age("b", as_date_literal("2025-01-01")).alias("a")).first().a == 25


def test_age_group_without_high_earners_has_null_share(spark):
    rows = [(20, " <=50K"), (40, " >50K"), (40, " <=50K"), (None, ">50K.")]
    df = spark.createDataFrame(rows, "age bigint, salary string")
    got = {r.age_group: (r.high_earners, r.people, r.share) for r in census.census_age_group_earnings(df).collect()}
    assert got == {"young": (0, 1, None), "adult": (1, 2, 0.5), "other": (0, 1, None)}
    top = census.census_top_age_group(df).collect()
    assert [(r.age_group, r.share) for r in top] == [("adult", 0.5)]


def test_empty_census_gives_null_answers(spark):
    empty = spark.createDataFrame([], census.CENSUS)
    assert census.census_country_share(empty).first().share is None
    assert census.census_mean_age(empty).first().mean_age is None
    assert census.census_high_earner_education(empty).first().all_higher_education is True
    assert census.census_group_max_age(empty).first().max_age is None


@pytest.mark.parametrize("value,expected", [(2.675, 2.68), (1.005, 1.01), (-0.125, -0.13)])
def test_output_rounding_is_half_up(spark, value, expected):
    from spindle.sources.exports import round_measures

    df = spark.createDataFrame([(value,)], "x double")
    assert round_measures(df).first().x == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_zone_less_differences_ignore_the_session_zone(spark, zone):
    from spindle.functions.dates import elapsed_hours

    # 02:30 on 2025-03-09 does not exist in New York; the wall clock still counts it.
    df = spark.createDataFrame(
        [("2025-03-09 02:30:00", "2025-03-10 12:00:00.5"), ("2024-11-03 01:30:00", "2024-11-03 03:00:00")],
        "a string, b string",
    ).select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [r.h for r in df.select(elapsed_hours("a", "b").alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [33.5 + 0.5 / 3600, 1.5]
