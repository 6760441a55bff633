"""Column functions: ages, dates, codebooks, rounding, bands and grades."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arbowatch.functions import ages, codebooks, dates, numeric, text


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(F.expr(expr)).collect()]


AGE_CASES = [
    ("1012", 12 / 8760, "<1 ano", None, None),
    ("2073", 0.2, "<1 ano", None, None),
    ("3018", 1.5, "1 a 4 anos", None, None),
    ("4000", 0.0, "<1 ano", 0.0, "<1 ano"),
    ("4001", 1.0, "<1 ano", 1.0, "1 a 4 anos"),
    ("4079", 79.0, "70 a 79 anos", 79.0, "70 a 79 anos"),
    ("4080", 80.0, "80 anos e mais", 80.0, "80 anos e mais"),
    ("45", 5.0, "5 a 9 anos", 5.0, "5 a 9 anos"),
    ("4 25", 25.0, "20 a 29 anos", 25.0, "20 a 29 anos"),
    ("5010", None, None, None, None),
    ("4", None, None, None, None),
    ("4abc", None, None, None, None),
    ("40A1", None, None, None, None),
    (" 4019", None, None, None, None),
    (None, None, None, None, None),
]


@pytest.mark.parametrize("code,years,band,whole,whole_band", AGE_CASES)
def test_age_decoding(spark, code, years, band, whole, whole_band):
    df = spark.createDataFrame([(code,)], "c string").selectExpr(
        f"{ages.age_years('c')} AS y", f"{ages.age_whole_years('c')} AS w")
    row = df.selectExpr("y", f"{ages.age_band('y')} AS b", "w", f"{ages.age_band_whole('w')} AS wb").first()
    assert row.y == pytest.approx(years) if years is not None else row.y is None
    assert (row.b, row.w, row.wb) == (band, whole, whole_band)


EPI_WEEKS = [
    (dt.date(2015, 1, 4), 1, 2015),
    (dt.date(2016, 1, 1), 52, 2015),
    (dt.date(2016, 1, 3), 1, 2016),
    (dt.date(2019, 12, 29), 1, 2020),
    (dt.date(2021, 1, 2), 53, 2020),
    (dt.date(2024, 12, 28), 52, 2024),
    (dt.date(2024, 12, 29), 1, 2025),
]


@pytest.mark.parametrize("day,week,epi_year", EPI_WEEKS)
def test_epi_week(spark, day, week, epi_year):
    row = spark.createDataFrame([(day,)], "d date").selectExpr(
        f"{dates.epi_week('d')} AS w", f"{dates.epi_year('d')} AS y", "year(d) AS cy").first()
    assert (row.w, row.y, row.cy) == (week, epi_year, day.year)


def test_epi_week_against_calendar_rule(spark):
    """Every day 1930-2030 against an independent rule: ISO-like weeks starting Sunday."""
    df = spark.sql("SELECT explode(sequence(DATE'1930-01-01', DATE'2030-12-31')) AS d").selectExpr(
        "d", f"{dates.epi_week('d')} AS w")
    got = {r.d: r.w for r in df.collect()}
    for day, week in got.items():
        # Wednesday of the Sunday-based week holding the day decides the week.
        wednesday = day + dt.timedelta(days=3 - (day.isoweekday() % 7))
        assert week == (wednesday.timetuple().tm_yday - 1) // 7 + 1


def test_parse_date_layouts(spark):
    texts = ["2023-03-07", "2023-3-7", "2023/03/07", "20230307", "07/03/2023", "2023-02-30", "0000-00-00",
             "2020", "20200229", None, ""]
    got = values(spark, [(t,) for t in texts], "s string", dates.parse_date("s"))
    d = dt.date(2023, 3, 7)
    assert got == [d, d, d, d, None, None, None, None, dt.date(2020, 2, 29), None, None]


def test_plain_dates_parse_as_the_lenient_layouts_do(spark):
    # Everything that a cast would read differently: year 0, signs, times, other digits, line ends.
    odd = ["0000-01-01", "0001-01-01", "-2023-01-1", "+2023-01-1", "2023-01-5T", "202301-1-5", "2023-01-05T1", "2023-01-05\n",
           "٢٠٢٣-٠١-٠٥", " 2023-1-05", "1582-10-10", "9999-12-31", "2100-02-29", "2023-13-01", "1900-02-29"]
    odd += [str(dt.date(1890, 1, 1) + dt.timedelta(days=37 * i)) for i in range(2000)]
    lenient = dates.parse_date("s", ("yyyy-M-d ", *dates.DATE_FORMATS[1:])).replace("-d '", "-d'")
    assert "CAST" not in lenient
    table = spark.createDataFrame([(t,) for t in odd], "s string")
    assert table.where(f"NOT {dates.parse_date('s')} <=> {lenient}").collect() == []


def test_month_names(spark):
    got = values(spark, [(dt.date(2020, m, 1),) for m in range(1, 13)] + [(None,)], "d date", dates.month_name("d"))
    assert got == list(dates.MONTH_NAMES_PT) + [None]


def test_decode_codebooks(spark):
    got = values(spark, [("1",), ("6",), ("9",), ("7",), (None,), (" 1",)], "c string",
                 codebooks.decode("c", codebooks.PREGNANCY))
    assert got == ["1ºTrimestre", "Não se aplica", "Ignorado", None, None, None]


@pytest.mark.parametrize("x,digits,expected", [
    (0.15, 1, 0.1), (0.25, 1, 0.2), (0.35, 1, 0.3), (2.5, 0, 2.0), (3.5, 0, 4.0), (94.96, 1, 95.0),
    (26.549, 1, 26.5), (1.005, 2, 1.0), (62.5, 1, 62.5), (None, 1, None),
])
def test_round_half_even(spark, x, digits, expected):
    got = values(spark, [(x,)], "x double", numeric.round_half_even("x", digits))[0]
    assert got == expected


def test_percent_text_and_number_text(spark):
    got = values(spark, [(6.25,), (62.5,), (100.0,)], "x double", numeric.percent_text("x"))
    assert got == ["6.2%", "62.5%", "100.0%"]
    got = values(spark, [(3766528.0,), (26.5,), (None,)], "x double", numeric.number_text("x"))
    assert got == ["3766528", "26.5", None]


def test_clamp_low_keeps_null(spark):
    assert values(spark, [(-1.0,), (2.0,), (None,)], "x double", numeric.clamp_low("x")) == [0.0, 2.0, None]


def test_rate_per_zero_population(spark):
    got = values(spark, [(5, 0), (1000, 3766528), (1, None)], "c bigint, p bigint", numeric.rate_per("c", "p"))
    assert got[0] is None and got[1] == pytest.approx(26.549, abs=1e-3) and got[2] is None


def test_text_cleaning(spark):
    expr = text.null_if_missing(text.strip_blanks("s"))
    got = values(spark, [(" a b\t",), ("\n",), ("NA",), ("na",), (" NA ",), (None,)], "s string", expr)
    assert got == ["a b", None, None, "na", None, None]
