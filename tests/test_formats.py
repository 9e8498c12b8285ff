"""Format checks reject text that only starts like a valid value."""

from pyspark.sql import functions as F

from indicast.functions.dates import parse_iso_date
from indicast.functions.text import decimal_comma_to_double
from indicast.functions.weeks import year_week_to_date


def test_trailing_text_is_rejected(spark):
    rows = spark.createDataFrame([("2020-05\n", "2020-05-01\n", "48d"), ("2020-5", "2020-05", "NaN")], "w string, d string, n string")
    out = rows.select(year_week_to_date("w"), parse_iso_date("d"), decimal_comma_to_double("n")).collect()
    assert all(v is None for row in out for v in row)


def test_plain_decimals_are_read(spark):
    rows = spark.createDataFrame([("48,0",), ("-,5",), ("7",)], "n string")
    assert [r[0] for r in rows.select(decimal_comma_to_double(F.col("n"))).collect()] == [48.0, -0.5, 7.0]


def test_only_one_spelling_of_a_date_counts(spark):
    odd = ["2021-3-15", "2021-03-5T", "2021-03-5 ", "+2021-3-15", "12345-01-1", " 2021-3-15", "2021-03-15\n", "2021-13-01", "2021-02-29", "now", None]
    rows = spark.createDataFrame([(d,) for d in [*odd, "2020-02-29", "0001-01-01"]], "d string")
    assert [str(r[0]) for r in rows.select(parse_iso_date("d")).collect() if r[0]] == ["2020-02-29", "0001-01-01"]
