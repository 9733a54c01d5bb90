import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from foliospark.functions.dates import Calendar, date_key
from foliospark.functions.exact import (
    gain,
    gain_percent,
    market_value,
    cast_decimals_to_double,
)
from foliospark.functions.text import (
    format_template,
    escape_html,
    format_column_label,
    extract_number,
    strip_whitespace,
)
from tests.expected import values
from tests.samples import make_df


def test_gain_percent_rounds_once_half_away_from_zero(spark):
    rng = random.Random(1)
    rows = [
        ("100.005", "100"),
        ("99.995", "100"),
        ("100.00499996", "100"),
        ("1e20", "0.01"),
    ]
    rows += [
        (Decimal(rng.getrandbits(50)) / 10**8, rng.randint(1, 999)) for _ in range(300)
    ]
    df = make_df(spark, "value decimal(38,8), cost decimal(38,2)", rows)
    for value, cost, actual in df.select("*", gain_percent("value", "cost")).collect():
        basis_points = (Fraction(value) - Fraction(cost)) * 10_000 / Fraction(cost)
        assert abs(actual) * 100 == int(abs(basis_points) + Fraction(1, 2))
        assert actual == 0 or (actual < 0) == (basis_points < 0)


def test_gain_percent_is_zero_without_positive_cost_and_null_without_value(spark):
    rows = [(1, 5, 0), (2, 5, -1), (3, 5, None), (4, None, 0), (5, None, 1)]
    df = make_df(spark, "no int, value decimal(38,8), cost decimal(38,2)", rows)
    actual = values(df.select("no", gain_percent("value", "cost")))
    assert actual == [(1, 0), (2, 0), (3, 0), (4, 0), (5, None)]


def test_market_value_and_gain_preserve_eight_decimal_places(spark):
    schema = "units decimal(38,4), nav decimal(18,4), cost decimal(38,2)"
    df = make_df(spark, schema, [("123456789012.0001", "1.0001", "0.01")])
    gain_df = df.withColumn("value", market_value("units", "nav")).select(
        gain("value", "cost")
    )
    assert gain_df.first()[0] == Decimal("123469134690.89130001")


def test_calendar_year_and_month_are_null_outside_date_range(spark):
    calendar = Calendar(date(2024, 1, 15), date(2024, 12, 31))
    df = make_df(
        spark, "day date", [(None,), ("2024-01-14",), ("2024-01-15",), ("2024-12-31",)]
    )
    keyed_df = df.withColumn("date_key", date_key("day"))
    assert values(keyed_df.select("date_key", calendar.year(), calendar.month())) == [
        (None, None, None),
        (20240114, None, None),
        (20240115, 2024, 1),
        (20241231, 2024, 12),
    ]
    with pytest.raises(ValueError):
        Calendar(date(2024, 1, 2), date(2024, 1, 1))


def test_text_helpers(spark):
    df = make_df(
        spark, "text string, absent string", [("\t\x0b <b>&' \r\n", None)]
    ).select(
        escape_html(strip_whitespace("text")),
        format_template("{{{absent}}} {given}", given=F.lit(3)),
        extract_number(F.lit("top 007"), r"(\d+)"),
        extract_number(F.lit("top 9223372036854775808"), r"(\d+)"),
    )
    assert values(df) == [("&lt;b&gt;&amp;&#x27; ", "{None} 3", 7, None)]
    assert format_column_label("average_client_aum") == "Average Client AUM"


def test_nested_decimals_are_cast_to_double(spark):
    nested_df = spark.sql(
        "SELECT 1.5 AS a, array(named_struct('b', 2.5, 'c', 1)) AS list"
    )
    assert cast_decimals_to_double(nested_df).dtypes == [
        ("a", "double"),
        ("list", "array<struct<b:double,c:int>>"),
    ]
