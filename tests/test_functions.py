from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit

from riskloom.functions import dates, draws, text, values


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression on column ``x`` against input/output pairs."""

    def assert_expression(expression, dtype: str, cases: dict) -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"x {dtype}")
        assert dict(df.select("x", expression).collect()) == cases

    return assert_expression


def test_parse_yyyymmdd(check):
    invalid = dict.fromkeys(
        [99999999, 0, -1, None, 20190231, 20191301, 20190100, 19000229, 9991231]
    )
    valid = {
        20240229: date(2024, 2, 29),
        10000101: date(1000, 1, 1),
        99991231: date(9999, 12, 31),
    }
    check(dates.parse_yyyymmdd("x"), "int", invalid | valid)


def test_age_increments_on_birthday(check):
    ages = {
        date(2000, 6, 30): 24,
        date(2000, 7, 1): 23,
        date(2000, 2, 29): 24,
        None: None,
    }
    check(dates.age_in_years(col("x"), date(2024, 6, 30)), "date", ages)


def test_calendar_month_diff_ignores_day_of_month(check):
    months = {date(2024, 5, 31): 1, date(2024, 6, 30): 0, date(2023, 12, 1): 6}
    check(dates.calendar_month_diff(col("x"), lit(date(2024, 6, 1))), "date", months)


def test_month_start(check):
    valid = dict.fromkeys(["March-2019", " MARCH-2019 "], date(2019, 3, 1))
    invalid = dict.fromkeys(
        ["Mar-2019", "March-19", "March 2019", "March-2019\n", "May-0000", "", None]
    )
    check(dates.month_start("x"), "string", valid | invalid)


def test_band_lower_bound_is_inclusive(check):
    labels = {-1: "none", 0: "low", 9: "low", 10: "high", None: "none"}
    check(values.assign_band("x", {"high": 10, "low": 0}, "none"), "int", labels)


def test_parse_range_bounds(check):
    bounds = {" 2 - 5 ": [2, 5], "7.5-1": [7.5, 1]}
    bounds |= dict.fromkeys(
        ["15+", "-1-2", "1.-2", "1-2-3", "1-2\n", "", None], [None, None]
    )
    check(array(*values.parse_range_bounds("x")), "string", bounds)


def test_clean_post(check):
    # These posts are synthetic test data.
    cases = {
        "RT @someone: Très good!! see https://x.example/a1?via=mail": "good see via mail",
        "@a_1:Rate This": "this",
        "TRAVEL was ok\nRTS": "avel was rts",
        "": "",
    }
    check(text.clean_post("x"), "string", cases)


def test_tokens(check):
    check(
        text.tokens("x"),
        "string",
        {"Über_2 a 42, ÇA-va": ["über_2", "42", "ça", "va"], None: None},
    )


def test_zero_pad_does_not_truncate(check):
    check(text.zero_pad(col("x"), 4), "bigint", {7: "0007", 123456: "123456"})


def test_parse_json_object_requires_single_valid_object(check):
    # These invalid inputs are synthetic test data.
    invalid = [
        '{"a": "x"',
        '{"a": "x"} y',
        '{"a": "x"}}',
        "{'a': 'x'}",
        '[{"a": "x"}]',
        "{},{}",
    ]
    cases = dict.fromkeys([*invalid, "null", "3", '"a"', "", None])
    cases |= {
        ' {"b": [1], "a": "\\u00e9\\n"} ': ("é\n",),
        "{}": (None,),
        '{"a": ""}': ("",),
    }
    check(text.parse_json_object("x", "a string"), "string", cases)


def test_draws_are_uniform_and_independent(spark):
    samples_df = spark.range(20_000).select(
        *[draws.uniform("id", seed=s).alias(s) for s in "ab"], "id"
    )
    mean, *correlations = samples_df.selectExpr(
        "avg(a)", "corr(a, b)", "corr(a, id)"
    ).first()
    assert mean == pytest.approx(0.5, abs=0.01) and max(map(abs, correlations)) < 0.03
