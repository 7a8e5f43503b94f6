"""Tests for column functions against plain Python reference results. Malformed inputs are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import collect_list, exp, lit
from fundlake.cleaning.transactions import LABEL_SYNONYMS
from fundlake.functions.dates import (
    calendar_attributes,
    date_key,
    date_from_date_key,
    parse_date,
)
from fundlake.functions.exact import (
    exact_net,
    exact_sum,
    exact_market_value,
    rounded_ratio,
)
from fundlake.functions.numbers import any_out_of_range, parse_number, round_nav
from fundlake.functions.rates import solve_log_irr, cash_flow
from fundlake.functions.text import (
    MISSING_TOKENS,
    WHITESPACE_CHARS,
    null_if_missing,
    standardize_label,
)
from fundlake.functions.wide import WideDecimal
from tests.support import make_df, to_tuples


def evaluate(spark, expression, schema, rows):
    """Evaluate the expression for each row. Single-column rows may be scalars instead of tuples."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    return (
        (1 if value >= 0 else -1)
        * math.floor(abs(value) * 10**places + Fraction(1, 2))
        / 10**places
    )


def to_float_pairs(pairs):
    return [(float(a), float(b)) for a, b in pairs]


def test_null_if_missing_requires_exact_token_match(spark):
    non_missing = [" N/A ", "na", "none", " ", "0"]
    actual = evaluate(
        spark,
        null_if_missing("text"),
        "text string",
        [*MISSING_TOKENS, None, *non_missing],
    )
    assert actual == [None] * (len(MISSING_TOKENS) + 1) + non_missing


def test_standardize_label_ignores_only_case_and_surrounding_whitespace(spark):
    padded = [f"{space}LUMP sum{space}{space}" for space in WHITESPACE_CHARS]
    unknown = [
        "lump  sum",
        "Lump-Sum",
        "\u200bSIP",
        "S\u0130P",
        "\uff33\uff29\uff30",
        "",
        None,
    ]
    actual = evaluate(
        spark,
        standardize_label("text", LABEL_SYNONYMS["transaction_type"]),
        "text string",
        padded + unknown,
    )
    assert actual == ["Lumpsum"] * len(padded) + [None] * len(unknown)


def test_parse_date_matches_strptime(spark):
    def parse_with_strptime(text):
        for date_format in ("%Y-%m-%d", "%d-%m-%Y", "%d/%m/%Y"):
            try:
                parsed = datetime.strptime(text.strip(" "), date_format).date()
            except ValueError:
                continue
            return parsed if 1678 <= parsed.year <= 2261 else None
        return None

    rng = Random(1)
    fields = [
        "1",
        "02",
        "12",
        "13",
        "29",
        "31",
        "00",
        "2024",
        "2023",
        "1677",
        "1678",
        "2261",
        "2262",
        "24",
        "002",
        "x",
    ]
    texts = [
        rng.choice(["", " ", "+"])
        + rng.choice("--//.").join(rng.choices(fields, k=3))
        + suffix
        for suffix in rng.choices(["", "", "", " ", "\n", "T", " 10:00"], k=20_000)
    ]
    assert sum(parse_with_strptime(text) is not None for text in texts) > 100
    assert evaluate(spark, parse_date("text"), "text string", texts) == list(
        map(parse_with_strptime, texts)
    )


def test_parse_date_does_not_swap_day_and_month_in_iso_dates(spark):
    texts = [
        "2024-03-04",
        "04-03-2024",
        "4/3/2024",
        "4/3-2024",
        "\u0968\u0966\u0968\u096a-03-04",
    ]
    assert evaluate(spark, parse_date("text"), "text string", texts) == [
        date(2024, 3, 4)
    ] * 3 + [None, None]


def test_parse_date_accepts_custom_formats(spark):
    actual = evaluate(
        spark,
        parse_date("text", ["M/d/yyyy", "yyyy.M.d"]),
        "text string",
        ["03/25/2024", "2024.3.25"],
    )
    assert actual == [date(2024, 3, 25)] * 2
    with pytest.raises(ValueError, match="separator"):
        parse_date("text", ["yyyyMMdd"])


def test_calendar_attributes(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 31), date(1678, 1, 1)]
    df = make_df(spark, "d date", [(day,) for day in days])
    assert to_tuples(df.select(date_key("d"), *calendar_attributes("d").values())) == [
        (20240228, 2024, 1, 2, "February", 28, "Wednesday", 0, 0),
        (20240229, 2024, 1, 2, "February", 29, "Thursday", 0, 1),
        (20240331, 2024, 1, 3, "March", 31, "Sunday", 1, 1),
        (16780101, 1678, 1, 1, "January", 1, "Saturday", 1, 0),
    ]
    assert evaluate(spark, date_from_date_key(date_key("d")), "d date", days) == days


def test_parse_number_accepts_only_finite_decimal_literals(spark):
    valid = {
        " 1.5 ": 1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-101530E-4": -10.153,
        "1e308": 1e308,
        "1e-999": 0.0,
    }
    invalid = [
        "1d",
        "7f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1,204.50",
        "12.5%",
        "\t1",
        "1\n",
        ".",
        "1e",
        "\u0967",
        None,
    ]
    actual = evaluate(spark, parse_number("text"), "text string", [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_any_out_of_range_has_inclusive_bounds_and_is_never_null(spark):
    rows = [(0.1, 2.5), (0.09, 1.0), (None, 2.51), (None, 1.0), (None, None)]
    actual = evaluate(
        spark, any_out_of_range(["a", "b"], 0.1, 2.5), "a double, b double", rows
    )
    assert actual == [False, True, True, False, False]


def test_round_nav_rounds_half_to_even(spark):
    texts = [
        "10.03125",
        "10.09375",
        "0.00005",
        "0.00015",
        "1.00004999",
        "1.00005001",
        "123456.7891",
        "-2.00025",
    ]
    expected = [
        float(Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_EVEN))
        for text in texts
    ]
    assert evaluate(spark, round_nav("x"), "x double", [*map(float, texts), 1e308]) == [
        *expected,
        1e308,
    ]


def test_exact_sum_matches_decimal_arithmetic(spark):
    amounts_df = make_df(
        spark, "x double", [(0.1,), (0.2,), (-0.3,), (1e15,), (0.0000000001,), (-1e15,)]
    )
    assert amounts_df.agg(exact_sum("x")).first()[0] == 0.0000000001


def test_extreme_values_fall_back_to_floating_point(spark):
    df = make_df(
        spark, "a double, b double", [(1e300, 4.0), (3e-300, 2e-300), (0.3, 0.1)]
    )
    actual_df = df.select(
        exact_net(["a"], ["b"]),
        exact_market_value("a", "b"),
        rounded_ratio("a", "b", 2),
    )
    assert to_tuples(actual_df) == [
        (1e300, 4e300, 2.5e299),
        (3e-300 - 2e-300, 0.0, 1.5),
        (0.2, 0.03, 3.0),
    ]
    assert to_tuples(df.agg(exact_sum("a"), exact_sum("b"))) == [(1e300, 4.1)]


@pytest.mark.parametrize("places", [2, 4])
def test_rounded_ratio_avoids_double_rounding(spark, places):
    rng = Random(places)
    pairs = [
        (
            str(rng.randint(-(10**7), 10**7) / 100),
            rng.choice(["8", "-16", "3", "0.0032"]),
        )
        for _ in range(500)
    ]
    pairs += [
        ("4999999999999", "1e15"),
        ("49999999999", "1e15"),
        ("5", "1000"),
        ("-5", "1000"),
        ("1e19", "0.0001"),
    ]
    actual = evaluate(
        spark,
        rounded_ratio("a", "b", places),
        "a double, b double",
        to_float_pairs([*pairs, ("1", "0")]),
    )
    assert actual == [
        *[
            round_half_away_from_zero(Fraction(a) / Fraction(b), places)
            for a, b in pairs
        ],
        None,
    ]


def test_solve_log_irr_handles_cash_flows_spanning_centuries(spark):
    end_date = date(2261, 1, 1)
    flows = [
        ("a year", date(2260, 1, 2), -100.0),
        ("a year", end_date, 112.0),
        ("centuries", date(1700, 1, 1), -1.0),
        ("centuries", date(1701, 1, 1), 2.0),
        ("centuries", end_date, 0.0),
        ("only payments", date(2200, 1, 1), -1.0),
        ("only payments", end_date, 0.0),
        ("nothing", end_date, 0.0),
    ]
    cases_df = (
        make_df(spark, "name string, day date, amount double", flows)
        .groupBy("name")
        .agg(collect_list(cash_flow("amount", "day", lit(end_date))).alias("flows"))
    )
    factors = dict(
        to_tuples(
            cases_df.select("name", exp(solve_log_irr("flows", -5.0, 3.0, 1e-12)))
        )
    )
    assert factors == {
        "a year": pytest.approx(1.12),
        "centuries": pytest.approx(2.0),
        "only payments": None,
        "nothing": None,
    }


def test_wide_decimal_preserves_small_differences_at_any_magnitude(spark):
    values = [
        0.0,
        0.0001,
        1234.5678,
        1e16,
        2e23,
        1.2345678901234567e40,
        1.7976931348623157e308,
        math.inf,
    ]
    wide = WideDecimal.for_sums(math.inf, 4)
    df = make_df(spark, "x double", zip(values)).select(
        "x", wide.of("x").alias("a"), wide.of(lit(0.0003)).alias("b")
    )
    df = df.withColumn("less", wide.net(["a"], ["b"])).withColumn(
        "gap", wide.net(["less"], ["a"])
    )
    actual_df = df.select(
        "x", wide.to_double("a").alias("a"), wide.to_double("gap").alias("gap")
    )
    assert to_tuples(actual_df) == [(value, value, -0.0003) for value in values]
