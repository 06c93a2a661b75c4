import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from billsieve.functions import clock, money, text
from billsieve.functions.sql import literal
from billsieve.rules import month_end_start
from billsieve.sources.tables import create_single_row_df
from tests.helpers import make_df, timestamp_at_hour, collect_rows


def evaluate(spark, expression: str, schema: str, rows: list[tuple]) -> list:
    return [
        row[0] for row in make_df(spark, schema, rows).selectExpr(expression).collect()
    ]


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            text.to_integer,
            {"7": 7, " +7 ": 7, "-2147483648": -(2**31), "000000000000012": 12},
            ["", " ", "1.0", "1e2", "2147483648", "7\n", "\t7", "٧", "1 2", None],
        ),
        (
            text.to_double,
            {".5": 0.5, "12.": 12.0, " -1.2E1 ": -12.0, "1e-999": 0.0},
            [
                "",
                ".",
                "1e",
                "1e999",
                "NaN",
                "Infinity",
                "1.5d",
                "1,5",
                "$1",
                "0x10",
                "1\n",
                None,
            ],
        ),
        (
            text.compact_date,
            {
                "20200229": date(2020, 2, 29),
                "00010101": date(1, 1, 1),
                "15821010": date(1582, 10, 10),
            },
            [
                "20190229",
                "19000229",
                "00000101",
                "200131",
                " 20200131",
                "2020-01-31",
                "20201301",
            ],
        ),
        (
            text.iso_date,
            {"2020-02-29": date(2020, 2, 29)},
            ["2020-2-3", "2020", "2020-02-03T00", "0000-01-01"],
        ),
    ],
)
def test_parsers_accept_only_valid_input(spark, reader, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    assert evaluate(
        spark, reader("x"), "x string", [(value,) for value in expected]
    ) == list(expected.values())


def test_literals_preserve_quotes_escapes_and_variable_syntax(spark):
    values = [
        "it's",
        "a\\",
        r"\%\_",
        "${spark.app.name}",
        "two\nlines",
        "😀",
        True,
        -5,
        date(1, 1, 1),
        timestamp_at_hour(1.5),
    ]
    assert collect_rows(
        create_single_row_df(
            spark, **{f"v{n}": value for n, value in enumerate(values)}
        )
    ) == [tuple(values)]
    with pytest.raises(TypeError):
        literal(object())


def test_glob_treats_sql_like_wildcards_as_literals(spark):
    expected = {
        "810_.txt": True,
        "810_a\nb.txt": True,
        "810-a.txt": False,
        "810_a.TXT": False,
        "810_a.txt.tmp": False,
    }
    matches = evaluate(
        spark,
        text.matches_glob("x", "810_*.txt"),
        "x string",
        [(name,) for name in expected],
    )
    assert matches == list(expected.values())


@pytest.mark.parametrize("word", ["a.b", "Noël"])
def test_equals_ignore_case_matches_literally(spark, word):
    values = [(word.upper(),), (word + " ",), (word + "\n",), ("axb",)]
    assert evaluate(spark, text.equals_ignore_case("x", word), "x string", values) == [
        True,
        False,
        False,
        False,
    ]


def test_normalize_key_ignores_jvm_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        normalized = evaluate(
            spark,
            text.normalize_key("x"),
            "x string",
            [(" pin  ",), ("ié straße\t ",), (None,)],
        )
    finally:
        locale_class.setDefault(original_locale)
    assert normalized == [" PIN", "IÉ STRASSE\t", None]


def test_line_total_rounds_double_product_half_even_to_cents(spark):
    prices = [(0.125,), (0.375,), (1.015,)]
    assert evaluate(spark, money.line_total("1", "x"), "x double", prices) == [
        0.12,
        0.38,
        1.01,
    ]


def test_to_price_rounds_to_six_decimals_and_returns_null_on_overflow(spark):
    prices = {
        5e-7: Decimal("0.000001"),
        -5e-7: Decimal("-0.000001"),
        4e-7: 0,
        1e12: None,
        math.inf: None,
    }
    assert evaluate(
        spark, money.to_price("x"), "x double", [(price,) for price in prices]
    ) == list(prices.values())


def test_quotients_are_rounded_once_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (4_999_996, 10**10),
        (1, 2000),
        (-1, 2000),
        (1, -2000),
        (10**24, 1),
        (5, 0),
    ]
    pairs += [
        (rng.randint(-5000, 5000), rng.choice([-2000, 8, 3, 4000])) for _ in range(200)
    ]

    def compute_expected(numerator: int, denominator: int) -> Fraction | None:
        if denominator == 0:
            return None
        thousandths = math.floor(
            abs(Fraction(numerator, denominator)) * 1000 + Fraction(1, 2)
        )
        return Fraction(
            thousandths if numerator * denominator > 0 else -thousandths, 1000
        )

    rows = [tuple(map(Decimal, pair)) for pair in pairs]
    result = evaluate(
        spark,
        money.divide_and_round("a", "b", 3),
        "a decimal(30,0), b decimal(30,0)",
        rows,
    )
    assert result == [compute_expected(*pair) for pair in pairs]


@pytest.mark.parametrize(
    ("scale", "cases"),
    [
        ("1", {"3.09": True, "3.089999": False, "2.91": True}),
        (str(10**18), {"3.1": True, "3.08": False}),
    ],
    ids=["exact", "beyond 38 digits"],
)
def test_flags_deviations_at_or_above_tolerance(spark, scale, cases):
    baseline_factors = [money.to_amount("3"), scale, scale]
    predicate = money.deviates_by_tolerance(
        ["x", scale, scale], baseline_factors, baseline_factors, 0.03
    )
    assert evaluate(
        spark, predicate, "x decimal(38,6)", [(Decimal(price),) for price in cases]
    ) == list(cases.values())


def test_products_are_compared_exactly_at_any_magnitude(spark):
    rng, cases = random.Random(3), []
    for _ in range(400):
        one_percent = rng.choice([-1, 1]) * rng.randrange(
            10 ** rng.choice([1, 9, 20, 35])
        )
        amount_micros = one_percent * rng.choice([97, 100, 103, -100]) + rng.choice(
            [-1, 0, 1]
        )
        cases.append(
            (
                amount_micros,
                100 * one_percent,
                rng.choice([0, -7, 2**63 - 1, -(2**63)]),
                rng.randint(1, 2**62),
            )
        )
    rows = [(Decimal(f"{a}e-6"), Decimal(f"{b}e-6"), m, n) for a, b, m, n in cases] + [
        (None, Decimal(1), 1, 1)
    ]
    schema = "a decimal(38,6), b decimal(38,6), m bigint, n bigint"
    left = ["a", "m", "n"]
    right = ["b", "n", "m"]

    expected_differs = [a * m != b * m for a, b, m, _ in cases]
    assert evaluate(spark, money.products_differ(left, right), schema, rows) == [
        *expected_differs,
        None,
    ]
    expected_deviates = [
        b * m != 0 and abs(Fraction(a - b, b)) >= Fraction(3, 100)
        for a, b, m, _ in cases
    ]
    assert evaluate(
        spark, money.deviates_by_tolerance(left, right, right, 0.03), schema, rows
    ) == [*expected_deviates, None]


def test_clock_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    times_df = create_single_row_df(spark, t=timestamp_at_hour(23.9)).selectExpr(
        clock.utc_date("t"), clock.utc_hour("t"), clock.add_hours("t", -24)
    )
    assert collect_rows(times_df) == [
        (date(2020, 2, 1), timestamp_at_hour(23), timestamp_at_hour(-0.1))
    ]


def test_month_end_window_starts_on_first_day_of_previous_month():
    assert month_end_start(date(2020, 1, 1)) == date(2019, 12, 1)
    assert month_end_start(date(2020, 3, 31)) == date(2020, 2, 1)
