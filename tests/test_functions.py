from __future__ import annotations

from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

import pytest
from pyspark.sql.functions import col

from ledgerflow.functions.dates import list_fridays, last_missed_report_day
from ledgerflow.functions.money import divide_money, discounted_line_amount, percent_of
from ledgerflow.functions.names import has_text, normalize_name
from tests.helpers import assert_rows_equal, frame


def round_to_cents(value: Fraction) -> Fraction:
    """Round to two decimal places, half away from zero, with no intermediate rounding."""
    cents = floor(abs(value) * 100 + Fraction(1, 2))
    return Fraction(cents if value >= 0 else -cents, 100)


def random_amount(rng: Random, max_digits: int) -> Decimal:
    max_cents = 10 ** rng.randint(1, max_digits) - 1
    return Decimal(rng.randint(-max_cents, max_cents)).scaleb(-2)


def test_percent_of_rounds_once_half_away_from_zero(spark):
    cases = [
        (1234.96, 100000, 1.23),
        (1235, 100000, 1.24),
        (-1235, 100000, -1.24),
        (150, -100, -150),
        (1, 0, None),
        ("9999999999999999.99", 0.01, "99999999999999999900"),
        ("9999999999999999.99", "200000000000000000000", 0),
    ]
    df = frame(spark, "part decimal(18,2), whole decimal(38,2)", cases)
    assert_rows_equal(
        df.withColumn("pers", percent_of(col("part"), col("whole"))), cases
    )


def test_money_expressions_match_exact_fractions(spark):
    rng = Random(0)
    rows = [
        (
            random_amount(rng, 18),
            random_amount(rng, 26) or 1,
            rng.choice([1, 3, 7, 2**31 - 1]),
            random_amount(rng, 5),
        )
        for _ in range(3000)
    ]
    schema = "amount decimal(18,2), whole decimal(38,2), n int, discount decimal(5,2)"
    amount, n = col("amount"), col("n")
    result_df = frame(spark, schema, rows).withColumns(
        {
            "percent": percent_of(amount, col("whole")),
            "value": discounted_line_amount(amount, n, col("discount")),
            "fraction": divide_money(amount, n),
        }
    )
    for row in result_df.collect():
        exact_amount = Fraction(row.amount)
        assert row.percent == round_to_cents(100 * exact_amount / Fraction(row.whole))
        assert row.value == round_to_cents(
            exact_amount * row.n * (1 - Fraction(row.discount) / 100)
        )
        assert row.fraction == round_to_cents(exact_amount / row.n)


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [(7, 14, [7, 14]), (8, 20, [14]), (8, 13, []), (14, 14, [14]), (21, 7, [])],
)
def test_list_fridays_bounds_are_inclusive(start, end, expected):
    assert list_fridays(date(1998, 8, start), date(1998, 8, end)) == [
        date(1998, 8, day) for day in expected
    ]


def test_row_loaded_exactly_at_cutoff_misses_same_day_report(spark):
    cases = [
        ("2025-12-26T00:59:59.999999", "2025-12-25"),
        ("2025-12-26T01:00", "2025-12-26"),
    ]
    df = frame(spark, "loaded_at timestamp_ntz", cases)
    assert_rows_equal(
        df.withColumn("day", last_missed_report_day(col("loaded_at"))), cases
    )


def test_normalize_name_changes_only_case_and_whitespace(spark):
    cases = [
        ("\tООО\N{NO-BREAK SPACE} «Заря»\r\n", "ооо «заря»", True),
        ("CAFE\N{COMBINING ACUTE ACCENT}", "cafe\N{COMBINING ACUTE ACCENT}", True),
        ("\N{EM SPACE}", "\N{EM SPACE}", True),
        (" \n", "", False),
        (None, None, None),
    ]
    df = frame(spark, "name string", cases)
    name = col("name")
    assert_rows_equal(df.select(name, normalize_name(name), has_text(name)), cases)
