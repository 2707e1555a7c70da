"""Test column expressions against hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starmart.functions import dates, labels, money
from starmart.operators.tables import create_literal_table
from tests.builders import date_key


@pytest.fixture
def results(spark):
    """Return a helper that maps each input in `cases` to the result of an expression over columns `a` and `b`."""

    def evaluate(expression, dtypes, cases):
        input_rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        result_rows = (
            create_literal_table(spark, dict(zip("ab", dtypes)), input_rows)
            .select(expression)
            .collect()
        )
        return {case: row[0] for case, row in zip(cases, result_rows)}

    return evaluate


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_from_key_requires_valid_eight_digit_date(results, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    invalid = [
        None,
        0,
        -1,
        -20130115,
        2013011,
        201301150,
        20130230,
        20131301,
        20130100,
        19000229,
        99999999,
        2**62,
    ]
    cases = {
        20130115: date(2013, 1, 15),
        20000229: date(2000, 2, 29),
        10000101: date(1000, 1, 1),
        99991231: date(9999, 12, 31),
        **dict.fromkeys(invalid),
    }
    assert results(dates.date_from_key("a"), ["bigint"], cases) == cases


def test_date_from_key_matches_calendar_over_leap_cycle(spark):
    parsed_df = (
        spark.range(20110000, 20150000)
        .select("id", dates.date_from_key("id").alias("day"))
        .dropna()
    )
    days = [date(2011, 1, 1) + timedelta(days=n) for n in range(1461)]
    assert dict(parsed_df.collect()) == {date_key(day): day for day in days}


def test_try_parse_timestamp_returns_null_for_invalid_input(results):
    cases = {
        "2013-03-10 02:30:00": datetime(2013, 3, 10, 2, 30),
        "2013-02-30": None,
        "soon": None,
        None: None,
    }
    assert results(dates.try_parse_timestamp("a"), ["string"], cases) == cases


def test_format_iso_date_drops_time_without_timezone_shift(results):
    cases = {
        "2013-01-15 23:59:59": "2013-01-15",
        "2013-01-15 00:00:00": "2013-01-15",
        None: None,
    }
    assert results(dates.format_iso_date("a"), ["timestamp_ntz"], cases) == cases


def test_period_labels(results):
    months = {
        (2013, 1): "2013-01",
        (2013, 12): "2013-12",
        (2013, None): None,
        (None, 1): None,
    }
    quarters = {(2013, 4): "2013 Q4", (2013, None): None}
    flags = {4: 1, 1: 0, None: 0}
    assert results(dates.year_month_label("a", "b"), ["int", "int"], months) == months
    assert (
        results(dates.year_quarter_label("a", "b"), ["int", "int"], quarters)
        == quarters
    )
    assert results(dates.q4_flag("a"), ["int"], flags) == flags


def test_margin_pct_is_zero_unless_price_is_positive(results):
    cases = {
        (100, 60): 40,
        (200, 250): -25,
        (100, 0): 100,
        (0, 60): 0,
        (-40, 10): 0,
        (None, 60): 0,
        (100, None): None,
    }
    assert results(money.margin_pct("a", "b"), [money.MONEY_TYPE] * 2, cases) == cases


def test_revenue_per_unit_is_zero_unless_quantity_is_positive(results):
    cases = {(100, 2): 50, (-40, 2): -20, (200, 0): 0, (-40, -2): 0}
    assert (
        results(money.revenue_per_unit("a", "b"), [money.MONEY_TYPE, "int"], cases)
        == cases
    )


def test_percentage_is_null_for_zero_or_null_denominator(results):
    cases = {(1, 4): 25, (1, -4): -25, (1, 0): None, (1, None): None}
    assert results(money.percentage("a", "b"), [money.MONEY_TYPE] * 2, cases) == cases


def test_round_two_places_rounds_exact_decimal_half_to_even(results):
    cases = {"0.125": 0.12, "1.015": 1.02, "-1.025": -1.02, "0.1251": 0.13}
    assert results(money.round_two_places("a"), [money.MONEY_TYPE], cases) == cases


def test_rounded_percentage_distinguishes_near_ties_from_exact_ties(results):
    total = Decimal(10**15)
    cases = {
        (12345, 100000): 12.34,
        (12355, 100000): 12.36,
        (-12355, 100000): -12.36,
        (-12345, -100000): 12.34,
        (Decimal("123450000000000.0001"), total): 12.35,
        (Decimal("123549999999999.9999"), total): 12.35,
        (5, 0): None,
    }
    assert (
        results(money.rounded_percentage("a", "b"), [money.MONEY_TOTAL_TYPE] * 2, cases)
        == cases
    )


def test_income_band_lower_bounds_are_inclusive(results):
    valid_cases = {
        "0": "Baixa",
        "29999.99": "Baixa",
        "30000": "Média",
        "60000": "Alta",
        "1e5": "Premium",
    }
    cases = {None: None, "-1": None, **valid_cases}
    assert results(labels.income_band("a"), [money.MONEY_TYPE], cases) == cases


def test_full_name_trims_unicode_whitespace_and_requires_both_parts(results):
    # These names are synthetic test data.
    cases = {
        (" Ana\t", "\xa0Reis\N{IDEOGRAPHIC SPACE}\n"): "Ana Reis",
        ("Ana  Bia", "de Sá"): "Ana  Bia de Sá",
        (" ", "Reis"): " Reis",
        ("\N{ZERO WIDTH SPACE}Ana", "Reis"): "\N{ZERO WIDTH SPACE}Ana Reis",
        ("Ana", None): None,
    }
    assert results(labels.full_name("a", "b"), ["string", "string"], cases) == cases


def test_abc_class_thresholds_are_exact_for_large_totals(results):
    total = Decimal(10**20)
    cases = {
        (total * Decimal("0.8"), total): "A",
        (total * Decimal("0.8") + Decimal("0.0001"), total): "B",
        (total * Decimal("0.95"), total): "B",
        (total * Decimal("0.95") + Decimal("0.0001"), total): "C",
    }
    assert (
        results(labels.abc_class("a", "b"), [money.MONEY_TOTAL_TYPE] * 2, cases)
        == cases
    )
