"""Expressions for monetary amounts and financial ratios.

Amounts are always decimals, so totals are exact regardless of partitioning. Only ratios use
floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,4)"
MONEY_TOTAL_TYPE = "decimal(29,4)"


def profit(revenue: str, cost: str) -> Column:
    """Return gross profit. Revenue is already net of discounts; tax and freight are not subtracted."""
    return F.expr(f"CAST({revenue} - {cost} AS {MONEY_TYPE})")


def net_revenue(revenue: str, tax: str, freight: str) -> Column:
    """Return revenue minus tax and freight."""
    return F.expr(f"CAST({revenue} - {tax} - {freight} AS {MONEY_TYPE})")


def margin_pct(price: str, cost: str) -> Column:
    """Return gross margin as a percentage of the sale or list price, or 0 unless the price is positive."""
    return F.expr(
        f"if({price} > 0, double({price} - {cost}) / double({price}) * 100, 0D)"
    )


def revenue_per_unit(revenue: str, quantity: str) -> Column:
    """Return revenue per unit, or 0 unless the quantity is positive."""
    return F.expr(f"if({quantity} > 0, double({revenue}) / {quantity}, 0D)")


def total(amount: str, where: str | None = None) -> Column:
    """Return the exact sum of `amount` over rows matching `where`, or 0 if there are no non-null values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return F.expr(
        f"CAST(coalesce(sum({amount}){filter_clause}, 0) AS {MONEY_TOTAL_TYPE})"
    )


def cast_money_total(amount: str) -> Column:
    """Cast an amount to `MONEY_TOTAL_TYPE`, since Spark widens decimal precision in arithmetic on totals."""
    return F.expr(f"CAST({amount} AS {MONEY_TOTAL_TYPE})")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return `numerator / denominator`, or null if the denominator is null or 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def percentage(numerator: str, denominator: str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is null or 0."""
    return F.expr(f"try_divide(double(({numerator}) * 100), double({denominator}))")


def round_two_places(value: str) -> Column:
    """Round half-even to two decimal places for reporting. Decimals are rounded before the cast to double."""
    return F.expr(f"double(bround({value}, 2))")


def rounded_percentage(numerator: str, denominator: str) -> Column:
    """Round the exact percentage of two decimals half-even to two places. Returns null if the denominator is 0.

    Dividing first would lose precision and could turn a near tie into an exact tie, so the rounding
    direction is determined by the integer division remainder.
    """
    dividend = f"(abs({numerator}) * 10000)"
    divisor = f"nullif(abs({denominator}), 0)"
    quotient = f"({dividend} div {divisor})"
    midpoint_diff = f"({dividend} % {divisor} * 2 - {divisor})"
    round_up = f"{midpoint_diff} > 0 OR ({midpoint_diff} = 0 AND {quotient} % 2 = 1)"
    return F.expr(
        f"({quotient} + int({round_up})) * bigint(sign({numerator}) * sign({denominator})) / 100D"
    )
