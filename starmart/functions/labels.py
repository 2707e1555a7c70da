"""Expressions for full names, income bands and ABC classes."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with Unicode's White_Space property.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# Minimum annual income for each band.
INCOME_BANDS = {"Baixa": 0, "Média": 30_000, "Alta": 60_000, "Premium": 100_000}


class AbcThresholds(NamedTuple):
    """Inclusive upper bounds for classes A and B, as cumulative percentages of revenue."""

    a: float = 80
    b: float = 95


def full_name(first_name: str, last_name: str) -> Column:
    """Trim the first and last names and join them with a space. Returns null if either is null."""
    whitespace = F.lit("".join(map(chr, WHITESPACE_CODE_POINTS)))
    return F.concat(
        F.btrim(first_name, whitespace), F.lit(" "), F.btrim(last_name, whitespace)
    )


def income_band(income: str, bands: Mapping[str, float] = INCOME_BANDS) -> Column:
    """Return the highest band the income qualifies for, or null if the income is null or below every band."""
    labels_desc = sorted(bands, key=bands.get, reverse=True)
    return F.coalesce(
        *(F.when(F.expr(f"{income} >= {bands[label]}"), label) for label in labels_desc)
    )


def abc_class(
    running_total: str, grand_total: str, thresholds: AbcThresholds = AbcThresholds()
) -> Column:
    """Assign an ABC class by cumulative revenue share. `running_total` includes the current item.

    The comparison cross-multiplies decimals instead of dividing, so an item exactly on a threshold always
    gets the higher class. If the total is zero, every item is class C.
    """
    scaled_running_total = (
        f"if({grand_total} < 0, -({running_total}), {running_total}) * 100"
    )
    return F.expr(f"""
        CASE WHEN {grand_total} = 0 THEN 'C'
             WHEN {scaled_running_total} <= abs({grand_total}) * {thresholds.a} THEN 'A'
             WHEN {scaled_running_total} <= abs({grand_total}) * {thresholds.b} THEN 'B'
             ELSE 'C' END""")
