"""Expressions for dates, date keys and period labels. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_key(key: str) -> Column:
    """Convert a `yyyyMMdd` integer key to a date, or null if it is not a valid eight-digit date.

    Nearly every job runs this on every row, so the key is validated arithmetically. Spark's lenient
    parsers would allocate a string for each key and an exception for each invalid one.
    """
    year = f"({key} div 10000)"
    month_day = f"({key} % 10000)"
    day = f"({key} % 100)"
    is_valid = f"""
        {key} >= 10000101 AND {key} <= 99991231
        AND {month_day} >= 101 AND {month_day} <= 1231 AND {day} >= 1 AND {day} <= 31
        AND {month_day} NOT IN (230, 231, 431, 631, 931, 1131)
        AND ({month_day} != 229 OR {year} % if({year} % 100 = 0, 400, 4) = 0)"""
    return F.expr(
        f"make_date(int(if({is_valid}, {year}, NULL)), int({month_day} div 100), int({day}))"
    )


def try_parse_timestamp(value: str) -> Column:
    """Cast a date, timestamp or string to `timestamp_ntz`, returning null for invalid values."""
    return F.expr(f"try_cast({value} AS timestamp_ntz)")


def date_parts(date_col: str) -> dict[str, Column]:
    """Return the calendar year, month and quarter of a date, keyed by warehouse column name."""
    return {
        "Ano": F.year(date_col),
        "Mes": F.month(date_col),
        "Trimestre": F.quarter(date_col),
    }


def format_iso_date(value: str) -> Column:
    """Format a date or timestamp as `yyyy-MM-dd`."""
    return F.expr(f"CAST(CAST({value} AS date) AS string)")


def year_month_label(year: str, month: str) -> Column:
    """Return a label such as `2013-01`, or null if either input is null."""
    return F.expr(
        f"concat(string({year}), '-', if(length(string({month})) < 2, '0', ''), string({month}))"
    )


def year_quarter_label(year: str, quarter: str) -> Column:
    """Return a label such as `2013 Q4`, or null if either input is null."""
    return F.expr(f"concat(string({year}), ' Q', string({quarter}))")


def q4_flag(quarter: str) -> Column:
    """Return 1 for Q4 and 0 otherwise, including when the quarter is null."""
    return F.expr(f"if({quarter} = 4, 1, 0)")


def in_years(*years: int) -> Column:
    """Return a predicate matching sales fact rows dated in any of the given years.

    The `Ano` filter enables partition pruning on the published fact table. The `TempoKey` filter is
    pushed down to the Parquet scan when the year is derived at query time.
    """
    years_sql = ", ".join(map(str, years))
    return F.expr(
        f"Ano IN ({years_sql}) AND TempoKey > {min(years) * 10000} AND TempoKey < {(max(years) + 1) * 10000}"
    )


def in_year_range(first_year: int, last_year: int) -> Column:
    """Return the `in_years` predicate for an inclusive range of years."""
    return in_years(*range(first_year, last_year + 1))
