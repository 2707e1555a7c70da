"""Quarantine raw order lines that cleaning would silently alter or the marts would drop."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from starmart.functions.dates import date_from_key
from starmart.operators.joins import lookup
from starmart.quality.missing import ANY_MEASURE_MISSING
from starmart.session import run_concurrently
from starmart.sources.layer import ParquetLayer
from starmart.sources.scratch import checkpointed

log = logging.getLogger(__name__)

ACCEPTED_TABLE = "sales_accepted"
QUARANTINE_TABLE = "sales_quarantine"

# Maps each failure reason to a SQL predicate that matches invalid lines. Reasons are reported in this order.
VALIDATION_RULES = {
    "bad_date": "_day IS NULL",
    "no_product": "ProductKey IS NULL",
    "unlisted_product": "_unlisted",
    "null_measure": ANY_MEASURE_MISSING,
}


def add_failure_reasons(raw_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add a comma-separated `reasons` column listing the rules each line fails. It is empty for valid lines.

    The lines are joined to the small set of orphaned product keys rather than to the full product
    table, which avoids shuffling them even when that table is too large to broadcast.
    """
    sold_keys_df = (
        raw_lines.select("ProductKey").filter("ProductKey IS NOT NULL").distinct()
    )
    orphan_keys_df = checkpointed(
        sold_keys_df.join(products, "ProductKey", "left_anti").selectExpr(
            "*", "true AS _unlisted"
        )
    )
    enriched_df = lookup(raw_lines, orphan_keys_df, "ProductKey").withColumn(
        "_day", date_from_key("OrderDateKey")
    )
    reason_exprs = ", ".join(
        f"if({predicate}, '{reason}', NULL)"
        for reason, predicate in VALIDATION_RULES.items()
    )
    return enriched_df.selectExpr(
        *raw_lines.columns, f"concat_ws(',', {reason_exprs}) AS reasons"
    )


def quarantine_invalid_lines(
    raw_lines: DataFrame, products: DataFrame, layer: ParquetLayer
) -> dict[str, int]:
    """Write each line with all its columns to `ACCEPTED_TABLE` or `QUARANTINE_TABLE`. Return line counts by failure reason."""
    validated_df = add_failure_reasons(raw_lines, products)
    count_exprs = {
        reason: f"count_if(find_in_set('{reason}', reasons) > 0)"
        for reason in VALIDATION_RULES
    }
    _, quarantine_report = run_concurrently(
        layer.spark,
        partial(
            layer.write,
            validated_df.filter("reasons = ''").drop("reasons"),
            ACCEPTED_TABLE,
        ),
        partial(
            layer.write,
            validated_df.filter("reasons != ''"),
            QUARANTINE_TABLE,
            count_exprs,
        ),
    )
    log.warning(
        "Quarantined %d lines; by reason: %s",
        quarantine_report.rows,
        quarantine_report.figures,
    )
    return dict(quarantine_report.figures)
