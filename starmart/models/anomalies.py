"""Anomaly detection for likely data entry errors in order lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_TOTAL_TYPE
from starmart.operators.joins import lookup
from starmart.operators.versions import LINE_KEYS
from starmart.sources.scratch import checkpointed


class Signal(NamedTuple):
    """A log-scale SQL expression used to score lines, and a lower bound on its standard deviation.

    A signal that is not `learned` has a fixed baseline: it is 0 for every valid line.
    """

    value: str
    min_spread: float
    learned: bool = True


_EXPECTED_AMOUNT = (
    "double(UnitPrice) * nullif(OrderQuantity, 0) - double(DiscountAmount)"
)

# Signs are ignored, so returns and credits are scored like sales. A signal is null when an input is
# null or zero, as with free goods. Most lines in a category may be for one unit, but ordering a few
# is not an error, so the minimum spread for quantity tolerates anything below a tenfold difference.
SIGNALS = {
    "amount": Signal(
        f"ln(abs(double(SalesAmount))) - ln(abs({_EXPECTED_AMOUNT}))",
        0.15,
        learned=False,
    ),
    "margin": Signal(
        "ln(abs(double(SalesAmount))) - ln(abs(double(TotalProductCost)))", 0.15
    ),
    "price": Signal("ln(UnitPrice) - ln(PrecoLista)", 0.15),
    "quantity": Signal("ln(abs(double(OrderQuantity)))", 0.45),
}
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Weight of the channel prior in a category's baseline, as an equivalent number of order lines.
CHANNEL_WEIGHT = 30


def detect_anomalies(
    raw_lines: DataFrame, products: DataFrame, threshold: float = 5
) -> DataFrame:
    """Return lines where any signal's robust z-score is at least `threshold`, with `reasons` and `score`.

    Z-scores use the median and interquartile range of the line's channel and category, both of which are
    robust to outliers. The fewer lines a category has, the more its baseline is shrunk towards the channel's.
    The amount is checked only against its computed value, and revenue with zero quantity is always flagged.
    """
    catalogue = products.selectExpr(
        "ProdutoKey AS ProductKey", "Categoria", "PrecoLista"
    )
    lines = (
        lookup(raw_lines, catalogue, "ProductKey")
        .selectExpr("*", "concat_ws('/', Canal, Categoria) AS peers")
        .withColumns({name: F.expr(signal.value) for name, signal in SIGNALS.items()})
    )
    scores = {name: _robust_z_score(name, signal) for name, signal in SIGNALS.items()}
    scores["no_units"] = F.expr(
        f"if(OrderQuantity = 0 AND SalesAmount != 0, double({threshold}), NULL)"
    )
    reasons = ", ".join(f"if({name} >= {threshold}, '{name}', NULL)" for name in scores)
    scored = lookup(lines, _compute_peer_baselines(lines), "peers").withColumns(scores)
    return scored.selectExpr(
        *LINE_KEYS,
        "ProductKey AS ProdutoKey",
        "Categoria",
        "OrderQuantity",
        "UnitPrice",
        "TotalProductCost",
        "SalesAmount",
        f"CAST({_EXPECTED_AMOUNT} AS {MONEY_TOTAL_TYPE}) AS expected_amount",
        f"concat_ws(',', {reasons}) AS reasons",
        f"greatest({', '.join(scores)}) AS score",
    ).filter(f"score >= {threshold}")


def _compute_peer_baselines(lines: DataFrame) -> DataFrame:
    """Compute the quartiles of each learned signal per peer group, shrunk towards the channel's quartiles."""
    learned_signals = [name for name, signal in SIGNALS.items() if signal.learned]
    # Rounding to two decimals leaves a few thousand distinct values, which bounds memory for exact percentiles.
    stats_expr = "struct(count({0}) AS n, percentile(rint({0} * 100) / 100, array(0.25, 0.5, 0.75)) AS quartiles) AS {0}"
    grouped = lines.groupingSets([["Canal", "peers"], ["Canal"]], "Canal", "peers")
    stats = checkpointed(
        grouped.agg(*(F.expr(stats_expr.format(name)) for name in learned_signals))
    )
    baseline_exprs = (
        f"zip_with(own.{name}.quartiles, channel.{name}.quartiles,"
        f" (near, far) -> far + (near - far) * own.{name}.n / (own.{name}.n + {CHANNEL_WEIGHT})) AS usual_{name}"
        for name in learned_signals
    )
    channel_stats = stats.filter("peers IS NULL").alias("channel")
    return (
        stats.filter("peers IS NOT NULL")
        .alias("own")
        .join(channel_stats, "Canal")
        .selectExpr("own.peers", *baseline_exprs)
    )


def _robust_z_score(name: str, signal: Signal) -> Column:
    if not signal.learned:
        return F.abs(name) / signal.min_spread
    q1, median, q3 = (f"usual_{name}[{i}]" for i in range(3))
    return F.expr(
        f"abs({name} - {median}) / greatest(({q3} - {q1}) / {_NORMAL_IQR}, {signal.min_spread})"
    )
