"""Market basket analysis. Includes all orders, regardless of size, date, amount or revision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.operators.joins import Dimension, lookup, lookup_all
from starmart.operators.pairs import Baskets, merge_equivalent_items
from starmart.sources.scratch import checkpointed, checkpoint_all


def _count_product_pairs(baskets: Baskets, min_orders: int) -> DataFrame:
    """Count orders per product pair and add each product's order count as `orders_a` and `orders_b`."""
    pairs, item_counts = checkpoint_all(
        baskets.pairs(min_orders), baskets.item_counts()
    )
    count_dimensions = [
        Dimension(
            item_counts.toDF(*baskets.by, side, f"orders_{side}"), [*baskets.by, side]
        )
        for side in "ab"
    ]
    return lookup_all(pairs, count_dimensions)


def basket_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders of a channel, with confidence and lift."""
    basket_items = sales.filter("ProdutoKey IS NOT NULL").selectExpr(
        "Canal", "NumeroPedido AS basket", "ProdutoKey AS item"
    )
    baskets = Baskets(basket_items, by=["Canal"])
    pairs = _count_product_pairs(baskets, min_orders)
    channel_order_counts = F.broadcast(baskets.basket_counts())
    return pairs.join(channel_order_counts, "Canal").selectExpr(
        "Canal",
        "a AS product_a",
        "b AS product_b",
        "shared AS pair_orders",
        "orders_a",
        "orders_b",
        "shared / orders_a AS confidence_ab",
        "shared / orders_b AS confidence_ba",
        "double(shared) * count / (double(orders_a) * orders_b) AS lift",
    )


def product_groups(
    sales: DataFrame, min_orders: int = 3, min_share_pct: int = 10
) -> DataFrame:
    """Group products into connected components of the co-purchase graph, each keyed by its lowest product key.

    Two products share an edge if they co-occur in at least `min_orders` orders across both channels, and those
    make up at least `min_share_pct` percent of each product's orders. An isolated product forms its own group.

    Products with identical order sets are connected to each other and have the same neighbours, so pair
    generation uses only one representative.
    """
    if not 0 <= min_share_pct <= 100:
        raise ValueError("min_share_pct must be from 0 to 100")
    lines = sales.filter("ProdutoKey IS NOT NULL")
    basket_items = lines.selectExpr(
        "concat(NumeroPedido, ':', CanalKey) AS basket", "ProdutoKey AS item"
    )
    item_representatives, baskets = merge_equivalent_items(basket_items, min_orders)
    pairs = _count_product_pairs(baskets, min_orders)
    components = connected_components(
        pairs.filter(f"shared * 100 >= greatest(orders_a, orders_b) * {min_share_pct}")
    )
    item_components = lookup(
        item_representatives, components.toDF("leader", "component"), "leader"
    )
    members = checkpointed(
        item_components.selectExpr("item", "coalesce(component, leader) AS component")
    )
    groups = members.groupBy("component").agg(
        F.expr("min(item) AS group_key"), F.expr("count(*) AS group_size")
    )
    return lookup(members, groups, "component").selectExpr(
        "item AS ProdutoKey", "group_key", "group_size"
    )
