"""Product recommendations based on co-purchase association rules and popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.operators.ordered import running_totals
from starmart.operators.pairs import Baskets, merge_equivalent_items
from starmart.operators.tables import repartition_by_row_count, union_by_name
from starmart.reports.buyers import filter_consumer_lines
from starmart.session import get_shuffle_partitions
from starmart.sources.scratch import checkpointed

# Weight of co-purchase confidence relative to popularity in a product's score.
CO_PURCHASE_WEIGHT = 0.3
# Added to a product's order count so that a few chance co-purchases do not produce a high-confidence rule.
SHRINKAGE_ORDERS = 5
# Consumers who need more ranking positions than this are split across tasks. Does not affect results.
PAGE = 1000
# Sum confidences as decimals so that tied scores stay tied regardless of summation order.
_LINK_TOTAL_TYPE = "decimal(18, 7)"


def recommend(
    history: DataFrame,
    count: int = 10,
    min_shared_orders: int = 3,
    min_confidence: float = 0.05,
) -> DataFrame:
    """Return the top `count` products that each consumer in `history` has not yet purchased.

    A product's score is the share of consumers who bought it, plus the weighted confidence of each association
    rule leading to it from one of the consumer's purchases. A rule requires `min_shared_orders` orders with both
    products, and these must make up at least `min_confidence` of the antecedent product's orders.

    Results are exact without scoring every consumer-product pair: a product with no matching rule can only
    qualify by popularity, so only the top of the popularity ranking needs to be considered. Likewise,
    equivalent products (those in exactly the same orders) share rules, and only the most popular are considered.
    """
    lines = filter_consumer_lines(history).filter("ProdutoKey IS NOT NULL")
    purchases = checkpointed(lines.select("ClienteKey", "ProdutoKey").distinct())
    consumers = checkpointed(
        purchases.groupBy("ClienteKey").agg(F.expr(f"count(*) + {count} AS depth"))
    )
    popularity = checkpointed(
        running_totals(
            purchases.groupBy("ProdutoKey").count(),
            "count",
            [F.desc("count"), "ProdutoKey"],
        ).select(
            "ProdutoKey",
            "position",
            (F.col("count") / consumers.agg(F.count("*")).scalar()).alias("popularity"),
        )
    )
    item_groups, orders = merge_equivalent_items(
        lines.selectExpr("NumeroPedido AS basket", "ProdutoKey AS item"),
        min_shared_orders,
    )
    rules = checkpointed(_links(item_groups, orders, min_shared_orders, min_confidence))

    co_purchases = _co_purchase_candidates(
        purchases,
        item_groups.selectExpr("item AS ProdutoKey", "leader"),
        rules,
        popularity,
        count,
    )
    candidates = union_by_name(
        [
            co_purchases,
            _popularity_candidates(consumers, popularity),
            purchases.selectExpr("*", "true AS has"),
        ]
    )
    return _select_top_recommendations(candidates, consumers, count)


def _select_top_recommendations(
    candidates: DataFrame, consumers: DataFrame, count: int
) -> DataFrame:
    """Score the candidates and keep the top `count` per consumer, excluding purchased products (flagged by `has`).

    To limit skew, consumers with many products are salted into buckets, and only each bucket's top rows
    are shuffled to a single task for the final ranking.
    """
    skewed_keys = consumers.filter(f"depth > {PAGE}").selectExpr(
        "ClienteKey", f"int(ceil(depth / {PAGE})) AS pieces"
    )
    salt_expr = "pmod(hash(ProdutoKey), coalesce(pieces, 1)) AS piece"
    salted = lookup(candidates, skewed_keys, "ClienteKey").selectExpr(
        *candidates.columns, salt_expr
    )
    score = (
        f"max(popularity) + {CO_PURCHASE_WEIGHT} * coalesce(double(sum(confidence)), 0)"
    )
    scored = (
        repartition_by_row_count(
            salted, "ClienteKey", "piece", row_count=candidates.count()
        )
        .groupBy("ClienteKey", "piece", "ProdutoKey")
        .agg(F.expr(f"{score} AS score"), F.expr("count(has) = 0 AS eligible"))
    )

    def select_top_n(df: DataFrame, partition_by: str) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, ProdutoKey)"
        ranked = df.selectExpr(
            "ClienteKey", f"{rank_expr} AS list_position", "ProdutoKey", "score"
        )
        return ranked.filter(f"list_position <= {count}")

    top_per_bucket = select_top_n(scored.filter("eligible"), "ClienteKey, piece")
    return select_top_n(
        repartition_by_row_count(
            top_per_bucket, "ClienteKey", row_count=consumers.count() * count
        ),
        "ClienteKey",
    )


def _popularity_candidates(consumers: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return the `depth` most popular products for each consumer.

    Most consumers need only the first page of the ranking, which is small enough to broadcast.
    """
    first_page = popularity.filter(f"position <= {PAGE}")
    single_page = lookup(
        _explode_positions(consumers.filter(f"depth <= {PAGE}")), first_page, "position"
    )
    multi_page = lookup(
        _explode_positions(consumers.filter(f"depth > {PAGE}")), popularity, "position"
    )
    return (
        union_by_name([single_page, multi_page])
        .filter("ProdutoKey IS NOT NULL")
        .select("ClienteKey", "ProdutoKey", "popularity")
    )


def _links(
    item_groups: DataFrame,
    orders: Baskets,
    min_shared_orders: int,
    min_confidence: float,
) -> DataFrame:
    """Build association rules between and within groups of equivalent products, with smoothed `confidence`.

    `bought` and `leader` are the representative products of the antecedent and consequent groups.
    """
    group_sizes = checkpointed(
        item_groups.groupBy("leader", "count").agg(F.expr("count(*) AS size"))
    )
    inter_group = orders.pairs(min_shared_orders).selectExpr(
        "stack(2, a, b, b, a) AS (bought, leader)", "shared"
    )
    intra_group = group_sizes.filter("size > 1").selectExpr(
        "leader AS bought", "leader", "count AS shared"
    )
    return (
        lookup(
            checkpointed(union_by_name([inter_group, intra_group])),
            group_sizes.selectExpr("leader AS bought", "count"),
            "bought",
        )
        .filter(f"shared >= {min_confidence} * count")
        .selectExpr(
            "bought",
            "leader",
            f"CAST(shared / (count + {SHRINKAGE_ORDERS}) AS decimal(8, 7)) AS confidence",
        )
    )


def _co_purchase_candidates(
    purchases: DataFrame,
    item_groups: DataFrame,
    rules: DataFrame,
    popularity: DataFrame,
    count: int,
) -> DataFrame:
    """Return each consumer's rule-based candidates, with their `popularity` and `confidence` contributions.

    Rules targeting a single product are returned unaggregated. Rules targeting a group of equivalent products
    are summed before being expanded to the group's members.
    """
    consequents = item_groups.join(rules, "leader", "left_semi").join(
        popularity, "ProdutoKey"
    )
    members = consequents.selectExpr(
        "leader", "ProdutoKey", "popularity", "position AS overall", "1 AS one"
    )
    ranked = checkpointed(running_totals(members, "one", ["overall"], ["leader"]))
    top_members = ranked.filter("position = 1").select(
        "leader", "group_total", "popularity"
    )
    enriched_rules = checkpointed(lookup(rules, top_members, "leader"))
    with_leader = lookup(
        purchases, item_groups.filter("ProdutoKey != leader"), "ProdutoKey"
    )
    antecedents = with_leader.selectExpr(
        "ClienteKey", "coalesce(leader, ProdutoKey) AS bought"
    )
    antecedent_counts = checkpointed(
        repartition_by_row_count(
            antecedents, *antecedents.columns, row_count=purchases.count()
        )
        .groupBy(*antecedents.columns)
        .count()
    )

    def apply_rules(condition: str) -> DataFrame:
        matched = lookup(
            antecedent_counts, enriched_rules.filter(condition), "bought"
        ).filter("leader IS NOT NULL")
        return matched.withColumn(
            "confidence", F.expr(f"CAST(confidence * count AS {_LINK_TOTAL_TYPE})")
        )

    group_scores = checkpointed(
        repartition_by_row_count(apply_rules("group_total > 1"), "ClienteKey", "leader")
        .groupBy("ClienteKey", "leader")
        .agg(
            F.expr(f"CAST(sum(confidence) AS {_LINK_TOTAL_TYPE}) AS confidence"),
            F.expr(
                f"least(sum(if(bought = leader, count, 0)) + {count}, max(group_total)) AS depth"
            ),
        )
    )
    member_ranks = ranked.filter("group_total > 1").select(
        "leader", "position", "ProdutoKey", "popularity"
    )
    group_candidates = lookup(
        _explode_positions(group_scores), member_ranks, "leader", "position"
    )
    singleton_candidates = apply_rules("group_total = 1").withColumnRenamed(
        "leader", "ProdutoKey"
    )
    return union_by_name([group_candidates, singleton_candidates]).select(
        "ClienteKey", "ProdutoKey", "confidence", "popularity"
    )


def _explode_positions(consumers: DataFrame) -> DataFrame:
    """Explode each row into positions 1 to `depth`. Long ranges are split into pages spread across partitions."""
    num_partitions = get_shuffle_partitions(consumers.sparkSession)
    pages = consumers.selectExpr("*", f"explode(sequence(1L, depth, {PAGE})) AS top")
    # Set the partition count explicitly, or Spark would coalesce partitions based on the small pre-explode input.
    pages = pages.repartition(num_partitions, "ClienteKey", "top")
    return pages.selectExpr(
        "*", f"explode(sequence(top, least(top + {PAGE - 1}, depth))) AS position"
    )
