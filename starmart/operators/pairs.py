"""Exact item co-occurrence counts that avoid generating every pair in very large baskets.

A small basket is stored as one bounded array, so the cost of pair generation per line is bounded.
Two techniques limit quadratic cost and task skew for large baskets:

* Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). A pair that shares n baskets must share one
  outside the n - 1 largest of either item. Each item's n - 1 largest oversized baskets are therefore
  deferred: they are skipped during pair generation and only probed for candidate pairs found elsewhere.
* Tiling. The remaining items of a large basket are hashed into tiles, and each tile pair is a separate group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import Dimension, lookup, lookup_all
from starmart.operators.tables import union_by_name
from starmart.sources.scratch import checkpointed


def merge_equivalent_items(
    lines: DataFrame, min_baskets: int
) -> tuple[DataFrame, Baskets]:
    """Collapse items that appear in exactly the same baskets into one representative.

    Returns each `item` with its basket `count` and representative (`leader`, the lowest equivalent item), along
    with the representatives' baskets. Items in fewer than `min_baskets` baskets cannot form a frequent pair,
    so they map to themselves and are excluded from the returned baskets.
    Equivalent items are identified by a 128-bit hash of their baskets.
    """
    basket_items = checkpointed(lines.select("basket", "item").distinct())
    hash_exprs = (
        F.expr(f"bit_xor(xxhash64({seed}, basket)) AS hash_{seed}") for seed in (1, 2)
    )
    items = checkpointed(
        basket_items.groupBy("item").agg(F.expr("count(*) AS count"), *hash_exprs)
    )
    signature = ["hash_1", "hash_2", "count"]
    leaders = checkpointed(
        items.filter(f"count >= {min_baskets}")
        .groupBy(*signature)
        .agg(F.expr("min(item) leader"))
    )
    members = lookup(items, leaders, *signature).selectExpr(
        "item", "count", "coalesce(leader, item) AS leader"
    )
    leader_lines = lookup(
        basket_items, leaders.selectExpr("leader AS item", "true AS leads"), "item"
    ).filter("leads")
    return checkpointed(members), Baskets(
        checkpointed(leader_lines.select("basket", "item"))
    )


class Baskets:
    """Distinct items per basket, built from `lines` with non-null `basket` and `item` columns.

    Baskets and counts are grouped by the `by` columns. Baskets with more than `tile_size` lines are
    treated as large. `tile_size` also sets the target number of items per tile and does not affect results.
    """

    def __init__(self, lines: DataFrame, by: Sequence[str] = (), tile_size: int = 512):
        self.by = list(by)
        self.tile_items = tile_size
        basket_keys = [*by, "basket"]
        oversized = checkpointed(
            lines.groupBy(*basket_keys).count().filter(f"count > {tile_size}")
        )
        self._big = None
        if not oversized.isEmpty():
            flagged = lookup(lines, oversized, *basket_keys)
            basket_items = checkpointed(
                flagged.filter("count IS NOT NULL")
                .select(*basket_keys, "item")
                .distinct()
            )
            sizes = checkpointed(
                basket_items.groupBy(*basket_keys).agg(F.expr("count(*) AS size"))
            )
            self._big = checkpointed(lookup(basket_items, sizes, *basket_keys))
            lines = flagged.filter("count IS NULL")
        self._small = checkpointed(
            lines.groupBy(*basket_keys)
            .agg(F.expr("sort_array(collect_set(item)) AS items"))
            .drop("basket")
        )

    def basket_counts(self) -> DataFrame:
        """Return the `count` of baskets in each group."""
        baskets = [self._small]
        if self._big is not None:
            baskets.append(self._big.select(*self.by, "basket").distinct())
        return union_by_name(baskets).groupBy(*self.by).count()

    def item_counts(self) -> DataFrame:
        """Return the `count` of baskets that contain each `item`."""
        items = [self._small.selectExpr(*self.by, "explode(items) AS item")]
        if self._big is not None:
            items.append(self._big)
        return union_by_name(items).groupBy(*self.by, "item").count()

    def pairs(self, min_support: int) -> DataFrame:
        """Return item pairs `a < b` that co-occur in at least `min_support` baskets, with the count as `shared`."""
        small_pairs = self._pairs_in(self._small)
        if self._big is None:
            counts = self._count(small_pairs)
        else:
            largest_first = f"PARTITION BY {', '.join([*self.by, 'item'])} ORDER BY size DESC, basket DESC"
            ranked = self._big.selectExpr(
                "*", f"row_number() OVER ({largest_first}) AS n"
            )
            deferred = checkpointed(ranked.filter(f"n < {min_support}"))
            prefix = self._big.join(deferred, [*self.by, "basket", "item"], "left_anti")
            counts = self._add_held(
                self._count(union_by_name([small_pairs, self._pairs_in_tiles(prefix)])),
                deferred,
                min_support,
            )
        return counts.filter(f"shared >= {min_support}")

    def _count(self, pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(*self.by, "a", "b").agg(F.expr("count(*) AS shared"))

    @staticmethod
    def _pairs_in(groups: DataFrame) -> DataFrame:
        exploded = groups.selectExpr("*", "posexplode(items) AS (place, a)")
        return exploded.selectExpr(
            "*", "explode(slice(items, place + 2, size(items))) AS b"
        )

    def _pairs_in_tiles(self, basket_items: DataFrame) -> DataFrame:
        """Generate item pairs for large baskets, with at most two tiles per group."""
        tile_expr = "pmod(hash({}), tiles)".format
        tile_pairs = (
            basket_items.selectExpr(
                "*", f"int(ceil(size / {self.tile_items})) AS tiles"
            )
            .selectExpr(
                "*",
                f"{tile_expr('item')} AS own",
                "explode(sequence(0, tiles - 1)) AS other",
            )
            .selectExpr("*", "least(own, other) AS low", "greatest(own, other) AS high")
            .groupBy(*self.by, "basket", "tiles", "low", "high")
            .agg(F.expr("sort_array(collect_list(item)) AS items"))
        )
        return self._pairs_in(tile_pairs).filter(
            f"low = high OR {tile_expr('a')} != {tile_expr('b')}"
        )

    def _add_held(
        self, counts: DataFrame, deferred: DataFrame, min_support: int
    ) -> DataFrame:
        """Add co-occurrences in the baskets deferred by prefix filtering to each candidate pair's count.

        The item with the lower cutoff (`reach`) has deferred every uncounted shared basket, so only its
        baskets are probed. Pairs that cannot reach `min_support` even if all of them match are pruned.
        """
        by = self.by
        deferred_by_item = deferred.groupBy(*by, "item").agg(
            F.expr("collect_list(basket) AS baskets"),
            F.expr(
                f"min(struct(size, basket)) FILTER (WHERE n = {min_support - 1}) AS reach"
            ),
        )
        deferred_by_item = checkpointed(
            deferred_by_item.selectExpr(*by, "item", "struct(baskets, reach)")
        )
        item_lookups = [
            Dimension(deferred_by_item.toDF(*by, side, f"hold_{side}"), [*by, side])
            for side in "ab"
        ]
        both_deferred = "hold_a IS NOT NULL AND hold_b IS NOT NULL"
        a_has_lower_cutoff = "hold_a.reach IS NULL OR hold_a.reach <= hold_b.reach"
        pairs = lookup_all(counts, item_lookups).selectExpr(
            *counts.columns,
            f"if({a_has_lower_cutoff}, b, a) AS item",
            f"if({both_deferred}, if({a_has_lower_cutoff}, hold_a.baskets, hold_b.baskets), array()) AS baskets",
        )
        candidates = checkpointed(
            pairs.filter(f"shared + size(baskets) >= {min_support}")
        )
        probes = candidates.selectExpr(
            *counts.columns, "item", "explode_outer(baskets) AS basket"
        )
        return (
            lookup(probes, self._big, *by, "item", "basket")
            .groupBy(*by, "a", "b")
            .agg(F.expr("max(shared) + count(size) AS shared"))
        )
