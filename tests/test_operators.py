"""Test the distributed operators against brute-force results on skewed data."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.models.recommend import CO_PURCHASE_WEIGHT, SHRINKAGE_ORDERS, recommend
from starmart.operators import joins, ordered
from starmart.operators.graph import connected_components
from starmart.operators.pairs import Baskets, merge_equivalent_items
from starmart.operators.tables import (
    create_literal_table,
    ensure_min_partitions,
    add_placeholder_rows,
)
from starmart.reports.baskets import product_groups
from tests.compare import assert_same_rows


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 7 and a third have a null key."""
    return spark.range(0, 6000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


def test_literal_table_preserves_values_and_order(spark):
    rows = [(n, f"it's \\ :{n} ?", None) for n in range(12)]
    assert (
        create_literal_table(
            spark, {"n": "int", "text": "string", "nothing": "double"}, rows
        ).collect()
        == rows
    )


def test_placeholder_rows_cover_every_combination(spark):
    df = add_placeholder_rows(
        spark.sql("SELECT 'x' AS a, 1 AS b, 5 AS c"), a=["x", "y"], b=[1]
    )
    assert_same_rows(df.collect(), [("x", 1, 5), ("x", 1, None), ("y", 1, None)])


def test_repartitions_only_below_min_partition_count(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, 1, cores)
    assert ensure_min_partitions(df) is df
    assert ensure_min_partitions(df.coalesce(1)).rdd.getNumPartitions() == cores


@pytest.mark.parametrize("block_rows", [ordered.BLOCK_ROWS, 7])
def test_running_totals_match_sequential_cumulative_sum(
    spark, as_if_large, monkeypatch, block_rows
):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", block_rows)
    df = spark.range(3000).selectExpr(
        "id", "int(id % 10 > 0) AS g", "if(id % 3 = 0, 5, hash(id) % 50) AS amount"
    )
    result_df = ordered.running_totals(
        df, "amount", [F.desc("amount"), "id"], ["g"], ["id"]
    )

    expected = []
    for _, group_rows in itertools.groupby(
        sorted(df.collect(), key=lambda r: (r.g, -r.amount, r.id)), lambda r: r.g
    ):
        group_rows = list(group_rows)
        running_sums = list(itertools.accumulate(row.amount for row in group_rows))
        totals = (running_sums[-1], sum(row.id for row in group_rows))
        expected += [
            (*row, n + 1, running_sums[n], *totals) for n, row in enumerate(group_rows)
        ]
    assert_same_rows(result_df.collect(), expected)


def test_running_totals_distribute_ties_across_partitions(spark, as_if_large):
    df = spark.range(4000).selectExpr("id", "1 AS amount")
    assert (
        largest_partition_share(
            ordered.running_totals(df, "amount", ["amount", "id"]).filter(
                "position > 0"
            )
        )
        < 0.5
    )


@pytest.mark.parametrize("parts", [1, 2, 5])
def test_quantile_boundaries_are_exact(spark, as_if_large, parts):
    df = spark.range(997).selectExpr("if(id % 3 = 0, 40, id % 101) AS value")
    sorted_values = sorted(row.value for row in df.collect())
    expected = [
        (k, sorted_values[-(-k * len(sorted_values) // parts) - 1])
        for k in range(1, parts)
    ]
    assert_same_rows(
        ordered.exact_quantiles(df.groupBy("value").count(), parts).collect(), expected
    )


@pytest.mark.parametrize("broadcast_limit", ["1m", "100b"])
def test_union_assigns_consecutive_row_numbers_in_input_order(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    filtered_df = (
        spark.range(0, 900, 1, 7).filter("id % 3 > 0").selectExpr("'first' AS origin")
    )
    shuffled_df = spark.range(250).repartition(5).selectExpr("'second' AS origin")
    numbered_df = ordered.union_with_row_numbers(
        [filtered_df, filtered_df.limit(0), shuffled_df], "key", first=2**33
    )
    assert sorted(numbered_df.collect()) == list(
        enumerate(["first"] * 600 + ["second"] * 250, start=2**33)
    )


def test_row_numbers_are_independent_of_file_splits(spark, configure, tmp_path):
    path = str(tmp_path / "a folder")
    spark.range(0, 20000, 1, 3).write.option("parquet.block.size", 4096).parquet(path)

    def collect_numbered_rows():
        return sorted(
            ordered.union_with_row_numbers(
                [spark.read.parquet(path)], "key", whole_files=True
            ).collect()
        )

    unsplit_rows = collect_numbered_rows()
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    assert collect_numbered_rows() == unsplit_rows == [(n + 1, n) for n in range(20000)]


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("10485760b", 10 << 20), ("64MB", 64 << 20), ("1g", 1 << 30), ("-1", -1)],
)
def test_broadcast_limit_matches_session_config(spark, configure, setting, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": setting})
    assert joins.broadcast_limit(spark) == limit


def test_broadcast_size_estimate_includes_string_length(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    assert joins.fits_broadcast(spark.range(10).selectExpr("id", "'short' AS text"))
    assert not joins.fits_broadcast(
        spark.range(10).selectExpr("id", "repeat('long', 1000) AS text")
    )
    assert not joins.fits_broadcast(spark.range(10000))


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_lookup_matches_left_join(spark, configure, skewed, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    names_df = spark.range(3000).selectExpr(
        "int(id) AS key", "concat('name ', id) AS name"
    )
    assert_same_rows(
        joins.lookup(skewed, names_df, "key").collect(),
        skewed.join(names_df, "key", "left").collect(),
    )


def test_shuffle_lookup_reduces_skew_from_hot_and_null_keys(spark, skewed, as_if_large):
    names_df = spark.range(3000).selectExpr("id AS key", "concat('name ', id) AS name")
    assert largest_partition_share(skewed.join(names_df, "key", "left")) > 0.33
    assert largest_partition_share(joins.lookup(skewed, names_df, "key")) < 0.3


def test_lookup_all_salts_hot_keys_per_dimension(spark, skewed, as_if_large):
    names = spark.range(3000).toDF("key")
    squares = spark.range(5000).selectExpr("id", "id * id AS square")
    dimensions = [
        joins.Dimension(squares, ["id"]),
        joins.Dimension(names.selectExpr("*", "true AS named"), ["key"]),
    ]
    result_df = joins.lookup_all(skewed, dimensions)
    expected_df = skewed.join(squares, "id", "left").join(
        dimensions[1].table, "key", "left"
    )
    assert_same_rows(result_df.collect(), expected_df.collect())
    assert largest_partition_share(result_df) < 0.3


@pytest.mark.parametrize(
    ("min_shared", "tile_items"), [(3, 512), (1, 4), (2, 4), (3, 4), (4, 1)]
)
def test_basket_counts_match_brute_force(spark, min_shared, tile_items):
    rng = random.Random(min_shared)
    sizes = [60, 60, 40, 25, 25, *(rng.randint(1, 9) for _ in range(70))]
    baskets = {
        (n % 2, n // 2): [rng.randint(0, 30) for _ in range(size)]
        for n, size in enumerate(sizes)
    }
    rows = [(*basket, item) for basket, items in baskets.items() for item in items]
    actual = Baskets(
        spark.createDataFrame(rows, "g int, basket int, item bigint"), ["g"], tile_items
    )

    itemsets = [(group, sorted(set(items))) for (group, _), items in baskets.items()]
    pairs = Counter(
        (group, *pair)
        for group, items in itemsets
        for pair in itertools.combinations(items, 2)
    )
    items = Counter((group, item) for group, items in itemsets for item in items)
    assert_same_rows(
        actual.pairs(min_shared).collect(),
        [(*pair, n) for pair, n in pairs.items() if n >= min_shared],
    )
    assert_same_rows(
        actual.item_counts().collect(), [(*item, n) for item, n in items.items()]
    )
    assert_same_rows(
        actual.basket_counts().collect(),
        Counter(group for group, _ in itemsets).items(),
    )


def test_large_baskets_avoid_pair_explosion(spark):
    """Enumerating all item pairs in the two large baskets would produce ten billion pairs."""
    large_df = spark.range(200_000).selectExpr("id % 2 AS basket", "id div 2 AS item")
    small_df = spark.sql(
        "VALUES (2L, 5L), (2, 6), (2, 200000), (3, 5), (3, 6) AS t(basket, item)"
    )
    assert Baskets(large_df.union(small_df)).pairs(3).collect() == [(5, 6, 4)]


def test_connected_components_on_long_chain_star_and_cycles(spark):
    """The chain needs about twenty iterations, so the test only finishes if planning time stays constant."""
    chain_df = spark.range(2000, 302_000).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1001, 1400).selectExpr("id AS a", "1000L AS b")
    edges_df = chain_df.union(star_df).union(
        spark.sql("VALUES (-1, -1), (-2, -3), (-3, -2)")
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    expected = [(2000, 302_000, 300_001), (1000, 1399, 400), (-1, -1, 1), (-3, -2, 2)]
    assert_same_rows(components_df.drop("component").collect(), expected)


def test_equivalent_products_in_large_orders_avoid_pair_explosion(spark):
    """Enumerating all pairs in these three orders of 20,000 products would produce 200 million pairs."""
    large_df = spark.range(60_000).selectExpr("string(id % 3)", "id div 3", "0L")
    small_df = spark.sql("VALUES ('small', 7L, 1L), ('small', 20000, 1)")
    df = large_df.union(small_df).toDF("NumeroPedido", "ProdutoKey", "ClienteKey")
    sales_df = df.selectExpr(
        "*",
        "'Internet' AS Canal",
        "1L AS CanalKey",
        "2013 AS Ano",
        "DATE'2013-01-15' DataPedido",
    )
    _, merged_baskets = merge_equivalent_items(
        df.selectExpr("NumeroPedido AS basket", "ProdutoKey AS item"), 3
    )
    assert merged_baskets.pairs(3).collect() == [(0, 7, 3)]
    groups_df = product_groups(sales_df).groupBy("group_key", "group_size").count()
    assert sorted(groups_df.collect()) == [(0, 20_000, 20_000), (20_000, 1, 1)]
    recommendations_df = recommend(sales_df, count=8).select("ClienteKey", "ProdutoKey")
    assert sorted(recommendations_df.collect()) == [
        (0, 20_000),
        *((1, item) for item in (0, 1, 2, 3, 4, 5, 6, 8)),
    ]


def test_recommendation_tasks_scale_with_customers_and_results_stay_exact(
    spark, configure, monkeypatch
):
    """Customer 0 has several pages of products. Products 100 to 102 are equivalent and co-purchased with product 1."""
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr("starmart.operators.tables.TASK_ROWS", 300)
    monkeypatch.setattr("starmart.models.recommend.PAGE", 10)
    rng = random.Random(0)
    baskets = [(customer, rng.sample(range(30), 2)) for customer in range(1, 301)]
    baskets += [
        (0, range(5, 27)),
        *((customer, [1, 100, 101, 102]) for customer in (0, 1, 2)),
    ]
    rows = [
        (str(order), customer, item)
        for order, (customer, items) in enumerate(baskets)
        for item in items
    ]
    df = spark.createDataFrame(
        rows, "NumeroPedido string, ClienteKey bigint, ProdutoKey bigint"
    )
    recommendations_df = recommend(df.selectExpr("*", "'Internet' AS Canal"), count=5)
    actual = recommendations_df.withColumn("task", F.spark_partition_id()).collect()

    orders_by_item = defaultdict(set)
    items_by_customer = defaultdict(set)
    for order, customer, item in rows:
        orders_by_item[item].add(order)
        items_by_customer[customer].add(item)
    buyers = Counter(item for bought in items_by_customer.values() for item in bought)

    def affinity(antecedent, consequent):
        shared = len(orders_by_item[antecedent] & orders_by_item[consequent])
        count = len(orders_by_item[antecedent])
        return (
            round(Decimal(shared) / (count + SHRINKAGE_ORDERS), 7)
            if shared >= 3 and shared * 20 >= count
            else 0
        )

    expected = []
    for customer, bought in items_by_customer.items():
        scores = {
            item: buyers[item] / len(items_by_customer)
            + CO_PURCHASE_WEIGHT * float(sum(affinity(x, item) for x in bought))
            for item in buyers.keys() - bought
        }
        top_items = sorted(
            scores.items(), key=lambda item_score: (-item_score[1], item_score[0])
        )[:5]
        expected += [
            (customer, n + 1, *item_score) for n, item_score in enumerate(top_items)
        ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert max(Counter(row.task for row in actual).values()) < 1.5 * 300
