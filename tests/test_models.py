"""Test the models against held-out data, brute-force reference implementations and injected patterns."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.models import (
    anomalies,
    categories,
    demand,
    forecast,
    insights,
    queries,
    recommend,
    retention,
    segments,
)
from starmart.operators import extract
from starmart.views import SourceViews
from tests.builders import line
from tests.compare import assert_same_rows, select


def perturb_future_sales(sales):
    """Alter sales after 2013, leaving earlier rows unchanged, to test for data leakage."""
    future_sales = sales.filter("Ano > 2013 AND Mes > 6").withColumn(
        "ClienteKey", F.col("ClienteKey") + 1
    )
    return future_sales.unionByName(sales.filter("Ano <= 2013")).repartition(5)


@pytest.mark.parametrize(
    "model",
    [
        queries.revenue_forecast,
        queries.seasonal_factor_fit,
        queries.customer_segments,
        queries.repeat_purchase_model,
        queries.product_recommendations,
        queries.product_category_model,
        queries.unusual_sales_lines,
        queries.revenue_insights,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("data", "error_ratio"), [("sample_dir", 1.0), ("large_dir", 0.9)]
)
def test_forecast_beats_seasonal_naive_baseline(spark, request, data, error_ratio):
    forecast_df = queries.revenue_forecast(spark, request.getfixturevalue(data))
    rows = forecast_df.collect()
    forecast_error = sum(
        abs(row.forecast_revenue - float(row.actual_revenue)) for row in rows
    )
    naive_error = float(
        sum(abs(row.prior_revenue - row.actual_revenue) for row in rows)
    )
    assert forecast_error < error_ratio * naive_error
    assert forecast.forecast_errors(forecast_df) == pytest.approx(
        (forecast_error, naive_error)
    )


def test_forecast_covers_all_known_territories_without_leakage(spark, odd_dir):
    sales = SourceViews.of(spark, odd_dir).sales
    rows = forecast.forecast_revenue(sales, 2010, 2014).collect()
    expected = select(
        odd_dir,
        """SELECT Canal, SalesTerritoryKey, Mes, coalesce(sum(SalesAmount) FILTER (Ano = 2014), 0),
               coalesce(sum(SalesAmount) FILTER (Ano = 2013), 0)
           FROM (SELECT DISTINCT Canal, SalesTerritoryKey, unnest(range(1, 13)) AS Mes
                 FROM lines WHERE Ano BETWEEN 2010 AND 2013 AND SalesTerritoryKey IS NOT NULL)
           LEFT JOIN lines USING (Canal, SalesTerritoryKey, Mes) GROUP BY ALL""",
    )
    assert_same_rows([row[:3] + row[4:] for row in rows], expected)
    assert all(0 <= row.forecast_revenue < math.inf for row in rows)
    perturbed_rows = forecast.forecast_revenue(
        perturb_future_sales(sales), 2010, 2014
    ).collect()
    assert sorted(row[:4] for row in perturbed_rows) == sorted(row[:4] for row in rows)


@pytest.mark.parametrize(
    ("yearly", "expected"), [([100, 200, 300], 400), ([70], 70), ([900, 100], 0)]
)
def test_forecast_extrapolates_trend_and_clips_at_zero(views_of, yearly, expected):
    totals = enumerate(yearly, start=2014 - len(yearly))
    views = views_of(
        internet_sales=[
            line(OrderDateKey=year * 10000 + 301, SalesAmount=amt)
            for year, amt in totals
        ]
    )
    by_month = dict(
        forecast.forecast_revenue(views.sales, 2010, 2014)
        .select("Mes", "forecast_revenue")
        .collect()
    )
    assert by_month == {**dict.fromkeys(range(1, 13), 0), 3: expected}


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_seasonal_factors_match_per_buyer_reference_fit(spark, request, data):
    source_dir = request.getfixturevalue(data)
    expected = []
    for channel in ("Internet", "Reseller"):
        by_buyer, totals = defaultdict(Counter), Counter()
        for buyer, year, quarter, amount in select(
            source_dir,
            f"""SELECT ClienteKey, Ano, Trimestre, SalesAmount FROM lines
                WHERE Canal = '{channel}' AND Ano BETWEEN 2010 AND 2014
                    AND SalesAmount > 0 AND ClienteKey IS NOT NULL""",
        ):
            by_buyer[buyer][year, quarter] += amount
            totals[year, quarter] += amount
        active = np.array(
            [
                [min(sales) <= quarter <= max(sales) for quarter in totals]
                for sales in by_buyer.values()
            ]
        )
        spend = np.array([s.total() for s in by_buyer.values()], float)
        revenue = np.array([*totals.values()], float)
        factors = np.ones(len(totals))
        for _ in range(20):
            factors = revenue / (active.T @ (spend / (active @ factors)))
        fitted = zip(
            totals.items(),
            active.sum(axis=0).tolist(),
            (factors / factors.mean()).tolist(),
        )
        expected += [
            (channel, *quarter, amount, buyers, factor)
            for (quarter, amount), buyers, factor in fitted
        ]
    assert_same_rows(queries.seasonal_factor_fit(spark, source_dir).collect(), expected)


def test_active_span_excludes_quarters_without_sales(views_of):
    sales = views_of(
        internet_sales=[
            line(OrderDateKey=20100101),
            line(OrderDateKey=20140101, SalesAmount=300),
        ]
    ).sales
    assert sorted(demand.seasonal_factors(sales, 2010, 2014).collect()) == [
        ("Internet", 2010, 1, 100, 1, 0.5),
        ("Internet", 2014, 1, 300, 1, 1.5),
    ]


def test_segments_are_compact_and_match_nearest_centroid(spark, sample_dir):
    actual = {
        row.ClienteKey: row
        for row in queries.customer_segments(spark, sample_dir).collect()
    }
    customers = select(
        sample_dir,
        """SELECT CustomerKey, coalesce(sum(SalesAmount), 0) AS revenue, YearlyIncome, TotalChildren, NumberCarsOwned,
               ln(1 + greatest(revenue, 0))
           FROM src_customer LEFT JOIN lines USING (CustomerKey) GROUP BY 1, 3, 4, 5""",
    )
    assert {key: (row.revenue, row.segment is None) for key, row in actual.items()} == {
        row[0]: (row[1], None in row) for row in customers
    }
    complete = [row for row in customers if None not in row]
    features, labels = np.array([r[2:] for r in complete], float), np.array(
        [actual[r[0]].segment for r in complete]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.5 * (features**2).sum()
    )


@pytest.mark.parametrize(
    ("incomes", "expected"), [([5, 5, None], [0, 0, None]), ([9, 5, 9], [1, 0, 1])]
)
def test_segment_count_is_capped_by_distinct_feature_vectors(
    views_of, incomes, expected
):
    household = {"TotalChildren": 1, "NumberCarsOwned": 2}
    views = views_of(
        customer=[
            {"CustomerKey": n, "YearlyIncome": x, **household}
            for n, x in enumerate(incomes)
        ]
    )
    segmented = segments.segment_customers(views.sales, views.source.read("customer"))
    assert [
        row.segment for row in segmented.orderBy("ClienteKey").collect()
    ] == expected
    assert min(segments.segment_profiles(segmented).collect()) == (
        0,
        incomes.count(5),
        5,
        1,
        2,
        0,
    )


def test_repeat_purchase_auc_and_calibration_on_held_out_year(spark, sample_dir):
    predictions = queries.repeat_purchase_model(spark, sample_dir)
    rows = predictions.collect()
    probs = np.array([row.repeat_probability for row in rows])
    labels = np.array([row.bought_again for row in rows])
    auc = (np.sign(probs[labels][:, None] - probs[~labels]).mean() + 1) / 2
    assert auc >= 0.8
    assert abs(probs.mean() - labels.mean()) <= 0.05
    assert retention.evaluate_predictions(predictions) == pytest.approx(
        (auc, probs.mean(), labels.mean()), abs=1e-3
    )


def test_repeat_predictions_cover_all_prior_buyers_without_leakage(spark, odd_dir):
    sales = SourceViews.of(spark, odd_dir).sales
    predictions = retention.predict_repeat_purchase(sales, 2014)
    buyers = select(
        odd_dir,
        """SELECT CustomerKey, count(DISTINCT SalesOrderNumber) FILTER (Ano < 2014) AS orders, bool_or(Ano = 2014)
           FROM lines WHERE CustomerKey IS NOT NULL GROUP BY CustomerKey HAVING orders > 0""",
    )
    assert_same_rows(predictions.drop("repeat_probability").collect(), buyers)
    perturbed = retention.predict_repeat_purchase(perturb_future_sales(sales), 2014)
    assert sorted(perturbed.drop("bought_again").collect()) == sorted(
        predictions.drop("bought_again").collect()
    )


@pytest.mark.parametrize(
    "days",
    [[(1, 20130101)], [(1, 20120101)], [(1, 20120101), (2, 20120101), (2, 20130101)]],
)
def test_sparse_history_returns_valid_probabilities(views_of, days):
    sales = views_of(
        internet_sales=[
            line(str(day), CustomerKey=key, OrderDateKey=day) for key, day in days
        ]
    ).sales
    rows = retention.predict_repeat_purchase(sales, 2014).collect()
    assert len(rows) == len(dict(days))
    assert all(0 < row.repeat_probability < 1 for row in rows)


def get_purchases(source_dir, years):
    return select(
        source_dir,
        f"""SELECT DISTINCT CustomerKey, SalesOrderNumber, ProductKey FROM lines
            WHERE Ano {years} AND CustomerKey IS NOT NULL AND ProductKey IS NOT NULL""",
    )


def index_purchases(history):
    purchases = defaultdict(set)
    for customer, _, product in history:
        purchases[customer].add(product)
    return purchases, Counter(
        product for products in purchases.values() for product in products
    )


def test_recommendations_beat_popularity_baseline_on_held_out_year(spark, large_dir):
    purchases, buyer_counts = index_purchases(get_purchases(large_dir, "< 2014"))
    held_out = {
        (customer, product)
        for customer, _, product in get_purchases(large_dir, "= 2014")
    }
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, owned in purchases.items()
        for product in itertools.islice(
            (candidate for candidate in popular if candidate not in owned), 10
        )
    }
    recommended = {
        (r.ClienteKey, r.ProdutoKey)
        for r in queries.product_recommendations(spark, large_dir).collect()
    }
    assert len(recommended) == len(baseline)
    assert len(recommended & held_out) >= 1.5 * len(baseline & held_out)


def test_recommendations_match_brute_force_scoring(spark, odd_dir, as_if_large):
    history = get_purchases(odd_dir, "< 2014")
    purchases, buyer_counts = index_purchases(history)
    orders = {
        product: {order for _, order, item in history if item == product}
        for product in buyer_counts
    }

    def confidence(antecedent, consequent):
        support = len(orders[antecedent] & orders[consequent])
        count = len(orders[antecedent])
        return (
            support / (count + recommend.SHRINKAGE_ORDERS)
            if support >= 3 and support * 20 >= count
            else 0
        )

    recommendations = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, odd_dir).collect()):
        recommendations[row.ClienteKey].append(row)
    assert set(recommendations) <= set(purchases)
    for customer, owned in purchases.items():
        scores = {
            product: count / len(purchases)
            + recommend.CO_PURCHASE_WEIGHT * sum(confidence(p, product) for p in owned)
            for product, count in buyer_counts.items()
            if product not in owned
        }
        top_scores, actual = (
            sorted(scores.values(), reverse=True)[:10],
            recommendations[customer],
        )
        assert [row.list_position for row in actual] == list(
            range(1, len(top_scores) + 1)
        )
        assert [row.score for row in actual] == pytest.approx(top_scores, abs=1e-5)
        assert [scores.pop(row.ProdutoKey) for row in actual] == pytest.approx(
            top_scores, abs=1e-5
        )


def test_category_suggestions_meet_accuracy_threshold(spark, sample_dir):
    suggestions = queries.product_category_model(spark, sample_dir)
    rows = suggestions.collect()
    expected = select(sample_dir, "SELECT ProductKey, ProductCategoryKey FROM products")
    assert_same_rows([row[:2] for row in rows], expected)
    matches = [label == predicted for _, label, predicted in rows if label is not None]
    assert {predicted for *_, predicted in rows} <= {label for _, label, _ in rows} - {
        None
    }
    assert np.mean(matches) >= 0.8
    assert categories.held_out_accuracy(suggestions) == pytest.approx(
        (len(matches), np.mean(matches))
    )


def test_category_suggestion_has_no_label_leakage(spark, odd_dir):
    products = extract.products(SourceViews.of(spark, odd_dir).source)

    def predict_with_label(category):
        label = F.expr(f"if(ProductKey = 3, {category}, ProductKey % 3)")
        relabelled = products.withColumn("ProductCategoryKey", label)
        return (
            categories.suggest_categories(relabelled)
            .filter("ProdutoKey = 3")
            .first()
            .predicted_category_key
        )

    assert (
        len({predict_with_label(category) for category in ("0", "1", "77", "NULL")})
        == 1
    )


def test_sole_labelled_product_gets_no_suggestion(views_of):
    views = views_of(
        product=[{"ProductKey": 1, "ProductSubcategoryKey": 1}, {"ProductKey": 2}],
        subcategory=[{"ProductSubcategoryKey": 1, "ProductCategoryKey": 4}],
        category=[{"ProductCategoryKey": 4}],
    )
    suggestions = categories.suggest_categories(extract.products(views.source))
    assert sorted(suggestions.collect()) == [(1, 4, None), (2, None, 4)]


def test_flags_injected_data_entry_errors_but_not_benign_edge_cases(views_of):
    rng = random.Random(1)

    def sold(order, quantity=2, price=50, **columns):
        defaults = {"SalesAmount": quantity * price, "TotalProductCost": quantity * 30}
        return line(
            order, OrderQuantity=quantity, UnitPrice=price, **{**defaults, **columns}
        )

    views = views_of(
        product=[{"ProductKey": 1, "ListPrice": 50}],
        internet_sales=[
            *(
                sold(f"SO{n}", rng.randint(1, 4), rng.randint(45, 55))
                for n in range(200)
            ),
            sold("return", quantity=-2),
            sold("free", SalesAmount=0, DiscountAmount=100),
            sold("incomplete", SalesAmount=None),
            sold("unlisted", ProductKey=9),
            sold("tenfold amount", SalesAmount=1000),
            sold("price a tenth", price=5),
            sold("hundredfold quantity", quantity=200),
            sold("no units", quantity=0, SalesAmount=100),
        ],
    )
    flagged = anomalies.detect_anomalies(views.raw_lines, views.products)
    assert dict(flagged.select("SalesOrderNumber", "reasons").collect()) == {
        "tenfold amount": "amount,margin",
        "price a tenth": "margin,price",
        "hundredfold quantity": "quantity",
        "no units": "no_units",
    }


@pytest.mark.parametrize("lines", [1, 29, 30])
def test_flags_thousandfold_amount_regardless_of_group_size(views_of, lines):
    valid_lines = [
        line(f"SO{n}", OrderQuantity=2, UnitPrice=50) for n in range(lines - 1)
    ]
    views = views_of(
        internet_sales=[
            *valid_lines,
            line("keyed", OrderQuantity=2, UnitPrice=50, SalesAmount=100_000),
        ]
    )
    flagged = anomalies.detect_anomalies(views.raw_lines, views.products)
    assert [row.SalesOrderNumber for row in flagged.collect()] == ["keyed"]


def test_single_line_category_falls_back_to_channel_baseline(views_of):
    valid_lines = [line(f"SO{n}", UnitPrice=100) for n in range(10)]
    outlier = line("keyed", ProductKey=9, OrderQuantity=100, UnitPrice=1)
    views = views_of(
        product=[{"ProductKey": 1}], internet_sales=[*valid_lines, outlier]
    )
    flagged = anomalies.detect_anomalies(views.raw_lines, views.products)
    assert flagged.select("SalesOrderNumber", "reasons").collect() == [
        ("keyed", "quantity")
    ]


def test_flags_all_tenfold_amounts_with_low_overall_flag_rate(spark, large_dir):
    flagged = {
        row[:3] for row in queries.unusual_sales_lines(spark, large_dir).collect()
    }
    inflated_lines = select(
        large_dir,
        """SELECT Canal, SalesOrderNumber, SalesOrderLineNumber FROM deliveries
           WHERE OrderQuantity > 0 AND SalesAmount > 0
               AND SalesAmount = 10 * (UnitPrice * OrderQuantity - DiscountAmount)""",
    )
    assert inflated_lines and set(inflated_lines) <= flagged
    assert len(flagged) < 0.005 * select(large_dir, "SELECT count(*) FROM lines")[0][0]


def test_injected_revenue_drop_ranks_first_and_is_reported_once(views_of):
    names = dict(enumerate(["Boats", "Tents", "Lamps", "Stoves"]))
    lines = [
        line(
            OrderDateKey=year * 10000 + 101,
            ProductKey=product,
            SalesTerritoryKey=territory,
            SalesAmount=amount,
        )
        for product, territory in itertools.product(names, range(4))
        for year, amount in [
            (2012, 100),
            (2013, 20 if (product, territory) == (1, 2) else 200),
        ]
    ]
    views = views_of(
        internet_sales=lines,
        product=[{"ProductKey": key, "ProductSubcategoryKey": key} for key in names],
        subcategory=[
            {"ProductSubcategoryKey": key, "EnglishProductSubcategoryName": names[key]}
            for key in names
        ],
        territory=[
            {"SalesTerritoryKey": key, "SalesTerritoryRegion": f"R{key}"}
            for key in range(4)
        ],
    )
    dimensions = (views.products, views.customers, views.resellers, views.territories)
    findings = sorted(
        insights.revenue_insights(views.sales, *dimensions, 2013, 2013).collect()
    )
    top = findings[0]
    assert (top.segment, top.previous_revenue, top.revenue) == (
        "subcategory Tents and region R2",
        100,
        20,
    )
    assert top.unexplained == pytest.approx(20 - 155)
    assert "earned 135 less" in top.finding
    assert not any(
        "Tents" in row.segment or "R2" in row.segment for row in findings[1:]
    )
    assert not any("channel" in row.segment for row in findings)


def test_findings_match_source_revenue_and_rank_by_absolute_residual(spark, sample_dir):
    findings = sorted(queries.revenue_insights(spark, sample_dir).collect())
    assert [row[:2] for row in findings] == list(
        itertools.product(range(2011, 2015), range(1, 11))
    )
    assert findings == sorted(
        findings, key=lambda row: (row.Ano, -abs(row.unexplained))
    )
    totals = {
        (year, segment): revenue
        for year, segment, revenue in select(
            sample_dir,
            """SELECT Ano, segment, sum(SalesAmount) FROM (
                   SELECT *, unnest(['channel ' || Canal, 'category ' || Categoria, 'subcategory ' || Subcategoria,
                                     'territory group ' || SalesTerritoryGroup]) AS segment
                   FROM lines LEFT JOIN products USING (ProductKey) LEFT JOIN src_territory USING (SalesTerritoryKey)
               ) GROUP BY ALL""",
        )
    }
    matched_findings = [row for row in findings if (row.Ano, row.segment) in totals]
    assert matched_findings
    for row in matched_findings:
        assert (row.previous_revenue, row.revenue) == (
            totals[row.Ano - 1, row.segment],
            totals[row.Ano, row.segment],
        )
