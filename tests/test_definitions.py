"""Check that every query with a SQL definition matches it on sample, dirty and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.definitions import load_sql_definitions
from starmart.registry import discover_queries
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
DEFINITIONS = load_sql_definitions()
# Surrogate key order is not fully specified for these queries, so their SQL definitions omit the key.
SURROGATE_KEY_QUERIES = {
    "unify_channels": "unified_lines",
    "fact_sales": "published_lines",
}
DEFINED_QUERIES = sorted(set(QUERIES) & set(DEFINITIONS))
SHUFFLE_SENSITIVE = [
    "abc_curve",
    "abc_migration",
    "basket_pairs",
    "buyer_abc_curve",
    "customer_rfm",
    "fact_upsert",
    "income_band_sales",
    "month_close_restatement",
    "price_elasticity",
    "product_groups",
    "repeated_line_audit",
    "reseller_scorecard",
    "sales_cube",
    "sales_quarantine",
    "sales_wide_table",
    "stream_target_progress",
]


def check(spark, name: str, source_dir: str) -> None:
    result_df = QUERIES[name](spark, source_dir)
    if name in SURROGATE_KEY_QUERIES:
        sorted_rows = sorted(result_df.select("VendaKey", "Canal").collect())
        assert result_df.dtypes[0] == ("VendaKey", "bigint")
        assert [row.VendaKey for row in sorted_rows] == list(
            range(1, len(sorted_rows) + 1)
        )
        assert [row.Canal for row in sorted_rows] == sorted(
            row.Canal for row in sorted_rows
        )
    assert_matches_sql(
        result_df.drop("VendaKey"),
        DEFINITIONS[SURROGATE_KEY_QUERIES.get(name, name)],
        source_dir,
    )


@pytest.fixture(scope="class")
def checks(request, spark, sample_dir, odd_dir, empty_dir):
    """Yield a future per selected test case. Cases run concurrently because one small query leaves most cores idle."""
    source_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    cases = [(params["name"], params["data"]) for params in selected_params]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (name, dataset): pool.submit(check, spark, name, source_dirs[dataset])
            for name, dataset in cases
        }
        pool.shutdown(cancel_futures=True)


class TestAgainstSql:
    @pytest.mark.parametrize("data", ["sample", "odd", "empty"])
    @pytest.mark.parametrize("name", [*DEFINED_QUERIES, *SURROGATE_KEY_QUERIES])
    def test_query_matches_sql_definition(self, checks, name, data):
        checks[name, data].result()


def test_results_match_sql_with_many_partitions_and_no_broadcast(
    spark, odd_dir, as_if_large
):
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            name: pool.submit(check, spark, name, odd_dir) for name in SHUFFLE_SENSITIVE
        }
    assert {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    } == {}


def test_every_sql_definition_has_registered_query():
    assert set(DEFINITIONS) == {*DEFINED_QUERIES, *SURROGATE_KEY_QUERIES.values()}
