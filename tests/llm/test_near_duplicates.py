from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from starmart.llm import near_duplicates, queries
from starmart.llm.components import find_connected_components
from starmart.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    replace_words,
    create_docs_df,
    prose,
    read_docs,
    words,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = tuple((text or "").encode().lower().split())
    return (
        {
            tokens[start : start + size]
            for start in range(max(1, len(tokens) - size + 1))
        }
        if tokens
        else set()
    )


def links(docs: list[Doc], similarity: Similarity) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by row indices."""
    shingle_sets = [shingles(text, similarity.words) for _, text in docs]
    inverted_index = defaultdict(list)
    for row, row_shingles in enumerate(shingle_sets):
        for shingle in row_shingles:
            inverted_index[shingle].append(row)
    candidates = {
        pair
        for rows in set(map(tuple, inverted_index.values()))
        for pair in combinations(rows, 2)
    }
    sizes = {
        (a, b): (
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in candidates
    }
    return {
        pair: overlap / union
        for pair, (overlap, union) in sizes.items()
        if 100 * overlap >= similarity.percent * union
    }


def classes(docs: list[Doc]) -> list[tuple]:
    clusters = [{row} for row in range(len(docs))]
    for a, b in links(docs, Similarity()):
        merged = clusters[a] | clusters[b]
        for row in merged:
            clusters[row] = merged
    min_ids = [
        min({docs[row][0] for row in rows} - {None}, default=None) for rows in clusters
    ]
    return [
        (doc_id, len(shingles(text, 5)), min_id)
        for (doc_id, text), min_id in zip(docs, min_ids)
    ]


def generate_similar_docs() -> list[Doc]:
    rng, chain_words = random.Random(1), words(400, 1)
    texts = [
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 280, 14)),
        *(
            replace_words(prose(150, seed), rng.randint(0, 5), 50 * seed + n)
            for seed in (2, 3)
            for n in range(25)
        ),
        *(" ".join(words(104, 4)[:size]) for size in (104, 79)),
        *(" ".join(words(104, 5)[:size]) for size in (104, 78)),
        *(f"{prose(100, 6)} {prose(rng.randint(8, 30), 200 + n)}" for n in range(25)),
        *(
            "Two words",
            "two\nWORDS",
            "two words more",
            "É",
            "é",
            prose(90, 7),
            prose(90, 7),
            "a " * 50,
            "a " * 9,
        ),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_clusters_match_all_pairs_comparison(spark, as_if_large):
    docs = [*generate_similar_docs(), *EDGE_CASE_DOCS, (9006, prose(60, 8))]
    assert_same_rows(
        cluster_near_duplicates(create_docs_df(spark, docs)).collect(), classes(docs)
    )


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(words=2, percent=50)])
def test_join_finds_all_similar_pairs_of_distinct_texts(spark, similarity):
    docs = list(enumerate(dict.fromkeys(text for _, text in generate_similar_docs())))
    expected = [(*pair, jaccard) for pair, jaccard in links(docs, similarity).items()]
    assert_same_rows(
        find_similar_pairs(create_docs_df(spark, docs), similarity).collect(), expected
    )


def test_deduplicates_large_cluster_with_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    docs_df = create_docs_df(
        spark,
        [
            *((n, replace_words(prose(200, 1), 2, n)) for n in range(400)),
            *EDGE_CASE_DOCS,
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [0, 9001, 9002, 9003, None, 9005, 9006, -9007, 9008, 9009]
    assert_same_rows(deduped_df.select("doc_id").collect(), zip(expected))
    assert sum(pair_counts) < 5 * 400


@pytest.mark.parametrize("pool_links", [10, 10_000])
def test_components_are_independent_of_edge_partitioning(spark, pool_links):
    edges_df = (
        spark.range(0, 300, 1, 4)
        .filter("id % 100 != 99")
        .selectExpr("id * 7 % 300 AS a", "(a + 7) % 300 AS b")
    )
    components = defaultdict(set)
    for node, component in find_connected_components(edges_df, pool_links).collect():
        components[component].add(node)
    expected = {
        frozenset(n * 7 % 300 for n in range(start, start + 100))
        for start in (0, 100, 200)
    }
    assert set(map(frozenset, components.values())) == expected


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_docs_df(spark, [])).collect() == []


def test_sample_clusters_match_reference(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir).collect(),
        classes(read_docs(sample_dir)),
    )
