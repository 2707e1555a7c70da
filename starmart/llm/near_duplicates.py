"""Exact Jaccard similarity join on word shingles, using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

Under a global shingle ordering, two similar sets must have at least one shingle in common in their prefixes.

1. A prefilter in hash order, which needs no frequency counts, excludes documents with too little overlap to match.
2. Identical texts are deduplicated into one node. Each node's shingles are sorted by ascending frequency, and nodes
   with the same size and prefix form a group.
3. Groups are joined on their prefixes and pruned by size and positional filters. Only then are they expanded into
   member pairs, which are verified against the actual words.

Clustering needs only a small subset of the edges. Each group is first compared with one pivot per prefix shingle,
which connects a large cluster of near duplicates in linear time. The full join then skips only the pairs that are
already connected, so it misses no edge that could change a cluster.

Aggregates are materialized before joins so that adaptive query execution can split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import flatten_bytes, run_start_mask, split_batches
from starmart.llm.components import find_connected_components
from starmart.llm.corpus import (
    Batches,
    doc_id_nulls_last,
    map_batches,
    split_by_membership,
    stored,
    text_or_empty,
    select_texts,
)
from starmart.llm.fingerprints import (
    FINGERPRINT_SCHEMA,
    build_fingerprint_batch,
    filter_repeated_keys,
    rolling_hashes,
    split_words,
    ticket,
    hash_words,
)
from starmart.operators.joins import Dimension, salted_lookups

SLICE_BYTES = 1 << 20
# The prefilter extends each prefix by 1/SCREEN_MARGIN of the minimum overlap and requires that many shared shingles.
# At 75% similarity, it emits about a third of each set and drops sets that share less than a quarter of that prefix.
SCREEN_MARGIN = 8


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent` percent.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text with fewer than `words` words is a single shingle.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be above 0 and at most 100"
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-self.percent * sizes // 100)

    def reached(self, overlap, size, other_size):
        """Check whether sets of these sizes sharing `overlap` shingles match. Accepts numbers or Columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct 64-bit shingle hashes of each text, in ascending order."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        words = split_words(data, offsets)
        word_hashes = hash_words(data, words)
        shingles = rolling_hashes(word_hashes, self.words)
        for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if end - start >= self.words:
                hashes = np.sort(shingles[start : end - self.words + 1])
                yield hashes[run_start_mask(hashes)]
            else:
                yield rolling_hashes(word_hashes[start:end], max(1, end - start))

    def spelled_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[n:] for n in range(min(self.words, len(words))))))


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the cluster) for each row.

    Null or blank text has no shingles and matches nothing. Very long texts are compared in full. Rows with a null
    id are clustered normally but never supply the cluster id. Duplicate rows get the same cluster. Other columns
    are ignored, and empty input produces an empty result.
    """

    def count_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches, SLICE_BYTES):
            sizes = pa.array(
                map(len, similarity.hashed_sets(batch["text"])), pa.int64()
            )
            yield batch.drop_columns("text").append_column("n_shingles", sizes)

    clusters = _build_clusters(docs, similarity).select("digest", "component_id")
    rows = select_texts(docs).select("*", _digest())
    labelled = map_batches(
        rows, count_shingles, "doc_id long, digest binary, n_shingles long"
    ).join(clusters, "digest", "left")
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster (see `cluster_near_duplicates`), preserving all columns."""
    clusters = _build_clusters(docs, similarity)
    canonical_keys = clusters.filter("stays").select("digest", "place")
    rows = docs.select(
        F.struct("*").alias("fields"),
        doc_id_nulls_last().alias("place"),
        _text_hash(),
        _digest(),
    )
    candidates, unmatched = split_by_membership(rows, clusters, F.col("text_hash"))
    unclustered = candidates.join(clusters, "digest", "left_anti")
    canonical = candidates.join(
        canonical_keys, ["digest", "place"], "left_semi"
    ).dropDuplicates(["digest"])
    return unmatched.unionByName(unclustered).unionByName(canonical).select("fields.*")


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return all similar pairs of distinct texts as `doc_id`, `other_id` (each text's smallest id) and `jaccard`.

    The output can be quadratic in cluster size. Prefer `cluster_near_duplicates` unless you need the pairs.
    """
    nodes = _build_candidate_nodes(docs, similarity)
    members = _build_group_members(nodes, similarity).withColumn(
        "component", F.col("node")
    )
    edges = _verified(
        _remaining_candidate_pairs(members, similarity), nodes, similarity
    )
    ids = nodes.select("node", "doc_id")
    doc_pairs = edges.join(ids.toDF("a", "id_a"), "a").join(ids.toDF("b", "id_b"), "b")
    sorted_ids = F.array_sort(F.array("id_a", "id_b"))
    return doc_pairs.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
    )


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")


def _build_clusters(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign a `component_id` to each text that passes the prefilter, flagging canonical texts with `stays`."""
    nodes = _build_candidate_nodes(docs, similarity)
    members = _build_group_members(nodes, similarity)
    pivot_edges = _verified(_pivot_pairs(members, similarity), nodes, similarity)
    labelled_members = stored(
        members.join(
            _label_components(nodes, pivot_edges).select("node", "component"), "node"
        )
    )
    labelled = _label_components(
        nodes,
        pivot_edges.union(
            _verified(
                _remaining_candidate_pairs(labelled_members, similarity),
                nodes,
                similarity,
            )
        ),
    )
    canonical = labelled.groupBy("component").agg(
        F.min(F.struct(doc_id_nulls_last(), "digest", "doc_id")).alias("first")
    )
    return stored(
        labelled.join(stored(canonical), "component").select(
            *("digest", "text_hash", doc_id_nulls_last().alias("place")),
            F.col("first.doc_id").alias("component_id"),
            (F.col("first.digest") == F.col("digest")).alias("stays"),
        )
    )


def _build_candidate_nodes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Build one `node` per distinct text that may match another row, with the smallest `doc_id` of its duplicates.

    If two sets share o shingles, the first k of those fall within the first size - o + k shingles of each set.
    A matching set therefore has at least `needed` of its prefix shingles in the other set's prefix.
    """

    def emit_prefix_fingerprints(batches: Batches) -> Batches:
        for batch in split_batches(batches, SLICE_BYTES):
            shingle_sets = list(similarity.hashed_sets(batch["text"]))
            sizes = np.array(list(map(len, shingle_sets)))
            min_overlaps = similarity.least_overlap(sizes)
            min_shared = -(-min_overlaps // SCREEN_MARGIN)
            prefix_lengths = sizes - min_overlaps + min_shared
            keys = np.concatenate(
                [
                    hashes[:length]
                    for hashes, length in zip(shingle_sets, prefix_lengths)
                ]
            )
            yield build_fingerprint_batch(
                keys,
                ticket=np.repeat(batch["ticket"].to_numpy(), prefix_lengths),
                needed=np.repeat(min_shared, prefix_lengths),
            )

    rows = select_texts(docs).select("*", ticket(doc_id_nulls_last(), _text_hash()))
    shared = filter_repeated_keys(
        map_batches(
            rows.select("ticket", "text"),
            emit_prefix_fingerprints,
            f"{FINGERPRINT_SCHEMA}, ticket long, needed long",
        )
    )
    candidate_flags = shared.groupBy("ticket").agg(
        (F.count("*") >= F.min("needed")).alias("suspect")
    )
    candidate_keys = stored(candidate_flags.filter("suspect").select("ticket"))
    candidates = split_by_membership(rows, candidate_keys, F.col("ticket"))[0].join(
        candidate_keys, "ticket", "left_semi"
    )
    distinct_texts = candidates.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    return stored(
        distinct_texts.select(
            "*", _digest(), _text_hash(), F.monotonically_increasing_id().alias("node")
        )
    )


def _build_group_members(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the `size`, `prefix` and `group` of each `node`.

    Shingles unique to one node sort first and can never match, so they are omitted from the prefix. Nodes
    left with an empty prefix are dropped.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches, SLICE_BYTES):
            shingle_sets = list(similarity.hashed_sets(batch["text"]))
            sizes = np.array(list(map(len, shingle_sets)))
            columns = [
                np.concatenate(shingle_sets).view(np.int64),
                *np.repeat([batch["node"].to_numpy(), sizes], sizes, 1),
            ]
            yield pa.record_batch(columns, ["shingle", "node", "size"])

    shingles = stored(
        map_batches(
            nodes.select("node", "text"),
            explode_shingles,
            "shingle long, node long, size long",
        )
    )
    frequencies = stored(shingles.groupBy("shingle").count().filter("count > 1"))
    shared = shingles.join(frequencies, "shingle")
    ordered = shared.groupBy("node", "size").agg(
        F.expr("sort_array(collect_list(struct(count, shingle))) AS shared")
    )
    prefixes = ordered.withColumn(
        "length", F.size("shared") - _min_overlap(similarity) + 1
    ).filter("length > 0")
    members = prefixes.selectExpr(
        "node", "size", "slice(shared.shingle, 1, int(length)) AS prefix"
    )
    # A hash collision between groups only causes extra verification work.
    return stored(members.withColumn("group", F.xxhash64("size", "prefix")))


def _min_overlap(similarity: Similarity) -> Column:
    return F.expr(f"({similarity.percent} * size + 99) div 100")


def _build_postings(groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Explode each prefix into one posting per `shingle`, with the suffix length `rest` as an upper bound on overlap.

    A posting is `indexed` if its suffix is long enough to match a set of equal or greater size.
    """
    postings = groups.withColumn("length", F.size("prefix")).select(
        "*", F.posexplode("prefix").alias("n", "shingle")
    )
    postings = postings.withColumn(
        "rest", _min_overlap(similarity) + F.expr("length - 1 - n")
    ).drop("prefix", "length", "n")
    return postings.withColumn(
        "indexed", similarity.reached(F.col("rest"), F.col("size"), F.col("size"))
    )


def _passes_positional_filter(similarity: Similarity) -> Column:
    return similarity.reached(
        F.least("rest", "other.rest"), F.col("size"), F.col("other.size")
    )


def _pivot_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each member with its group's leader, and each leader with the pivot of each of its prefix shingles.

    A shingle's pivot is the indexed leader with the longest shared prefix relative to its set size.
    """
    groups = stored(
        members.groupBy("group", "size", "prefix").agg(F.min("node").alias("leader"))
    )
    intra_group = members.join(groups.select("group", "leader"), "group")
    postings = _build_postings(
        groups.withColumn("shared", F.expr("1000L * size(prefix) div size")), similarity
    )
    pivot = F.max(F.struct("shared", "leader", "size", "rest")).alias("other")
    pivots = stored(postings.filter("indexed").groupBy("shingle").agg(pivot))
    cross_group = postings.join(pivots, "shingle").filter(
        _passes_positional_filter(similarity)
    )
    pairs = intra_group.selectExpr("leader AS a", "node AS b").union(
        cross_group.select("other.leader", "leader")
    )
    return pairs.filter("a != b").distinct()


def _remaining_candidate_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return all candidate pairs of members that are not yet in the same `component`.

    For each shingle, postings in its largest component are joined only to those of other components.
    """
    postings = _build_postings(
        members.select("group", "component", "size", "prefix").distinct(), similarity
    )
    component_counts = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("n"), F.max("indexed").alias("indexed")
    )
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.max_by("component", "n").alias("largest"),
        F.expr("count(*) > 1 AND max(indexed) AS open"),
    )
    postings = postings.join(stored(shingle_stats.filter("open")), "shingle")
    postings = stored(
        postings.withColumn("in_largest", F.col("component") == F.col("largest"))
    )
    inverted_index = postings.filter("indexed").select(
        "shingle",
        F.struct("group", "component", "size", "rest").alias("other"),
        F.expr(
            "explode(if(in_largest, array(false), array(false, true))) AS in_largest"
        ),
    )
    prefix_matches = salted_lookups(
        postings, [Dimension(inverted_index, ["shingle", "in_largest"])]
    ).filter(
        F.expr(
            "other.component != component AND (other.size, other.component) < (size, component)"
        )
        & _passes_positional_filter(similarity)
    )
    group_pairs = prefix_matches.selectExpr(
        "other.group AS group_a",
        "other.component AS component_a",
        "group AS group_b",
        "component AS component_b",
    )
    membership = members.select("node", "group", "component")
    pairs = group_pairs.distinct()
    for side in "ab":
        join_keys = [f"group_{side}", f"component_{side}"]
        pairs = pairs.join(membership.toDF(side, *join_keys), join_keys)
    return pairs.select("a", "b")


def _verified(pairs: DataFrame, nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the node pairs (`a`, `b`) that meet the threshold, with their exact `jaccard` similarity."""

    def verify_pairs(batches: Batches) -> Batches:
        get_shingles = lru_cache(maxsize=4)(similarity.spelled_set)
        for batch in batches:
            scores = []
            for text_a, text_b in zip(batch["text_a"], batch["text_b"]):
                shingles_a = get_shingles(text_a.as_py())
                shingles_b = get_shingles(text_b.as_py())
                overlap = len(shingles_a & shingles_b)
                is_match = similarity.reached(overlap, len(shingles_a), len(shingles_b))
                scores.append(
                    overlap / (len(shingles_a) + len(shingles_b) - overlap)
                    if is_match
                    else None
                )
            yield batch.select(["a", "b"]).append_column(
                "jaccard", pa.array(scores, pa.float64())
            ).drop_null()

    pairs = stored(pairs)
    node_texts = nodes.select("node", F.col("text").cast("binary"))
    texts_a, texts_b = (
        split_by_membership(node_texts.toDF(side, f"text_{side}"), pairs, F.col(side))[
            0
        ]
        for side in "ab"
    )
    # Pivots are on side `a`. Join the `b` texts first so skew detection sees the true size of a pivot's partition.
    return stored(
        map_batches(
            pairs.join(texts_b, "b").join(texts_a, "a"),
            verify_pairs,
            "a long, b long, jaccard double",
        )
    )


def _label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its connected `component` under `edges`, dropping the `text` column."""
    labelled = nodes.drop("text").join(find_connected_components(edges), "node", "left")
    return stored(labelled.withColumn("component", F.coalesce("component", "node")))
