from __future__ import annotations

from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.corpus import read_documents
from starmart.llm.exact_dedup import (
    StreamingDeduplicator,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, create_docs_df, write_documents

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_keeps_one_row_per_group_with_edge_cases_and_ties(spark, tmp_path):
    docs = [*EDGE_CASE_DOCS, (3, "a b"), (2, "ab "), (1, "ab"), (4, "a\xa0b")]
    result_df = find_exact_duplicates(
        spark, f"{write_documents(tmp_path / 'with space', docs)}/documents.parquet"
    )
    expected = [
        *((doc_id, 9003, 4, doc_id == 9003) for doc_id in (9001, 9002, 9003, None)),
        *((doc_id, 2, 3, doc_id == 2) for doc_id in (1, 2, 3)),
        *((doc_id, doc_id, 1, True) for doc_id in (4, -9007, 9008, 9009)),
        *[
            (9005, 9005, 2, True),
            (None, 9005, 2, False),
            (9006, 9006, 2, True),
            (9006, 9006, 2, False),
        ],
    ]
    assert_same_rows(result_df.select(*RESULT_COLUMNS).collect(), expected)


def test_state_survives_restart_and_batch_replay(spark, tmp_path):
    def run_dedup() -> list:
        deduplicator = StreamingDeduplicator(
            spark, f"{tmp_path}/documents.parquet", f"{tmp_path}/state"
        )
        deduplicator.catch_up(files_per_batch=1)
        return deduplicator.verdicts().select(*RESULT_COLUMNS).collect()

    write_documents(tmp_path, [(1, "same text"), (2, "other"), (3, "sametext")])
    assert_same_rows(run_dedup(), [(1, 1, 2, True), (2, 2, 1, True), (3, 1, 2, False)])
    checkpoint_dir = tmp_path / "state" / "checkpoints" / "keepers"
    assert "RocksDB" in (checkpoint_dir / "offsets" / "0").read_text()
    # Simulate a crash after the batch was logged but before it was committed.
    for name in ("0", ".0.crc"):
        (checkpoint_dir / "commits" / name).unlink()
    write_documents(tmp_path, [(4, "same   text"), (5, "other")], name="second")
    assert_same_rows(
        run_dedup(),
        [
            (1, 4, 3, False),
            (3, 4, 3, False),
            (4, 4, 3, True),
            (2, 2, 2, True),
            (5, 2, 2, False),
        ],
    )


def test_hash_collision_does_not_drop_distinct_documents(spark, tmp_path, as_if_large):
    data_dir = write_documents(
        tmp_path, [(1, "abc"), (2, "xyz"), (3, "x y z"), (4, "abd"), (5, "long")]
    )
    deduplicator = StreamingDeduplicator(
        spark,
        f"{data_dir}/documents.parquet",
        f"{data_dir}/state",
        lambda content: F.length(content).cast("string"),
    )
    deduplicator.catch_up()
    expected = [
        (1, 1, 1, True),
        (2, 3, 2, False),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    assert_same_rows(
        deduplicator.verdicts().select(*RESULT_COLUMNS).collect(), expected
    )


def test_dedup_preserves_schema(spark):
    docs_df = create_docs_df(spark, EDGE_CASE_DOCS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        -9007,
        9003,
        9005,
        9006,
        9008,
        9009,
    ]


def test_streams_source_files_in_place_unless_filtered(spark, tmp_path):
    docs_df = read_documents(
        spark, write_documents(tmp_path, [(1, "same"), (2, "same"), (3, "same")])
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert [row.doc_id for row in deduped_df.collect()] == [1] and set(
        docs_df.inputFiles()
    ) <= set(deduped_df.inputFiles())
    assert [
        row.doc_id
        for row in drop_exact_duplicates(docs_df.filter("doc_id > 1")).collect()
    ] == [2]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.exact_copies(spark, write_documents(tmp_path, [])).collect() == []


def test_sample_duplicates_match_reference(assert_matches_definition):
    assert_matches_definition(queries.exact_copies)
