from __future__ import annotations

import corpus_pipeline
from starmart.llm.corpus import stored
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    replace_words,
    create_docs_df,
    prose,
    write_documents,
)


def test_each_stage_processes_previous_stage_output(spark, word_ids):
    clean_text = prose(200, 1)
    leak_prefix = prose(80, 2)
    # The token is a fake credential.
    docs = [
        (1, clean_text),
        (2, clean_text),
        (3, replace_words(clean_text, 2, 1)),
        (4, clean_text.upper()),
        (5, f"{leak_prefix} token=Zq83kLp0Xw41Nb"),
    ]
    df = create_docs_df(spark, [*docs, *EDGE_CASE_DOCS]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    expected_dtypes = df.dtypes
    expected_ids_by_stage = {
        "quality_rules": [1, 2, 3, 5, None, 9005, 9006, 9006, 9008],
        "exact_dedup": [1, 3, 5, 9005, 9006, 9008],
        "near_dedup": [1, 5, 9005, 9006, 9008],
        "secret_scans": [1, 5, 9005, 9006, 9008],
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        df = stored(stage(spark, df, ""))
        assert df.dtypes == expected_dtypes
        assert_same_rows(
            df.select("doc_id").collect(), zip(expected_ids_by_stage[name])
        )

    redacted_text = f"{leak_prefix} [ASSIGN]"
    assert df.filter("doc_id = 5").select("text", "n_chars").first() == (
        redacted_text,
        len(redacted_text),
    )
    packed_lengths_df = packing_stage(spark, df, "").groupBy("doc_id").sum("length")
    assert dict(packed_lengths_df.collect()) == {
        row.doc_id: len(word_ids(row.text)) + 1 for row in df.collect()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
