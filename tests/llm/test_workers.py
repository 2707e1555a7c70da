"""Test the batch size and word cache limits that bound Python worker memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import corpus, vocabulary
from starmart.llm.arrays import flatten_bytes


@pytest.mark.parametrize(
    ("chosen", "limit"), [(None, 4 << 20), ("1m", 1 << 20)], ids=["unset", "chosen"]
)
def test_batch_size_limit_applies_when_caller_executes_plan(
    spark, configure, chosen, limit
):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    configure({corpus.BATCH_SETTING: chosen or "64m"})
    if not chosen:
        spark.conf.unset(corpus.BATCH_SETTING)
    df = spark.range(0, 1000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    max_batch_bytes = max(
        row.size
        for row in corpus.map_batches(df, get_batch_sizes, "size long").collect()
    )
    assert max_batch_bytes == pytest.approx(limit, rel=0.02)


def test_restores_worker_allocator_after_task_failure():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(ZeroDivisionError), corpus.task_memory():
        raise ZeroDivisionError
    assert pa.default_memory_pool().backend_name == original_backend


def test_reencodes_word_only_after_its_cache_chunk_is_evicted(monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_CHUNKS", 2)
    cache, cache_misses = vocabulary.WordCache(), []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(list, words.to_pylist()), vocabulary.ID_LIST_TYPE)

    for text in [b" a b a", b"", b" b c", b" c a", b" d c", b" d a b"]:
        data, offsets = flatten_bytes(pa.array([text]))
        assert cache.encode(
            data, offsets, np.equal(data, 0x20), encode_words
        ).to_pylist() == [list(text)]
    assert b"".join(cache_misses) == b" a b c d d"
