from __future__ import annotations

from collections.abc import Callable

import duckdb
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmart.definitions import PACKAGE_DIR
from starmart.llm.queries import WORD_TOKENIZER
from starmart.llm.vocabulary import read_tokenizer
from tests.compare import assert_same_rows


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def word_ids() -> Callable[[str | None], list[int]]:
    """Encodes a whole text with the tokenizer's own library."""
    tokenizer = Tokenizer.from_buffer(read_tokenizer(WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def assert_matches_definition(
    spark, sample_dir
) -> Callable[[Callable[..., DataFrame]], None]:
    """Compares a query on the sample documents with the SQL file of its name."""

    def compare(query: Callable[..., DataFrame]) -> None:
        with duckdb.connect() as connection:
            connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
                "documents"
            )
            expected = connection.sql(
                (PACKAGE_DIR / "llm" / "sql" / f"{query.__name__}.sql").read_text()
            )
            result = query(spark, sample_dir)
            assert result.columns == expected.columns
            assert_same_rows(result.collect(), expected.fetchall())

    return compare
