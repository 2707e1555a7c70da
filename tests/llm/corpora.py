"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row file fields digest place version ticket key start ids findings spans kept failed_rules n_words text_hash "
    "_word _mask _metadata a.b"
).split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnoprstuéñ", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def replace_words(text: str, count: int, seed: int) -> str:
    """Return the text with `count` randomly chosen words replaced."""
    tokens = text.split()
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), count),
        words(count, seed + 10**6),
    ):
        tokens[index] = word
    return " ".join(tokens)


EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (None, prose(70, 9004)),
    (None, None),
    (9005, prose(70, 9004)),
    (9006, prose(80, 9006)),
    (9006, prose(80, 9006)),
    (-9007, "日本語のテキスト 😀\x00 İ e\u0301 no\xa0break"),
    (9008, prose(30_000, 9008)),
    (9009, "x" * 70_000),
]


def table(docs: Iterable[Doc]) -> pa.Table:
    """Build an Arrow table of documents, with each conflicting column alternating between a constant and null."""
    docs = list(docs)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
    }
    extra = pa.array([("extra", None)[n % 2] for n in range(len(docs))], pa.string())
    return pa.table({**columns, **dict.fromkeys(CONFLICTING_COLUMNS, extra)})


def create_docs_df(
    spark: SparkSession, docs: Iterable[Doc], num_partitions: int = 2
) -> DataFrame:
    return spark.createDataFrame(table(docs)).repartition(num_partitions)


def write_documents(data_dir: Path, docs: Iterable[Doc], name: str = "first") -> str:
    """Add a Parquet file to the `documents` table in `data_dir`."""
    (data_dir / "documents.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table(docs), data_dir / "documents.parquet" / f"{name}.parquet")
    return str(data_dir)


def read_docs(data_dir: str) -> list[Doc]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
