"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cinetally.equivalent_sql import get_job_sql
from tests.support import assert_rows, table

DOCUMENT_COLUMNS = "doc_id bigint, text string, lang string, source string"
# Column names the operators use internally, added to test inputs to catch name collisions.
COLLIDING_COLUMNS = """anchor band block chunk component_id content count digest draw group held_out ids keep_id kept length
    linked_id n_shingles offset place position row salt score segments size spans start target term uses whole words"""

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "one two",
    "ONE\x0btwo\x0c",
    "a\xa0É 😀 \0",
    "w" * 100_000,
    "so " * 20_000,
]


def random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioubdgkprt", k=rng.randint(3, 9))) for _ in range(count)
    ]


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def make_shingles(words: list[str]) -> set[tuple[str, ...]]:
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text[, lang[, source]]) tuples and add `COLLIDING_COLUMNS`."""
    docs = table(spark, rows, DOCUMENT_COLUMNS).repartition(3)
    return docs.withColumns(dict.fromkeys(COLLIDING_COLUMNS.split(), lit("extra")))


def read_recorded_documents(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def assert_query_matches_sql(spark: SparkSession, query, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_job_sql(query))
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
