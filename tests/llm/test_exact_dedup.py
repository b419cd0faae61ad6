import hashlib

from cinetally.llm import queries
from cinetally.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, assert_query_matches_sql, make_corpus
from tests.support import assert_rows


def test_query_matches_reference_sql(spark, recorded_data):
    assert_query_matches_sql(spark, queries.exact_duplicates, recorded_data)


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = ["a b", "a \t\r\n\x0b\x0cb", " a b", "A b", "a\xa0b", None, "", "\n\n", " "]
    rows = (
        find_exact_duplicates(make_corpus(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.keep_id for row in rows] == [0, 0, 2, 3, 4, 5, 5, 7, 7]
    assert [row.group_size for row in rows] == [2, 2, 1, 1, 1, 2, 2, 2, 2]
    assert rows[1].digest == hashlib.sha256(b"a b").digest()


def test_hash_collisions_do_not_merge_distinct_texts(spark, tiny_batches):
    docs = make_corpus(spark, [(doc_id, f"text {doc_id % 3}") for doc_id in range(300)])
    result = find_exact_duplicates(docs, digest=lambda text: b"always the same").drop(
        "digest"
    )
    assert_rows(
        result, [(doc_id, doc_id % 3, 100, doc_id < 3) for doc_id in range(300)]
    )


def test_keeps_one_row_per_duplicate_group_and_drops_null_ids(spark, tiny_batches):
    result = find_exact_duplicates(
        make_corpus(spark, [(4, "a")] * 9 + [(None, "a"), (4, "b")])
    ).drop("digest")
    assert_rows(result, [(4, 4, 9, True), *[(4, 4, 9, False)] * 8, (4, 4, 1, True)])


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = make_corpus(spark, [*enumerate(EDGE_CASE_TEXTS * 2), (3, "x"), (None, "y")])
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [row for row in enumerate(EDGE_CASE_TEXTS) if row[1] != ""],
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(make_corpus(spark, [])).isEmpty()
