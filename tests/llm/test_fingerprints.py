import math
import re

import pytest
from pyspark.sql.functions import lit, xxhash64

from cinetally.llm.fingerprints import fingerprint_texts, learn_lexicon, likeness
from cinetally.session import configured
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_words
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    get_executed_plan,
    collect_rows,
    table,
)


def make_terms_df(spark, *words):
    return table(spark, zip(words), "word string").select(
        xxhash64("word").alias("term")
    )


def test_lexicon_contains_only_terms_within_idf_range(spark):
    texts = [
        f"all rare{n} {'Twice, twice' * (n < 2)} {'four' * (n < 4)} {'five' * (n < 5)}"
        for n in range(10)
    ]
    lexicon = learn_lexicon(
        make_corpus(spark, enumerate(texts)),
        min_idf=math.log(2.4),
        max_idf=math.log(5.1),
    )
    assert_rows(lexicon, collect_rows(make_terms_df(spark, "twice", "four")))


def test_fingerprint_ignores_order_case_repeats_and_out_of_lexicon_terms(spark):
    lexicon = make_terms_df(spark, "red", "green", "blue")
    texts = [
        "red green",
        "GREEN, unknown red red!",
        "red blue",
        "unknown",
        "other",
        "unknown",
    ]
    fingerprints = dict(
        fingerprint_texts(make_corpus(spark, enumerate(texts)), lexicon).collect()
    )
    assert (
        fingerprints[0] == fingerprints[1]
        and fingerprints[3] == fingerprints[5]
        and len(set(fingerprints.values())) == 4
    )


def test_similarity_decreases_with_edit_size(spark):
    words = random_words(600, 0)
    docs = make_corpus(
        spark,
        [(shift, " ".join(words[shift : shift + 300])) for shift in (0, 3, 60, 300)],
    )
    fingerprints = fingerprint_texts(docs, learn_lexicon(docs, min_idf=0))
    original = lit(fingerprints.filter("doc_id = 0").first().fingerprint)
    similarity = dict(
        fingerprints.select("doc_id", likeness("fingerprint", original)).collect()
    )
    assert 1 == similarity[0] > similarity[3] > similarity[60] > similarity[300] == 0


def test_edge_case_fingerprints_match_without_broadcast_and_use_no_python_udfs(spark):
    docs = make_corpus(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "one two")]
    )
    lexicon = learn_lexicon(docs, min_idf=0)
    result = fingerprint_texts(docs, lexicon)
    by_id = dict(result.collect())
    assert (
        result.count() == len(EDGE_CASE_TEXTS) + 1
        and by_id[0] == by_id[1]
        and by_id[None] == by_id[4] == by_id[5]
    )
    assert "Python" not in get_executed_plan(result)
    with configured(spark, LARGE_DATA_CONF):
        assert_rows(fingerprint_texts(docs, lexicon), by_id.items())


def test_aggregates_only_lexicon_terms_and_first_row_per_document(spark, monkeypatch):
    unknown = " ".join(f"word{n}" for n in range(50))
    docs = make_corpus(
        spark,
        [
            (1, f"{unknown} red green", "en", "web"),
            (2, unknown, "en", "books"),
            (3, None, "en", ""),
        ],
    )
    captured_dfs, group_by = [], type(docs).groupBy
    monkeypatch.setattr(
        type(docs),
        "groupBy",
        lambda df, *keys: captured_dfs.append(df) or group_by(df, *keys),
    )
    result = fingerprint_texts(
        docs, make_terms_df(spark, "red", "green"), carried=["source"]
    )
    assert_rows(
        captured_dfs[-1].select("doc_id", "source"),
        [(1, "web"), (1, None), (1, None), (2, "books"), (3, "")],
    )
    assert not re.search(r"keys=\[[^]]*source", get_executed_plan(result))


@pytest.mark.parametrize(
    "options", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_passthrough_columns_match_group_keys_on_edge_case_and_duplicate_rows(
    spark, options
):
    rows = [(n, text, None, f"site{n}") for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = make_corpus(
        spark,
        [
            *rows,
            rows[4],
            (3, "other two", "en", None),
            (None, "two", "de", "web"),
            (None, None),
        ],
    )
    lexicon = make_terms_df(spark, "two", "so")
    columns = ["doc_id", "lang", "source"]
    with configured(spark, options):
        result = fingerprint_texts(docs, lexicon, carried=columns[1:])
        assert_rows(result, collect_rows(fingerprint_texts(docs, lexicon, columns)))
        assert_rows(
            result.select(*columns), collect_rows(docs.distinct().select(*columns))
        )


def test_empty_input(spark):
    assert fingerprint_texts(
        make_corpus(spark, []), learn_lexicon(make_corpus(spark, []))
    ).isEmpty()
