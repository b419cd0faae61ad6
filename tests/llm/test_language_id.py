import re
from collections import Counter

from cinetally.llm import queries
from cinetally.llm.language_id import identify_languages, train_profiles
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, read_recorded_documents
from tests.support import assert_rows

LABELLED_DOCUMENTS = [
    (1, "The cat and the other thing", "en"),
    (2, "Über die Brücke und dann schnell", "de"),
    (3, "Это совсем другой язык", "ru"),
    (4, "zzzz zzzz", None),
    (5, None, "en"),
]


def ranks(text: str, profile_size: int) -> dict[str, int]:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngram_counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del ngram_counts[" "]
    ranked = sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:profile_size])}


def test_predicts_language_of_held_out_documents(spark, recorded_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_recorded_documents(recorded_data)
    }
    rows = queries.document_languages(spark, recorded_data).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct) > 100


def test_scores_are_derived_from_out_of_place_distance(spark):
    size = 30
    profiles = {
        language: ranks(text, size) for _, text, language in LABELLED_DOCUMENTS[:3]
    }
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "123 ?!", "THE OTHER", "die Brücke", "ДРУГОЙ", "漢字"]
        )
    ]
    rows += [(3, "x"), (None, "thing"), (99, "the other, " * 50_000 + "und " * 50_001)]

    def predict_language(text: str | None) -> tuple[str, float]:
        doc_ranks = ranks(text or "", size)
        distance, language = min(
            (
                sum(
                    abs(profile[ngram] - rank) if ngram in profile else size
                    for ngram, rank in doc_ranks.items()
                ),
                language,
            )
            for language, profile in profiles.items()
        )
        return (
            (language, 1 - distance / (len(doc_ranks) * size))
            if doc_ranks
            else ("und", 0.0)
        )

    result = identify_languages(
        make_corpus(spark, rows),
        train_profiles(make_corpus(spark, LABELLED_DOCUMENTS), size),
    )
    assert_rows(result, [(doc_id, *predict_language(text)) for doc_id, text in rows])


def test_language_is_undetermined_without_training_labels(spark):
    profiles = train_profiles(make_corpus(spark, []))
    assert_rows(
        identify_languages(make_corpus(spark, [(1, "words")]), profiles),
        [(1, "und", 0.0)],
    )
    assert identify_languages(make_corpus(spark, []), profiles).isEmpty()
